-- uses: converted_segment_rows
-- The clean segments, which have no time of issue, and the usable amendments.
SELECT clean.*, amendment_id, issued_at, coalesce(change_type = 'withdraw', false) AS withdrawn
FROM converted_segment_rows
WHERE (is_first AND fault IS NULL)
    OR (pipeline_licence_segment_id <> '' AND (change_type = 'withdraw' OR (change_type = 'upsert' AND fault IS NULL)))
