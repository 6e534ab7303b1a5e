-- uses: text_rules
SELECT loaded_at::DATE AS load_date, count(*) AS rows_loaded,
    count(*) FILTER (coalesce(pipeline_licence_segment_id, '') = '') AS no_id,
    count(*) FILTER (coalesce(licence_number, '') = '') AS no_licence,
    count(*) FILTER (coalesce(permit_approval_date, '') = '') AS no_date,
    count(*) FILTER (permit_approval_date <> '' AND NOT regexp_full_match(permit_approval_date, mdy)) AS bad_date_shape
FROM segments_raw, text_rules
GROUP BY ALL
