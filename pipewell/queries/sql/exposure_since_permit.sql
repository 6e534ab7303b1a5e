-- uses: pairs_within_20_km
SELECT s.segment_id, permit_approval_date,
    count(*) FILTER (detection_date < permit_approval_date) AS failures_before,
    count(*) FILTER (detection_date >= permit_approval_date) AS failures_since,
    max(detection_date) FILTER (detection_date < permit_approval_date) AS last_before,
    min(detection_date) FILTER (detection_date >= permit_approval_date) AS first_since,
    first(licence_number ORDER BY detection_date, licence_number) FILTER (detection_date >= permit_approval_date)
        AS first_licence
FROM labelled_segments s LEFT JOIN (FROM pairs_within_20_km WHERE distance_km <= 5) USING (row_id)
WHERE located
GROUP BY s.segment_id, permit_approval_date
