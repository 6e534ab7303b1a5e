SELECT 'segments' AS dataset, count(*) AS row_count, (SELECT count(*) FROM (DESCRIBE segments_raw))::INT AS column_count
FROM segments_raw
UNION ALL
SELECT 'wells', count(*), (SELECT count(*) FROM (DESCRIBE well_failures_raw))::INT FROM well_failures_raw
