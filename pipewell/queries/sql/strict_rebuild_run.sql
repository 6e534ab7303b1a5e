-- uses: strict_rejects
WITH stages(stage_no, stage, reasons) AS (
    VALUES (1, 'loaded', []), (2, 'unique', ['duplicate']), (3, 'licensed', ['no_licence']),
        (4, 'complete', ['no_depth', 'no_date', 'date_shape']), (5, 'typed', ['unconvertible'])
), sizes AS (
    SELECT 'segments' AS dataset, count(*) AS n FROM segments_raw
    UNION ALL SELECT 'wells', count(*) FROM well_failures_raw
), removed AS (
    SELECT *,
        (SELECT count(*) FROM strict_rejects r WHERE r.dataset = sizes.dataset AND reason IN reasons) AS rows_removed
    FROM sizes, stages
)
SELECT dataset, stage_no, stage, rows_removed,
    (n - sum(rows_removed) OVER (PARTITION BY dataset ORDER BY stage_no))::BIGINT AS rows_left
FROM removed
