-- uses: failure_hotspots
WITH blocks AS (
    SELECT a.cell_row, a.cell_col, a.failures, count(*)::INT AS block_cells, sum(b.failures)::BIGINT AS block_failures
    FROM failure_hotspots a
    JOIN failure_hotspots b ON abs(a.cell_row - b.cell_row) <= 1 AND abs(a.cell_col - b.cell_col) <= 1
    GROUP BY ALL
)
SELECT blocks.*,
    CASE WHEN s > 0 AND block_cells < n
        THEN (block_failures - m * block_cells) / (s * sqrt((n * block_cells - block_cells * block_cells) / (n - 1)))
    END AS z_score,
    coalesce(z_score > 1.96, false) AS is_hot
FROM blocks, (SELECT count(*) AS n, avg(failures) AS m, stddev_pop(failures) AS s FROM failure_hotspots)
