-- uses: linked_segments
WITH complete AS (
    SELECT row_id, COLUMNS('^nearby_failures$|^segment_length_km$|_(mm|kpa|strength|percentage)$')::DOUBLE
    FROM linked_segments
    WHERE located AND COLUMNS('^segment_length_km$|_(mm|kpa|strength|percentage)$') IS NOT NULL
), names AS (
    SELECT measure
    FROM (SELECT count(COLUMNS(* EXCLUDE (row_id))) FROM complete) UNPIVOT (n FOR measure IN (COLUMNS(*)))
), ranked AS (
    SELECT *, rank() OVER (PARTITION BY measure ORDER BY x) + (count(*) OVER (PARTITION BY measure, x) - 1) / 2 AS r
    FROM complete UNPIVOT (x FOR measure IN (COLUMNS(* EXCLUDE (row_id))))
), correlations AS (
    SELECT a.measure AS measure_a, b.measure AS measure_b, corr(a.x, b.x) AS pearson, corr(a.r, b.r) AS spearman
    FROM ranked a JOIN ranked b USING (row_id)
    GROUP BY ALL HAVING min(a.x) < max(a.x) AND min(b.x) < max(b.x)
)
SELECT measure_a, measure_b, (SELECT count(*) FROM complete) AS segments, pearson, spearman
FROM (SELECT a.measure AS measure_a, b.measure AS measure_b FROM names a JOIN names b ON a.measure < b.measure)
LEFT JOIN correlations USING (measure_a, measure_b)
