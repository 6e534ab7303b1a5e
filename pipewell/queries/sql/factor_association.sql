-- uses: linked_segments
WITH factors(factor) AS (
    VALUES ('material'), ('environment'), ('substance'), ('status'), ('permit_decade')
), counts AS (
    SELECT factor, level, count(*) AS n, count(*) FILTER (exposed) AS hits,
        sum(hits) OVER (PARTITION BY factor) / sum(n) OVER (PARTITION BY factor) AS p
    FROM (SELECT exposed, material, environment, substance, status, permit_decade::TEXT AS permit_decade
        FROM linked_segments WHERE located) UNPIVOT (level FOR factor IN (COLUMNS(* EXCLUDE (exposed))))
    GROUP BY factor, level
)
SELECT factor, coalesce(sum(n), 0)::BIGINT AS segments, count(level)::INT AS levels,
    CASE WHEN levels > 1 THEN sum(CASE WHEN p > 0 AND p < 1
        THEN pow(hits - n * p, 2) / (n * p) + pow(n - hits - n * (1 - p), 2) / (n * (1 - p)) END) END AS chi_square,
    sqrt(chi_square / nullif(segments, 0)) AS cramers_v
FROM factors LEFT JOIN counts USING (factor)
GROUP BY factor
