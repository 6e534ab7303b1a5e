-- uses: linked_segments
WITH counts AS (
    SELECT environment,
        count(*) FILTER (material = 'steel' AND exposed) AS a,
        count(*) FILTER (material = 'steel' AND NOT exposed) AS b,
        count(*) FILTER (material <> 'steel' AND exposed) AS c,
        count(*) FILTER (material <> 'steel' AND NOT exposed) AS d,
        count(*) AS n
    FROM linked_segments WHERE located AND material <> 'unknown' GROUP BY ALL
)
SELECT environment, a AS steel_exposed, b AS steel_clear, c AS other_exposed, d AS other_clear,
    if(least(a, b, c, d) > 0, a * d / (b * c), NULL) AS odds_ratio,
    if(least(a, b, c, d) > 0, odds_ratio * exp(-1.96 * sqrt(1 / a + 1 / b + 1 / c + 1 / d)), NULL) AS ci_low,
    if(least(a, b, c, d) > 0, odds_ratio * exp(1.96 * sqrt(1 / a + 1 / b + 1 / c + 1 / d)), NULL) AS ci_high,
    sum(a * d / n) OVER () / nullif(sum(b * c / n) OVER (), 0) AS pooled_odds_ratio
FROM counts
