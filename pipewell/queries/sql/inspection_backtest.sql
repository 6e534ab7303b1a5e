-- uses: pairs_within_20_km
WITH cutoff AS (
    SELECT max(year(detection_date)) - 5 AS last_earlier FROM located_failures
), linked AS (
    SELECT s.row_id, s.segment_id, material, environment,
        count(*) FILTER (year(detection_date) <= last_earlier) AS earlier,
        count(*) FILTER (year(detection_date) > last_earlier) > 0 AS hit
    FROM labelled_segments s LEFT JOIN (SELECT * FROM pairs_within_20_km WHERE distance_km <= 5) USING (row_id), cutoff
    WHERE last_earlier IS NOT NULL
    GROUP BY ALL
), rated AS (
    SELECT 'priority' AS strategy, *, avg((earlier > 0)::INT) OVER (PARTITION BY material, environment) AS risk FROM linked
    UNION ALL SELECT 'proximity', *, 0 FROM linked
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY strategy ORDER BY risk DESC, earlier DESC, segment_id NULLS LAST) AS rank
    FROM rated
)
SELECT strategy, (10 * (rank - 1) // (SELECT count(*) FROM linked) + 1)::INT AS decile,
    count(*) AS segments, count(*) FILTER (hit) AS hit_segments,
    sum(hit_segments) OVER (PARTITION BY strategy ORDER BY min(rank))
        / (SELECT nullif(count(*) FILTER (hit), 0) FROM linked) AS captured_share,
    hit_segments / segments / (SELECT nullif(avg(hit::INT), 0) FROM linked) AS lift
FROM ranked GROUP BY 1, 2
