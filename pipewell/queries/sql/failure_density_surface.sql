-- uses: located_failures
-- Beyond 80 degrees of latitude every column is tried, elsewhere the 25 around the failure.
WITH tried AS (
    SELECT lat, lon, (round(lat * 20) + north)::INT AS node_row,
        ((round(lon * 20)::INT + unnest(if(abs(lat) > 80, range(7200), range(-12, 13))) + 10800) % 7200 - 3600)::INT
            AS node_col
    FROM located_failures, range(-3, 4) AS steps(north)
), measured AS (
    SELECT node_row, node_col,
        2 * 6371.0088 * asin(least(1, sqrt(pow(sin(radians(node_row / 20 - lat) / 2), 2)
            + cos(radians(lat)) * cos(radians(node_row / 20)) * pow(sin(radians(node_col / 20 - lon) / 2), 2)))) AS d
    FROM tried WHERE abs(node_row) <= 1800
)
SELECT node_row, node_col, count(*) AS failures, sum(3 / (100 * pi()) * pow(1 - pow(d / 10, 2), 2)) AS density
FROM measured WHERE d < 10 GROUP BY ALL
