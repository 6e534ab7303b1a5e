-- uses: labelled_segments, located_failures
WITH scales(cells_per_degree) AS (VALUES (1), (2), (4), (8)), centred AS (
    SELECT cells_per_degree, floor(lat * cells_per_degree) AS y, floor(lon * cells_per_degree) AS x,
        sum(failure) - avg(sum(failure)) OVER (PARTITION BY cells_per_degree) AS z
    FROM (SELECT lat, lon, 0 AS failure FROM labelled_segments WHERE located
        UNION ALL SELECT lat, lon, 1 FROM located_failures), scales
    GROUP BY 1, 2, 3
), neighbours AS (
    SELECT cells_per_degree, count(*) AS w, sum(a.z * b.z) AS products
    FROM centred a JOIN centred b USING (cells_per_degree)
    WHERE greatest(abs(a.x - b.x), abs(a.y - b.y)) = 1
    GROUP BY ALL
)
SELECT cells_per_degree, count(z) AS cells, coalesce(w, 0) AS neighbour_pairs,
    count(z) / w * products / nullif(sum(z * z), 0) AS morans_i
FROM scales LEFT JOIN centred USING (cells_per_degree) LEFT JOIN neighbours USING (cells_per_degree)
GROUP BY cells_per_degree, w, products
