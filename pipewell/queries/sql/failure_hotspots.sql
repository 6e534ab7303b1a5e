-- uses: labelled_segments, located_failures
SELECT cell_row, cell_col, coalesce(f.n, 0) AS failures, coalesce(s.n, 0) AS segments,
    coalesce(km, 0)::DECIMAL(19,2) AS total_km, if(km > 0, 100 * failures / km::DOUBLE, NULL) AS failures_per_100km
FROM (SELECT cell_row, cell_col, count(*) AS n FROM located_failures GROUP BY ALL) f
FULL JOIN (
    SELECT cell_row, cell_col, count(*) AS n, sum(segment_length_km) AS km
    FROM labelled_segments WHERE located GROUP BY ALL
) s USING (cell_row, cell_col)
