-- uses: pairs_within_20_km
SELECT labelled_segments.*, coalesce(n, 0) AS nearby_failures, nearest_km, nearby_failures > 0 AS exposed
FROM labelled_segments
LEFT JOIN (
    SELECT row_id, count(*) AS n, min(distance_km) AS nearest_km
    FROM pairs_within_20_km WHERE distance_km <= 5 GROUP BY row_id
) USING (row_id)
