-- uses: pairs_within_20_km
WITH radii(radius_km) AS (VALUES (2), (5), (10), (20)), counts AS (
    SELECT row_id, radius_km, count(*) AS n FROM pairs_within_20_km JOIN radii ON distance_km <= radius_km GROUP BY ALL
)
SELECT material, radius_km, count(*) AS segments, count(n) AS exposed_segments, coalesce(sum(n), 0)::BIGINT AS pairs,
    exposed_segments / segments AS exposed_share
FROM (FROM labelled_segments, radii WHERE located) LEFT JOIN counts USING (row_id, radius_km)
GROUP BY material, radius_km
