-- uses: labelled_segments, located_failures
WITH pairs AS (
    SELECT f.licence_number, s.segment_id,
        floor(0.5 + 2 * 6371008.8 * asin(least(1, sqrt(pow(sin(radians(f.lat - s.lat) / 2), 2)
            + cos(radians(s.lat)) * cos(radians(f.lat)) * pow(sin(radians(f.lon - s.lon) / 2), 2)))))::BIGINT
            AS distance_m
    FROM located_failures f, labelled_segments s
    WHERE s.located
)
SELECT licence_number, generate_subscripts(closest, 1)::INT AS near_rank,
    unnest(closest).segment_id AS segment_id, unnest(closest).distance_m AS distance_m
FROM (SELECT licence_number, min(struct_pack(distance_m, segment_id), 3) AS closest FROM pairs GROUP BY ALL)
