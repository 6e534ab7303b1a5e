-- uses: merge_segment_amendments, located_failures
WITH sides AS (
    SELECT is_after, pipeline_licence_segment_id AS segment_id, company_name,
        coalesce(abs(approx_lat_degrees) <= 90 AND abs(approx_lon_degrees) <= 180, false) AS located,
        if(located, approx_lat_degrees, NULL)::DOUBLE AS lat, if(located, approx_lon_degrees, NULL)::DOUBLE AS lon
    FROM (SELECT false AS is_after, * FROM segment_events WHERE amendment_id IS NULL
        UNION ALL BY NAME SELECT true AS is_after, * FROM merge_segment_amendments)
), distances AS (
    SELECT s.*, 2 * 6371.0088 * asin(least(1, sqrt(pow(sin(radians(f.lat - s.lat) / 2), 2)
        + cos(radians(s.lat)) * cos(radians(f.lat)) * pow(sin(radians(f.lon - s.lon) / 2), 2)))) AS km
    FROM sides s LEFT JOIN located_failures f ON s.lat BETWEEN f.lat - 0.05 AND f.lat + 0.05
), linked AS (
    SELECT is_after, segment_id, company_name, located, count(*) FILTER (km <= 5) AS n, min(km) AS nearest_km
    FROM distances GROUP BY ALL
), changed AS (
    SELECT coalesce(b.segment_id, a.segment_id) AS segment_id, if(a.n > 0, 'became_exposed', 'became_clear') AS change_kind,
        CASE WHEN b.n IS NULL THEN 'added' WHEN a.n IS NULL THEN 'withdrawn' WHEN NOT b.located THEN 'location_gained'
            WHEN NOT a.located THEN 'location_lost' ELSE 'moved' END AS cause,
        if(a.n > 0, a.company_name, b.company_name) AS company_name, b.n AS failures_before, a.n AS failures_after,
        if(a.n > 0, a.nearest_km, b.nearest_km) AS nearest_km
    FROM (SELECT * FROM linked WHERE NOT is_after) b
    FULL JOIN (SELECT * FROM linked WHERE is_after) a ON a.segment_id IS NOT DISTINCT FROM b.segment_id
    WHERE coalesce(a.n > 0, false) <> coalesce(b.n > 0, false)
), winners AS (
    SELECT pipeline_licence_segment_id AS segment_id,
        first(amendment_id ORDER BY issued_at DESC NULLS LAST, amendment_id DESC) AS amendment_id
    FROM segment_events GROUP BY ALL
)
SELECT segment_id, change_kind, cause, amendment_id, company_name, failures_before, failures_after, nearest_km
FROM changed LEFT JOIN winners USING (segment_id)
