-- uses: segments_lenient_clean, wells_lenient_clean
WITH segments AS (
    SELECT *, coalesce(abs(lat) <= 90 AND abs(lon) <= 180, false) AS located FROM segments_lenient_clean
), pairs AS (
    SELECT s.pipeline_id AS id, w.licence_number, w.detection_date,
        2 * 6371.0088 * asin(least(1, sqrt(pow(sin(radians(w.lat - s.lat) / 2), 2)
            + cos(radians(s.lat)) * cos(radians(w.lat)) * pow(sin(radians(w.lon - s.lon) / 2), 2)))) AS km,
        floor(km * 1000 + 0.5)::BIGINT AS metres
    FROM (SELECT * FROM segments WHERE located) s
    JOIN (SELECT * FROM wells_lenient_clean WHERE abs(lat) <= 90 AND abs(lon) <= 180) w
        ON s.lat BETWEEN w.lat - 0.05 AND w.lat + 0.05
)
SELECT pipeline_id, located, count(*) FILTER (km <= 1) AS failures_1km, count(km) AS failures_5km,
    min(metres) AS nearest_m,
    first(licence_number ORDER BY metres, licence_number NULLS LAST) AS nearest_licence,
    first(detection_date ORDER BY metres, licence_number NULLS LAST) AS nearest_detection_date
FROM segments LEFT JOIN (SELECT * FROM pairs WHERE km <= 5) ON id IS NOT DISTINCT FROM pipeline_id
GROUP BY ALL
