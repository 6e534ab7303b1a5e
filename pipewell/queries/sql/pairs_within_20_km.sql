-- uses: labelled_segments, located_failures
-- The haversine distance of every pair whose latitudes are close enough to matter.
SELECT s.row_id, s.segment_id, f.licence_number, f.detection_date,
    2 * 6371.0088 * asin(least(1, sqrt(pow(sin(radians(f.lat - s.lat) / 2), 2)
        + cos(radians(s.lat)) * cos(radians(f.lat)) * pow(sin(radians(f.lon - s.lon) / 2), 2)))) AS distance_km
FROM labelled_segments s JOIN located_failures f ON s.lat BETWEEN f.lat - 0.19 AND f.lat + 0.19
WHERE distance_km <= 20
