-- uses: labelled_segments, converted_well_rows
WITH reports AS (
    SELECT load_seq, licence_number, approx_lat_degrees::DOUBLE AS lat, approx_lon_degrees::DOUBLE AS lon
    FROM converted_well_rows WHERE fault IS NULL AND abs(lat) <= 90 AND abs(lon) <= 180
), pairs AS (
    SELECT load_seq, licence_number, company_name,
        2 * 6371.0088 * asin(least(1, sqrt(pow(sin(radians(f.lat - s.lat) / 2), 2)
            + cos(radians(s.lat)) * cos(radians(f.lat)) * pow(sin(radians(f.lon - s.lon) / 2), 2)))) AS distance_km
    FROM labelled_segments s JOIN reports f ON s.lat BETWEEN f.lat - 0.05 AND f.lat + 0.05
)
SELECT load_seq, licence_number, company_name, count(*) AS segments, min(distance_km) AS nearest_km
FROM pairs WHERE distance_km <= 5 GROUP BY ALL
