-- uses: wells_strict_clean
SELECT licence_number, detection_date, approx_lat_degrees::DOUBLE AS lat, approx_lon_degrees::DOUBLE AS lon,
    floor(lat * 2)::INT AS cell_row, floor(lon * 2)::INT AS cell_col
FROM wells_strict_clean
WHERE approx_lat_degrees BETWEEN -90 AND 90 AND approx_lon_degrees BETWEEN -180 AND 180
