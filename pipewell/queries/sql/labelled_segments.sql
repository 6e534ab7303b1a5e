-- uses: segments_strict_clean
SELECT *, pipeline_licence_segment_id AS segment_id,
    coalesce(nullif(lower(trim(pipe_material, ' ')), ''), 'unknown') AS material,
    coalesce(nullif(lower(trim(operating_environment, ' ')), ''), 'unknown') AS environment,
    coalesce(nullif(lower(trim(substance_1, ' ')), ''), 'unknown') AS substance,
    coalesce(nullif(lower(trim(segment_status, ' ')), ''), 'unknown') AS status,
    (year(permit_approval_date) // 10 * 10)::INT AS permit_decade,
    nullif(regexp_replace(lower(company_name), '[^\p{L}\p{Nd}]', '', 'g'), '') AS company_key,
    coalesce(approx_lat_degrees BETWEEN -90 AND 90 AND approx_lon_degrees BETWEEN -180 AND 180, false) AS located,
    if(located, approx_lat_degrees, NULL)::DOUBLE AS lat, if(located, approx_lon_degrees, NULL)::DOUBLE AS lon,
    floor(lat * 2)::INT AS cell_row, floor(lon * 2)::INT AS cell_col
FROM segments_strict_clean
