-- uses: registry_file_rows
WITH firsts AS (
    SELECT *, split_part(permit_approval_date, ' ', 1) AS day
    FROM registry_file_rows
    QUALIFY row_number() OVER (PARTITION BY pipeline_licence_segment_id ORDER BY file_name, record_seq) = 1
), typed AS (
    SELECT pipeline_licence_segment_id AS pipeline_id,
        try_cast(regexp_extract(segment_length, number, 1) AS DOUBLE) AS segment_length_km,
        try_cast(regexp_extract(pipe_outside_diameter, number, 1) AS DOUBLE) AS pipe_outside_diameter_mm,
        try_cast(regexp_extract(pipe_wall_thickness, number, 1) AS DOUBLE) AS pipe_wall_thickness_mm,
        try_cast(regexp_extract(pipe_max_operating_pressure, number, 1) AS DOUBLE) AS pipe_max_operating_pressure_kpa,
        try_cast(regexp_extract(pipe_stress_level, number, 1) AS DOUBLE) AS pipe_stress_level_yield_strength,
        try_cast(regexp_extract(h2s_content, number, 1) AS DOUBLE) AS h2s_content_mol_percentage,
        try_cast(regexp_extract(approx_lat, number, 1) AS DOUBLE) AS lat,
        try_cast(regexp_extract(approx_lon, number, 1) AS DOUBLE) AS lon,
        CASE WHEN regexp_full_match(day, mdy) THEN try_strptime(day, '%m/%d/%Y')::DATE
            WHEN regexp_full_match(day, iso) THEN try_cast(day AS DATE) END AS day,
        file_name
    FROM firsts, text_rules
)
SELECT pipeline_id,
    CASE WHEN isfinite(COLUMNS(* EXCLUDE (pipeline_id, day, file_name)))
        THEN COLUMNS(* EXCLUDE (pipeline_id, day, file_name)) END,
    CASE WHEN year(day) >= 1 THEN day END AS permit_approval_date,
    file_name
FROM typed
