-- uses: text_rules
SELECT load_seq,
    try_cast(regexp_extract(segment_length, number, 1) AS DECIMAL(9,2)) AS segment_length,
    try_cast(regexp_extract(COLUMNS(['h2s_content', 'pipe_outside_diameter', 'pipe_wall_thickness']), number, 1)
        AS DECIMAL(8,2)),
    try_cast(regexp_extract(pipe_max_operating_pressure, number, 1) AS DECIMAL(10,2)) AS pipe_max_operating_pressure,
    try_cast(regexp_extract(pipe_stress_level, number, 1) AS DECIMAL(6,2)) AS pipe_stress_level,
    try_cast(try_cast(regexp_extract(last_occurrence_year, number, 1) AS DECIMAL(18,0)) AS INT) AS last_occurrence_year,
    try_cast(regexp_extract(shape_length, number, 1) AS DECIMAL(14,2)) AS shape_length,
    try_cast(regexp_extract(COLUMNS(['approx_lat', 'approx_lon']), number, 1) AS DECIMAL(9,2))
FROM segments_raw, text_rules
