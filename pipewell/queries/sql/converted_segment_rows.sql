-- uses: text_rules
-- Registry rows and amendments with their converted values and the first rule that each fails on its own.
WITH delivered AS (
    SELECT *, row_number() OVER (ORDER BY load_seq) AS row_id,
        row_number() OVER (PARTITION BY pipeline_licence_segment_id ORDER BY load_seq) = 1 AS is_first
    FROM segments_raw
    UNION ALL BY NAME
    SELECT DISTINCT * FROM segment_amendments
), repaired AS (
    SELECT * REPLACE (
        if(h2s_content = '', '0', h2s_content) AS h2s_content,
        if(pipe_wall_thickness = '', '0', pipe_wall_thickness) AS pipe_wall_thickness,
        if(pipe_stress_level = '', '0', pipe_stress_level) AS pipe_stress_level,
        if(regexp_full_match(shape_length, unsigned_number), shape_length, NULL) AS shape_length,
        if(regexp_full_match(last_occurrence_year, unsigned_number), last_occurrence_year, NULL)
            AS last_occurrence_year)
    FROM delivered, text_rules
), typed AS (
    SELECT *,
        try_cast(regexp_extract(segment_length, number, 1) AS DECIMAL(9,2)) AS segment_length_km,
        try_cast(regexp_extract(h2s_content, number, 1) AS DECIMAL(8,2)) AS h2s_content_mol_percentage,
        try_cast(regexp_extract(pipe_outside_diameter, number, 1) AS DECIMAL(8,2)) AS pipe_outside_diameter_mm,
        try_cast(regexp_extract(pipe_wall_thickness, number, 1) AS DECIMAL(8,2)) AS pipe_wall_thickness_mm,
        try_cast(regexp_extract(pipe_max_operating_pressure, number, 1) AS DECIMAL(10,2))
            AS pipe_max_operating_pressure_kpa,
        try_cast(regexp_extract(pipe_stress_level, number, 1) AS DECIMAL(6,2)) AS pipe_stress_level_yield_strength,
        try_cast(try_cast(last_occurrence_year AS DECIMAL(18,0)) AS INT) AS year_value,
        try_cast(shape_length AS DECIMAL(14,2)) AS shape_length_meters,
        try_cast(regexp_extract(approx_lat, number, 1) AS DECIMAL(9,2)) AS approx_lat_degrees,
        try_cast(regexp_extract(approx_lon, number, 1) AS DECIMAL(9,2)) AS approx_lon_degrees,
        CASE WHEN permit_approval_date NOT LIKE '%/0000'
            THEN try_strptime(permit_approval_date, '%m/%d/%Y')::DATE END AS permit_day
    FROM repaired
)
SELECT *,
    [v FOR v IN [
        ('segment_length', segment_length, segment_length_km IS NULL),
        ('h2s_content', h2s_content, h2s_content_mol_percentage IS NULL),
        ('pipe_outside_diameter', pipe_outside_diameter, pipe_outside_diameter_mm IS NULL),
        ('pipe_wall_thickness', pipe_wall_thickness, pipe_wall_thickness_mm IS NULL),
        ('pipe_max_operating_pressure', pipe_max_operating_pressure, pipe_max_operating_pressure_kpa IS NULL),
        ('pipe_stress_level', pipe_stress_level, pipe_stress_level_yield_strength IS NULL),
        ('last_occurrence_year', last_occurrence_year, year_value IS NULL),
        ('shape_length', shape_length, shape_length_meters IS NULL),
        ('approx_lat', approx_lat, approx_lat_degrees IS NULL),
        ('approx_lon', approx_lon, approx_lon_degrees IS NULL)
    ]::STRUCT(name TEXT, raw TEXT, failed BOOL)[] IF v.raw IS NOT NULL AND v.failed] AS bad_numbers,
    CASE WHEN coalesce(licence_number, '') = '' THEN 'no_licence'
        WHEN coalesce(permit_approval_date, '') = '' THEN 'no_date'
        WHEN NOT regexp_full_match(permit_approval_date, mdy) THEN 'date_shape'
        WHEN len(bad_numbers) > 0 OR permit_day IS NULL THEN 'unconvertible' END AS fault,
    struct_pack(
        pipeline_licence_segment_id, company_name, segment_status, segment_to_facility, substance_1,
        operating_environment, pipe_material, segment_length_km, h2s_content_mol_percentage,
        pipe_outside_diameter_mm, pipe_wall_thickness_mm, pipe_max_operating_pressure_kpa,
        pipe_stress_level_yield_strength, permit_approval_date := permit_day, last_occurrence_year := year_value,
        shape_length_meters, approx_lat_degrees, approx_lon_degrees) AS clean
FROM typed
