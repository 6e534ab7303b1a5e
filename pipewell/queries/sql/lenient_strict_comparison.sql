-- uses: raw_cells, segments_strict_clean
WITH measures(measure_name, clean_name) AS (
    VALUES ('segment_length', 'segment_length_km'), ('pipe_outside_diameter', 'pipe_outside_diameter_mm'),
        ('pipe_wall_thickness', 'pipe_wall_thickness_mm'),
        ('pipe_max_operating_pressure', 'pipe_max_operating_pressure_kpa'),
        ('pipe_stress_level', 'pipe_stress_level_yield_strength'), ('h2s_content', 'h2s_content_mol_percentage')
), lenient_cells AS (
    SELECT column_name AS measure_name, try_cast(regexp_extract(cell, number, 1) AS DOUBLE) AS n
    FROM raw_cells, text_rules
    WHERE dataset = 'segments' AND column_name IN (SELECT measure_name FROM measures)
    QUALIFY row_number() OVER (
        PARTITION BY column_name, if(list_contains(missing, key_value), NULL, key_value) ORDER BY load_seq) = 1
), lenient AS (
    SELECT measure_name, count(n) AS lenient_values, count(*) FILTER (n = 0) AS lenient_zeros, avg(n) AS lenient_mean
    FROM measures LEFT JOIN (FROM lenient_cells WHERE isfinite(n)) USING (measure_name) GROUP BY ALL
), strict AS (
    SELECT measure_name, count(n) AS strict_values, count(*) FILTER (n = 0) AS strict_zeros, avg(n) AS strict_mean
    FROM measures
    LEFT JOIN (FROM segments_strict_clean UNPIVOT (n FOR clean_name IN (COLUMNS('_(km|mm|kpa|strength|percentage)$'))))
        USING (clean_name)
    GROUP BY ALL
)
SELECT * FROM lenient JOIN strict USING (measure_name)
