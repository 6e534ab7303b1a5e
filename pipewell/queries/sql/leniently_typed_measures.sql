-- uses: text_rules
SELECT load_seq, CASE WHEN isfinite(COLUMNS(* EXCLUDE (load_seq))) THEN COLUMNS(* EXCLUDE (load_seq)) END
FROM (
    SELECT load_seq, try_cast(regexp_extract(COLUMNS([
        'segment_length', 'h2s_content', 'pipe_outside_diameter', 'pipe_wall_thickness', 'pipe_max_operating_pressure',
        'pipe_stress_level', 'last_occurrence_year', 'shape_length', 'approx_lat', 'approx_lon']), number, 1) AS DOUBLE)
    FROM segments_raw, text_rules
)
