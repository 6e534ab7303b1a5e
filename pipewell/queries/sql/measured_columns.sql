SELECT pipeline_licence_segment_id, segment_length, h2s_content, pipe_outside_diameter, pipe_wall_thickness,
    pipe_max_operating_pressure, pipe_stress_level, last_occurrence_year, shape_length, approx_lat, approx_lon,
    permit_approval_date
FROM segments_raw
