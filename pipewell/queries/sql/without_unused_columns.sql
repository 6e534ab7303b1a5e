SELECT load_seq, loaded_at, pipeline_licence_segment_id, company_name, segment_status, segment_to_facility,
    substance_1, operating_environment, pipe_material, segment_length, h2s_content, pipe_outside_diameter,
    pipe_wall_thickness, pipe_max_operating_pressure, pipe_stress_level, permit_approval_date, last_occurrence_year,
    shape_length, approx_lat, approx_lon
FROM segments_raw
