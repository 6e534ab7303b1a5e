SELECT load_seq, segment_length AS segment_length_km, h2s_content AS h2s_content_mol_percentage,
    pipe_outside_diameter AS pipe_outside_diameter_mm, pipe_wall_thickness AS pipe_wall_thickness_mm,
    pipe_max_operating_pressure AS pipe_max_operating_pressure_kpa,
    pipe_stress_level AS pipe_stress_level_yield_strength,
    shape_length AS shape_length_meters, approx_lat AS approx_lat_degrees, approx_lon AS approx_lon_degrees
FROM segments_raw
