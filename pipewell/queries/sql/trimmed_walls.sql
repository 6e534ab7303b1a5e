SELECT load_seq, trim(pipe_wall_thickness, ' ') AS pipe_wall_thickness FROM segments_raw
