SELECT DISTINCT pipe_material, operating_environment FROM segments_raw
