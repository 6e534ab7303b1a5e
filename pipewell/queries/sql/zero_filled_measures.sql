SELECT load_seq, regexp_replace(COLUMNS(['h2s_content', 'pipe_wall_thickness', 'pipe_stress_level']), '^$', '0')
FROM segments_raw
