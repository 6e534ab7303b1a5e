-- uses: raw_cells
SELECT dataset, column_name, regexp_replace(regexp_replace(cell, '[0-9]', '9', 'g'), '[A-Za-z]', 'A', 'g') AS shape,
    count(*) AS row_count, min(cell) AS example_value
FROM raw_cells
WHERE column_name IN (
    'segment_length', 'h2s_content', 'pipe_outside_diameter', 'pipe_wall_thickness', 'pipe_max_operating_pressure',
    'pipe_stress_level', 'permit_approval_date', 'last_occurrence_year', 'shape_length', 'approx_lat', 'approx_lon',
    'detection_date', 'report_date', 'final_drill_date', 'failure_top_depth_mkb', 'failure_bottom_depth_mkb')
GROUP BY ALL
