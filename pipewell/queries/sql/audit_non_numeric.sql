-- uses: converted_segment_rows
SELECT DISTINCT pipe_wall_thickness AS pipe_wall_thickness_mm
FROM converted_segment_rows
WHERE is_first AND licence_number <> ''
    AND NOT regexp_full_match(trim(pipe_wall_thickness, ' '), '-?' || unsigned_number)
