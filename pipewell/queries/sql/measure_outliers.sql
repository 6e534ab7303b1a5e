-- uses: labelled_segments
WITH measured AS (
    SELECT segment_id, measure_name, material, measure_value
    FROM labelled_segments UNPIVOT (measure_value FOR measure_name IN (
        pipe_outside_diameter_mm, pipe_wall_thickness_mm, pipe_max_operating_pressure_kpa))
    WHERE measure_value > 0
), quartiles AS (
    SELECT material, measure_name, list(measure_value ORDER BY measure_value)[(count(*) + 3) // 4] AS q1,
        list(measure_value ORDER BY measure_value)[(3 * count(*) + 3) // 4] AS q3
    FROM measured GROUP BY material, measure_name
)
SELECT * FROM measured JOIN quartiles USING (material, measure_name)
WHERE measure_value < q1 - 3 * (q3 - q1) OR measure_value > q3 + 3 * (q3 - q1)
