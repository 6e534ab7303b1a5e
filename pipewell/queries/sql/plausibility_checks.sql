-- uses: segments_strict_clean, wells_strict_clean
WITH clean AS (
    SELECT 'segments' AS dataset, pipeline_licence_segment_id AS key_value, * FROM segments_strict_clean
    UNION ALL BY NAME
    SELECT 'wells' AS dataset, licence_number AS key_value, * FROM wells_strict_clean
), checks AS (
    SELECT dataset, key_value,
        approx_lat_degrees + approx_lon_degrees IS NULL AS no_location,
        abs(approx_lat_degrees) > 90 OR abs(approx_lon_degrees) > 180
            OR abs(approx_lat_degrees) + abs(approx_lon_degrees) = 0 AS bad_location,
        segment_length_km <= 0 AS no_length,
        2 * pipe_wall_thickness_mm >= pipe_outside_diameter_mm AS wall_too_thick,
        least(pipe_stress_level_yield_strength, h2s_content_mol_percentage) < 0
            OR greatest(pipe_stress_level_yield_strength, h2s_content_mol_percentage) > 100 AS percent_range,
        least(failure_top_depth_mkb, failure_bottom_depth_mkb) < 0 AS negative_depth,
        failure_top_depth_mkb > failure_bottom_depth_mkb AS depths_reversed,
        report_date < detection_date AS reported_before_detected,
        detection_date < final_drill_date AS detected_before_drilled
    FROM clean
)
SELECT dataset, key_value, check_name
FROM checks UNPIVOT (failed FOR check_name IN (COLUMNS(* EXCLUDE (dataset, key_value))))
WHERE failed
