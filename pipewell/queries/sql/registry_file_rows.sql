-- uses: csv_rows
SELECT file_name, position AS record_seq,
    cells[1] AS pipeline_licence_segment_id, cells[2] AS licence_number, cells[3] AS segment_line_number,
    cells[4] AS licence_line_number, cells[5] AS ba_code, cells[6] AS company_name,
    cells[7] AS neb_pipeline_indicator, cells[8] AS pipeline_specification_id, cells[9] AS segment_status,
    cells[10] AS segment_from_facility, cells[11] AS segment_to_facility, cells[12] AS substance_1,
    cells[13] AS substance_2, cells[14] AS substance_3, cells[15] AS operating_environment,
    cells[16] AS pipe_material, cells[17] AS segment_length, cells[18] AS h2s_content,
    cells[19] AS h2s_release_volume, cells[20] AS h2s_release_level, cells[21] AS pipe_outside_diameter,
    cells[22] AS pipe_wall_thickness, cells[23] AS pipe_max_operating_pressure,
    cells[24] AS pipe_stress_level, cells[25] AS pipe_technical_standard,
    cells[26] AS pipe_internal_protection, cells[27] AS pipeline_external_protection,
    cells[28] AS pipeline_class_location, cells[29] AS bidirectional_pipeline_ind, cells[30] AS hdd_bored_ind,
    cells[31] AS liner_type, cells[32] AS liner_grade, cells[33] AS original_licence_number,
    cells[34] AS original_pipe_specification_id, cells[35] AS original_segment_line_number,
    cells[36] AS original_licence_issue_date, cells[37] AS licence_approval_date,
    cells[38] AS permit_approval_date, cells[39] AS permit_expiry_date, cells[40] AS last_occurrence_year,
    cells[41] AS mapped_unmapped, cells[42] AS geometry_source, cells[43] AS shape_length,
    cells[44] AS approx_lat, cells[45] AS approx_lon
FROM csv_rows
JOIN (SELECT record_seq, row_number() OVER (PARTITION BY file_name ORDER BY record_seq) AS position FROM segment_csv)
    USING (record_seq)
WHERE dataset = 'segments'
