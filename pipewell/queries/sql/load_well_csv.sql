-- uses: csv_records
SELECT file_name, row_number() OVER (PARTITION BY file_name ORDER BY record_seq) AS record_no,
    fields[1] AS licence_number, fields[2] AS well_name, fields[3] AS licensee_name, fields[4] AS orig_ba_code,
    fields[5] AS field_name, fields[6] AS detection_date, fields[7] AS report_date, fields[8] AS failure_type,
    fields[9] AS failure_cause, fields[10] AS failure_top_depth_mkb, fields[11] AS failure_bottom_depth_mkb,
    fields[12] AS casing_string, fields[13] AS repair_status, fields[14] AS steam_scheme_type,
    fields[15] AS remarks, fields[16] AS final_drill_date, fields[17] AS approx_lat, fields[18] AS approx_lon
FROM csv_records
WHERE dataset = 'wells' AND NOT is_header AND csv_text <> ''
QUALIFY len(fields) = len(header)
