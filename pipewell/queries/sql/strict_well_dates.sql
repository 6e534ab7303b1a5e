-- uses: converted_well_rows
SELECT load_seq, if(regexp_full_match(detection_date, dmy), days[1], NULL) AS detection_date,
    if(regexp_full_match(report_date, dmy), days[2], NULL) AS report_date,
    if(regexp_full_match(final_drill_date, dmy), days[3], NULL) AS final_drill_date
FROM converted_well_rows
