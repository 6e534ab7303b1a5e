-- uses: converted_segment_rows
SELECT load_seq, if(regexp_full_match(permit_approval_date, mdy), permit_day, NULL) AS permit_approval_date
FROM converted_segment_rows WHERE load_seq IS NOT NULL
