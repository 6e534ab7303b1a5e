-- uses: converted_segment_rows
SELECT permit_approval_date
FROM converted_segment_rows
WHERE is_first AND fault = 'date_shape'
    AND NOT contains(permit_approval_date, '-') AND NOT regexp_full_match(permit_approval_date, '[0-9]+')
