-- uses: text_rules
SELECT load_seq, regexp_full_match(permit_approval_date, '-?' || unsigned_number) AS is_signed,
    regexp_full_match(permit_approval_date, unsigned_number) AS is_unsigned,
    regexp_full_match(permit_approval_date, '[0-9]+') AS is_digits,
    regexp_full_match(permit_approval_date, mdy) AS is_mdy, regexp_full_match(permit_approval_date, dmy) AS is_dmy
FROM segments_raw, text_rules
