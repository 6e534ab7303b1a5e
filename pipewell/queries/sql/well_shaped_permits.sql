-- uses: text_rules
SELECT load_seq, permit_approval_date FROM segments_raw, text_rules
WHERE permit_approval_date IS NULL OR regexp_full_match(permit_approval_date, mdy)
