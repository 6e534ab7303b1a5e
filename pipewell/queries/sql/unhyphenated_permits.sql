SELECT load_seq, permit_approval_date FROM segments_raw
WHERE permit_approval_date IS NULL OR NOT contains(permit_approval_date, '-')
