SELECT load_seq, permit_approval_date FROM segments_raw WHERE permit_approval_date IS NOT NULL
