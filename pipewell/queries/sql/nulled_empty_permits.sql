SELECT load_seq, nullif(permit_approval_date, '') AS permit_approval_date FROM segments_raw
