SELECT load_seq, permit_approval_date FROM segments_raw WHERE contains(permit_approval_date, ' ')
