SELECT load_seq, regexp_extract(permit_approval_date, '^[^ ]*') AS permit_approval_date FROM segments_raw
