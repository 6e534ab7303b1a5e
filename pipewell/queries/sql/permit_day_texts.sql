SELECT load_seq, regexp_extract(permit_approval_date, '^[^ ]*') AS day_text FROM segments_raw
