SELECT load_seq, contains(permit_approval_date, '-') AS has_hyphen, contains(permit_approval_date, ' ') AS has_space
FROM segments_raw
