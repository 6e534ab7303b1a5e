SELECT * FROM segments_raw ORDER BY load_seq DESC LIMIT 5
