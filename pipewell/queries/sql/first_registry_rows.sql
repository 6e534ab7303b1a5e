SELECT * FROM segments_raw ORDER BY load_seq LIMIT 5
