SELECT load_seq, licence_number, row_number() OVER (PARTITION BY licence_number ORDER BY load_seq) AS row_num
FROM well_failures_raw
