SELECT * FROM well_failures_raw QUALIFY load_seq = min(load_seq) OVER (PARTITION BY licence_number)
