SELECT * FROM well_failures_raw
