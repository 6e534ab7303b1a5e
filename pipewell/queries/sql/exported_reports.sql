SELECT load_seq, nullif(COLUMNS(* EXCLUDE (load_seq, loaded_at)), '') FROM well_failures_raw
