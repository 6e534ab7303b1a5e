SELECT load_seq, licence_number, failure_top_depth_mkb, failure_bottom_depth_mkb, NULL::BIGINT AS correction_id
FROM well_failures_raw
