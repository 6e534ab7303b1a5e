SELECT load_seq, licence_number, failure_top_depth_mkb, failure_bottom_depth_mkb
FROM well_failures_raw
WHERE licence_number <> '' AND failure_top_depth_mkb <> '' AND failure_bottom_depth_mkb <> ''
