SELECT load_seq, licence_number,
    first_value(failure_top_depth_mkb) OVER same_well AS failure_top_depth_mkb,
    first_value(failure_bottom_depth_mkb) OVER same_well AS failure_bottom_depth_mkb
FROM well_failures_raw
WINDOW same_well AS (PARTITION BY licence_number, if(licence_number IS NULL, load_seq, 0) ORDER BY load_seq)
