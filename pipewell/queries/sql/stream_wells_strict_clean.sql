-- uses: converted_well_rows
SELECT clean.*, load_seq, top AS failure_top_depth_mkb, bottom AS failure_bottom_depth_mkb
FROM converted_well_rows WHERE is_first AND fault IS NULL
