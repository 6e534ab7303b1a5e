-- uses: converted_segment_rows
SELECT clean.*, load_seq FROM converted_segment_rows WHERE is_first AND fault IS NULL
