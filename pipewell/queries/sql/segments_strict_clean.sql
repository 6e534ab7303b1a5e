-- uses: converted_segment_rows
SELECT clean.*, row_id FROM converted_segment_rows WHERE is_first AND fault IS NULL
