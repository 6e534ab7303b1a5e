-- uses: stream_segment_csv_clean
SELECT * EXCLUDE (file_name) FROM stream_segment_csv_clean
