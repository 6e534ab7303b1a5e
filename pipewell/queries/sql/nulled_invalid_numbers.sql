-- uses: converted_segment_rows
SELECT load_seq, last_occurrence_year, shape_length FROM converted_segment_rows WHERE load_seq IS NOT NULL
