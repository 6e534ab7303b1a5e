-- uses: converted_segment_rows, converted_well_rows
SELECT 'segments' AS dataset, load_seq, row_id, pipeline_licence_segment_id AS key_value, is_first, fault
FROM converted_segment_rows WHERE load_seq IS NOT NULL
UNION ALL
SELECT 'wells', load_seq, row_id, licence_number, is_first, fault FROM converted_well_rows
