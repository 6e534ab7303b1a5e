-- Every text value of both raw tables, with its row's position and key.
SELECT 'segments' AS dataset, load_seq, key_value, column_name, cell
FROM (SELECT pipeline_licence_segment_id AS key_value, * EXCLUDE (loaded_at) FROM segments_raw)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (load_seq, key_value))))
UNION ALL
SELECT 'wells', load_seq, key_value, column_name, cell
FROM (SELECT licence_number AS key_value, * EXCLUDE (loaded_at) FROM well_failures_raw)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (load_seq, key_value))))
