-- uses: raw_table_sizes
WITH counts AS (
    SELECT 'segments' AS dataset, 'segments_raw' AS table_name, *
    FROM (SELECT count(COLUMNS(*)) FROM segments_raw) UNPIVOT (non_null_count FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'wells', 'well_failures_raw', *
    FROM (SELECT count(COLUMNS(*)) FROM well_failures_raw) UNPIVOT (non_null_count FOR column_name IN (COLUMNS(*)))
)
SELECT dataset, column_name, ordinal_position AS column_no,
    CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(data_type) END
        AS data_type,
    true AS is_nullable, row_count, non_null_count
FROM counts JOIN information_schema.columns USING (table_name, column_name) JOIN raw_table_sizes USING (dataset)
