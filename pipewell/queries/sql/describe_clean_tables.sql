-- uses: segments_strict_clean, wells_strict_clean
WITH declared AS (
    SELECT 'segments' AS dataset, row_number() OVER () AS column_no, * FROM (DESCRIBE FROM segments_strict_clean)
    UNION ALL
    SELECT 'wells', row_number() OVER (), * FROM (DESCRIBE FROM wells_strict_clean)
), counted AS (
    SELECT 'segments' AS dataset, row_id AS row_count, [*COLUMNS(*)] AS counts
    FROM (SELECT count(COLUMNS(*)) FROM segments_strict_clean)
    UNION ALL
    SELECT 'wells', row_id, [*COLUMNS(*)] FROM (SELECT count(COLUMNS(*)) FROM wells_strict_clean)
)
SELECT dataset, column_name, column_no::INT AS column_no,
    replace(replace(lower(column_type), 'varchar', 'string'), 'integer', 'int') AS data_type,
    true AS is_nullable, row_count, counts[column_no] AS non_null_count
FROM declared JOIN counted USING (dataset)
