-- uses: raw_cells, raw_column_info
WITH compared AS (
    SELECT *, first_value(cell) OVER (PARTITION BY dataset, key_value, column_name ORDER BY load_seq) AS first_cell
    FROM raw_cells WHERE key_value <> ''
)
SELECT dataset, column_name,
    count(*) FILTER (cell IS DISTINCT FROM first_cell) AS differing_rows,
    count(DISTINCT key_value) FILTER (cell IS DISTINCT FROM first_cell) AS differing_keys,
    count(DISTINCT key_value) FILTER (coalesce(first_cell, '') = '' AND cell <> '') AS fillable_keys
FROM raw_column_info LEFT JOIN compared USING (dataset, column_name)
WHERE data_type = 'string' AND column_name <> if(dataset = 'wells', 'licence_number', 'pipeline_licence_segment_id')
GROUP BY ALL
