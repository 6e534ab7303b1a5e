-- uses: load_well_csv, text_rules
WITH firsts AS (
    SELECT 'old' AS side, * EXCLUDE (load_seq, loaded_at) FROM well_failures_raw
    QUALIFY row_number() OVER (PARTITION BY licence_number ORDER BY load_seq) = 1
    UNION ALL BY NAME
    SELECT 'new' AS side, * EXCLUDE (file_name, record_no) FROM load_well_csv
    QUALIFY row_number() OVER (PARTITION BY licence_number ORDER BY file_name, record_no) = 1
), cells AS (
    SELECT licence_number, column_name, bool_or(side = 'old') AS in_old, bool_or(side = 'new') AS in_new,
        max(cell) FILTER (side = 'old' AND NOT list_contains(missing, cell))
            IS DISTINCT FROM max(cell) FILTER (side = 'new' AND NOT list_contains(missing, cell)) AS differs
    FROM firsts UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (side, licence_number)))), text_rules
    WHERE NOT list_contains(missing, licence_number)
    GROUP BY licence_number, column_name
)
SELECT licence_number,
    CASE WHEN NOT in_old THEN 'added' WHEN NOT in_new THEN 'removed' ELSE 'changed' END AS change_kind,
    CASE WHEN in_old AND in_new THEN string_agg(column_name, ',' ORDER BY column_name) END AS changed_columns
FROM cells
WHERE differs OR in_old <> in_new
GROUP BY licence_number, in_old, in_new
