-- uses: raw_column_info
SELECT dataset, column_name, column_no, row_count, non_null_count, row_count - non_null_count AS null_count,
    (row_number() OVER (PARTITION BY dataset ORDER BY null_count, column_name))::INT AS null_rank
FROM raw_column_info
