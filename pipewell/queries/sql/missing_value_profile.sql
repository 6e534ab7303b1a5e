-- uses: csv_rows
WITH names AS (
    SELECT DISTINCT dataset, unnest(header) AS column_name, generate_subscripts(header, 1)::INT AS column_no
    FROM csv_records WHERE is_header
)
SELECT dataset, column_name, column_no, count(row_no) AS row_count, count(cells[column_no]) AS non_null_count,
    row_count - non_null_count AS null_count,
    (row_number() OVER (PARTITION BY dataset ORDER BY null_count, column_name))::INT AS null_rank
FROM names LEFT JOIN csv_rows USING (dataset)
GROUP BY dataset, column_name, column_no
