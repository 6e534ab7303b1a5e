-- uses: csv_rows
SELECT dataset, 'head' AS side, row_no, file_name, csv_text FROM csv_rows WHERE row_no <= 5
UNION ALL
SELECT dataset, 'tail', row_no, file_name, csv_text FROM csv_rows
QUALIFY row_no > count(*) OVER (PARTITION BY dataset) - 5
