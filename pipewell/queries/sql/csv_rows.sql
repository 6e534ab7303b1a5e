-- uses: csv_records, text_rules
SELECT dataset, file_name, record_seq, csv_text, header,
    row_number() OVER (PARTITION BY dataset ORDER BY file_name, record_seq) AS row_no,
    [if(list_contains(missing, f), NULL, f) FOR f IN list_resize(fields, len(header))] AS cells
FROM csv_records, text_rules
WHERE NOT is_header AND csv_text <> '' AND len(fields) <= len(header)
