-- uses: csv_records
SELECT dataset, file_name, len(header)::INT AS column_count, array_to_string(header, ',') AS column_names,
    count(*) FILTER (NOT is_header AND csv_text = '') AS empty_records,
    count(*) FILTER (NOT is_header AND csv_text <> '' AND len(fields) < len(header)) AS short_records,
    count(*) FILTER (NOT is_header AND csv_text <> '' AND len(fields) = len(header)) AS good_records,
    count(*) FILTER (NOT is_header AND csv_text <> '' AND len(fields) > len(header)) AS long_records
FROM csv_records
GROUP BY dataset, file_name, header
