-- Every archived record with its unquoted fields and its file's normalised header.
WITH split AS (
    SELECT *,
        record_seq = min(record_seq) OVER (PARTITION BY dataset, file_name) AS is_header,
        [if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f)
            FOR f IN regexp_extract_all(csv_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
    FROM (SELECT 'segments' AS dataset, * FROM segment_csv UNION ALL SELECT 'wells', * FROM well_csv)
)
SELECT split.*, [replace(lower(regexp_replace(f, '^\s+|\s+$', '', 'g')), ' ', '_') FOR f IN head.fields] AS header
FROM split JOIN split head USING (dataset, file_name)
WHERE head.is_header
