-- uses: segments_lenient_clean, failures_by_company, csv_file_audit
WITH cells AS (
    SELECT 'segments_clean' AS export_name, [*COLUMNS(*)] AS absent
    FROM (SELECT count(*) - count(COLUMNS(*)) FROM segments_lenient_clean)
    UNION ALL
    SELECT 'wells_clean', [*COLUMNS(*)] FROM (SELECT count(*) - count(COLUMNS(*)) FROM wells_lenient_clean)
    UNION ALL
    SELECT 'failures_by_company', [*COLUMNS(*)] FROM (SELECT count(*) - count(COLUMNS(*)) FROM failures_by_company)
), read AS (
    SELECT dataset || '_clean' AS export_name,
        sum(short_records + good_records)::BIGINT AS rows_in, sum(long_records)::BIGINT AS rows_quarantined
    FROM csv_file_audit GROUP BY dataset
    UNION ALL
    SELECT 'failures_by_company', count(*), 0 FROM wells_lenient_clean
), written AS (
    SELECT 'segments_clean' AS export_name, count(*) AS rows_out FROM segments_lenient_clean
    UNION ALL SELECT 'wells_clean', count(*) FROM wells_lenient_clean
    UNION ALL SELECT 'failures_by_company', count(*) FROM failures_by_company
)
SELECT export_name, rows_in, rows_quarantined, rows_out,
    len(absent)::INT AS column_count, list_sum(absent)::BIGINT AS null_cells
FROM read JOIN written USING (export_name) JOIN cells USING (export_name)
