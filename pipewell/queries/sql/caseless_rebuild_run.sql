-- uses: segments_strict_clean, wells_strict_clean
-- Folding case and accents stands in for the collation, with which it agrees on Latin letters and digits.
WITH raw AS (
    SELECT *, row_number() OVER (PARTITION BY dataset ORDER BY load_seq) AS row_id
    FROM (SELECT 'segments' AS dataset, load_seq, pipeline_licence_segment_id AS key_value FROM segments_raw
        UNION ALL SELECT 'wells', load_seq, licence_number FROM well_failures_raw)
), firsts AS (
    SELECT dataset, min(row_id) AS row_id, first(key_value ORDER BY load_seq) AS key_value, count(*) AS raw_rows,
        count(DISTINCT [raw.key_value]) AS spellings
    FROM raw GROUP BY dataset, strip_accents(lower(raw.key_value))
)
SELECT * FROM firsts
SEMI JOIN (SELECT 'segments' AS dataset, row_id FROM segments_strict_clean
    UNION ALL SELECT 'wells', row_id FROM wells_strict_clean) USING (dataset, row_id)
