-- uses: converted_segment_rows, converted_well_rows
WITH found AS (
    SELECT 'segments' AS dataset, load_seq, number, unnest(bad_numbers) AS v
    FROM converted_segment_rows WHERE is_first AND fault = 'unconvertible'
    UNION ALL
    SELECT 'segments', load_seq, number, {name: 'permit_approval_date', raw: permit_approval_date, failed: true}
    FROM converted_segment_rows WHERE is_first AND fault = 'unconvertible' AND permit_day IS NULL
    UNION ALL
    SELECT 'wells', load_seq, number, unnest(bad_values)
    FROM converted_well_rows WHERE is_first AND fault = 'unconvertible'
)
SELECT dataset, load_seq, v.name AS column_name, v.raw AS raw_value,
    CASE WHEN v.name LIKE '%date' THEN 'bad_date'
        WHEN regexp_matches(v.raw, number) THEN 'overflow' ELSE 'not_number' END AS problem
FROM found
