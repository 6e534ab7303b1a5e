SELECT load_seq, licensee_name, licence_number,
    row_number() OVER (ORDER BY licensee_name NULLS LAST, load_seq) AS position
FROM well_failures_raw
