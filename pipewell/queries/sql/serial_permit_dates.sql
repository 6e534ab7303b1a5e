SELECT load_seq,
    CASE WHEN year(DATE '1900-01-01' + (n - 1)) <= 9999 THEN DATE '1900-01-01' + (n - 1) END AS calendar_date,
    CASE WHEN year(DATE '1899-12-30' + n) <= 9999 THEN DATE '1899-12-30' + n END AS spreadsheet_date
FROM (
    SELECT load_seq,
        CASE WHEN regexp_full_match(permit_approval_date, '[0-9]+')
            THEN least(permit_approval_date::DOUBLE, 9e6)::INT END AS n
    FROM segments_raw
)
