-- uses: converted_segment_rows
WITH dated AS (
    SELECT clean, row_id, split_part(permit_approval_date, ' ', 1) AS token,
        CASE WHEN regexp_full_match(token, mdy) THEN 'mdy' WHEN regexp_full_match(token, iso) THEN 'iso'
            WHEN regexp_full_match(token, '[0-9]+') THEN 'serial' END AS date_form,
        CASE date_form WHEN 'mdy' THEN try_strptime(token, '%m/%d/%Y')::DATE WHEN 'iso' THEN try_cast(token AS DATE)
            WHEN 'serial' THEN DATE '1899-12-30' + least(try_cast(token AS DOUBLE), 9e6)::INT END AS day
    FROM converted_segment_rows
    WHERE is_first AND licence_number <> '' AND len(bad_numbers) = 0
)
SELECT * EXCLUDE (day) REPLACE (day AS permit_approval_date)
FROM (SELECT clean.*, row_id, date_form, day FROM dated WHERE year(day) BETWEEN 1 AND 9999)
