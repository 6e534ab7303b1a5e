-- uses: segment_history
WITH owned AS (
    SELECT valid_from, nullif(regexp_replace(lower(company_name), '[^\p{L}\p{Nd}]', '', 'g'), '') AS to_company,
        lag(to_company) OVER versions AS from_company, lag(valid_to) OVER versions AS previous_end
    FROM segment_history
    WINDOW versions AS (PARTITION BY segment_id ORDER BY version_no)
)
SELECT date_trunc('month', valid_from)::DATE AS month_start, from_company, to_company, count(*) AS transfers
FROM owned
WHERE previous_end = valid_from AND from_company <> to_company
GROUP BY ALL
