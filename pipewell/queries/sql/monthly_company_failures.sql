-- uses: wells_strict_clean
WITH dated AS (
    SELECT company_name, date_trunc('month', detection_date)::DATE AS month
    FROM wells_strict_clean WHERE company_name <> ''
), calendar AS (
    SELECT company_name, unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month_start
    FROM dated GROUP BY company_name
)
SELECT company_name, month_start, count(*) FILTER (month = month_start) AS failures,
    count(*) FILTER (date_diff('month', month, month_start) BETWEEN 0 AND 11) AS trailing_12,
    count(*) FILTER (month <= month_start) AS running_total
FROM calendar JOIN dated USING (company_name)
GROUP BY ALL
