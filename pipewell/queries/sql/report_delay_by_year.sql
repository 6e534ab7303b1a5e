-- uses: wells_strict_clean
WITH years AS (
    SELECT year(detection_date)::INT AS detection_year, count(*) AS failures,
        count(*) FILTER (delay < 0) AS negative_delays, count(*) FILTER (delay > 365) AS over_a_year,
        list(delay ORDER BY delay) FILTER (delay >= 0) AS delays
    FROM (SELECT *, (report_date - detection_date)::INT AS delay FROM wells_strict_clean)
    GROUP BY ALL
)
SELECT * EXCLUDE (delays), delays[(len(delays) + 1) // 2] AS median_days,
    delays[(9 * len(delays) + 9) // 10] AS p90_days, list_avg(delays) AS mean_days
FROM years
