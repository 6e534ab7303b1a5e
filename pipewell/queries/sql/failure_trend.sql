-- uses: wells_strict_clean
SELECT (year(detection_date) // 10 * 10)::INT AS period_start, count(*) AS failures,
    failures - lag(failures) OVER (ORDER BY period_start) AS failures_change,
    failures_change / lag(failures) OVER (ORDER BY period_start) AS change_ratio
FROM wells_strict_clean
GROUP BY period_start
