-- uses: wells_repaired_century
SELECT (year(final_drill_date) // 10 * 10)::INT AS drill_decade, 5 * (4 * age_days // 7305) AS age_from,
    count(*) AS failures, failures / sum(failures) OVER cohort AS cohort_share,
    sum(failures) OVER (cohort ORDER BY age_from) / sum(failures) OVER cohort AS cumulative_share
FROM wells_repaired_century
WHERE age_days >= 0
GROUP BY drill_decade, age_from
WINDOW cohort AS (PARTITION BY drill_decade)
