-- uses: wells_lenient_clean
SELECT company_name, count(*) AS failure_count, avg(failure_top_depth_mkb) AS avg_top_depth
FROM wells_lenient_clean
WHERE company_name IS NOT NULL
GROUP BY company_name
