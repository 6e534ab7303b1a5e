-- uses: text_rules
SELECT field_name, count(*) AS reports, avg(depth) FILTER (isfinite(depth)) AS avg_top_depth
FROM (SELECT field_name, try_cast(regexp_extract(failure_top_depth_mkb, number, 1) AS DOUBLE) AS depth
    FROM well_failures_raw, text_rules)
WHERE field_name IS NOT NULL
GROUP BY field_name
