-- uses: text_rules
WITH firsts AS (
    SELECT if(list_contains(missing, licensee_name), NULL, licensee_name) AS company_name,
        try_cast(regexp_extract(failure_top_depth_mkb, number, 1) AS DOUBLE) AS depth
    FROM well_failures_raw, text_rules
    QUALIFY row_number() OVER (
        PARTITION BY if(list_contains(missing, licence_number), NULL, licence_number) ORDER BY load_seq) = 1
)
SELECT company_name, count(*) AS failure_count, avg(depth) FILTER (isfinite(depth)) AS avg_top_depth
FROM firsts WHERE company_name IS NOT NULL GROUP BY ALL
