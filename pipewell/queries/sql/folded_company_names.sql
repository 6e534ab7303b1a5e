SELECT regexp_replace(lower(company_name), '[^\p{L}\p{Nd}]', '', 'g') AS name, count(*) AS n
FROM (SELECT company_name FROM segments_raw UNION ALL SELECT licensee_name FROM well_failures_raw)
WHERE name <> ''
GROUP BY name
