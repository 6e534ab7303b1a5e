-- uses: linked_segments
WITH pipe AS (
    SELECT company_key, count(*) AS n, sum(segment_length_km) AS km,
        count(*) FILTER (exposed) AS hits, sum(segment_length_km) FILTER (exposed) AS hit_km
    FROM linked_segments GROUP BY ALL
), wells AS (
    SELECT regexp_replace(lower(company_name), '[^\p{L}\p{Nd}]', '', 'g') AS company_key, count(*) AS failed
    FROM wells_strict_clean GROUP BY ALL
)
SELECT company_key, coalesce(n, 0) AS segments, coalesce(km, 0)::DECIMAL(19,2) AS total_km,
    coalesce(hits, 0) AS exposed_segments, coalesce(hit_km, 0)::DECIMAL(19,2) AS exposed_km,
    coalesce(failed, 0) AS failed_wells,
    if(total_km > 0, 100 * failed_wells / total_km::DOUBLE, NULL) AS failures_per_100km
FROM pipe FULL JOIN wells USING (company_key)
WHERE company_key <> ''
