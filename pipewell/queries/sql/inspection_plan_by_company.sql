-- uses: ranked_segments
SELECT company_key, row_number() OVER in_order AS plan_rank, segment_id, segment_length_km,
    (sum(segment_length_km) OVER in_order)::DECIMAL(19,2) AS cumulative_km,
    (sum(segment_length_km) OVER (PARTITION BY company_key))::DECIMAL(19,2) AS company_km
FROM ranked_segments
WHERE segment_length_km > 0 AND company_key IS NOT NULL
WINDOW in_order AS (PARTITION BY company_key ORDER BY priority_rank)
QUALIFY 10 * (cumulative_km - segment_length_km) < company_km
