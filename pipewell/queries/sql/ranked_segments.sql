-- uses: risk_by_factor
SELECT linked_segments.*, risk_ratio,
    row_number() OVER (ORDER BY risk_ratio DESC, nearby_failures DESC, segment_id NULLS LAST) AS priority_rank
FROM linked_segments JOIN risk_by_factor USING (material, environment)
