-- uses: ranked_segments
SELECT priority_rank::INT AS priority_rank, segment_id, material, environment, risk_ratio, nearby_failures
FROM ranked_segments WHERE priority_rank <= 100
