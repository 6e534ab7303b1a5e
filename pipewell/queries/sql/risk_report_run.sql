-- uses: ranked_segments, failure_hotspots
SELECT segment_id, company_name, material, environment, segment_length_km, nearby_failures, nearest_km,
    cell_row, cell_col, failures AS cell_failures, risk_ratio, priority_rank
FROM ranked_segments LEFT JOIN failure_hotspots USING (cell_row, cell_col)
