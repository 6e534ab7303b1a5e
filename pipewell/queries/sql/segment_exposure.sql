-- uses: linked_segments
SELECT segment_id, material, environment, located, nearby_failures, nearest_km, exposed FROM linked_segments
