-- uses: pairs_within_20_km
SELECT segment_id, licence_number, distance_km FROM pairs_within_20_km WHERE distance_km <= 5
