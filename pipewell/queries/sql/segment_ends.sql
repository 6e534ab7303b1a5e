-- uses: linked_segments
SELECT s.segment_id, s.exposed, s.segment_length_km,
    nullif(raw.segment_from_facility, '') AS source, nullif(raw.segment_to_facility, '') AS target
FROM linked_segments s JOIN converted_segment_rows raw USING (row_id)
