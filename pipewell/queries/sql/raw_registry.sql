SELECT * FROM segments_raw
