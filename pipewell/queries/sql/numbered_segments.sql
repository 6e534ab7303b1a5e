SELECT load_seq, pipeline_licence_segment_id, row_number() OVER (ORDER BY load_seq) AS row_id FROM segments_raw
