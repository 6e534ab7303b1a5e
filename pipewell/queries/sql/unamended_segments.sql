SELECT load_seq, pipeline_licence_segment_id
FROM segments_raw ANTI JOIN segment_amendments USING (pipeline_licence_segment_id)
