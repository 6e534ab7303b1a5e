-- uses: segment_events
SELECT amendment_id, change_type, pipeline_licence_segment_id,
    CASE WHEN coalesce(pipeline_licence_segment_id, '') = '' THEN 'no_id'
        WHEN change_type = 'upsert' THEN fault ELSE 'unknown_change_type' END AS problem
FROM converted_segment_rows ANTI JOIN segment_events USING (amendment_id)
WHERE amendment_id IS NOT NULL
