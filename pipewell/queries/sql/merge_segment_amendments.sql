-- uses: segment_events
SELECT * EXCLUDE (issued_at, withdrawn)
FROM segment_events
QUALIFY NOT withdrawn AND row_number() OVER (
    PARTITION BY pipeline_licence_segment_id ORDER BY issued_at DESC NULLS LAST, amendment_id DESC) = 1
