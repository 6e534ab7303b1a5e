-- uses: merge_segment_amendments
SELECT * FROM merge_segment_amendments
