-- uses: segment_ends
WITH RECURSIVE reached(segment_id, target, hops) USING KEY (segment_id) AS (
    SELECT segment_id, target, 0 FROM segment_ends WHERE exposed
    UNION ALL
    SELECT DISTINCT next.segment_id, next.target, hops + 1
    FROM reached JOIN segment_ends next ON next.source = reached.target
    WHERE NOT EXISTS (FROM recurring.reached known WHERE known.segment_id IS NOT DISTINCT FROM next.segment_id)
)
SELECT segment_id, hops FROM reached
