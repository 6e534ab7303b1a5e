"""Statistical models. Each is fitted on aggregates where possible and reports its error against a baseline."""

# Hold out about 20% of segments. Splitting by id keeps the train/test assignment stable across runs.
IS_HELD_OUT = "coalesce(substring(segment_id, -1) IN ('0', '5'), false)"
