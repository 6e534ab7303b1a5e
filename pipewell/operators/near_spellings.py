"""Find all pairs of strings within Levenshtein distance 2 without a cross join.

Split the shorter string of such a pair into six segments. Two edits affect at most two segments, so the
other four appear unchanged in the longer string, shifted by at most two positions. Each string is
therefore assigned to one bucket for every combination of two segments and their shifts; with no shift,
it is an anchor. Candidate pairs consist of an anchor and another string in the same bucket.

Names often share long substrings, such as a legal suffix, so buckets can be oversized. These are never
compared pairwise. Their strings match outside the two chosen segments, so only those segments are
re-bucketed in the same way. They shrink to a third of the length each iteration, and the work per
string does not grow with its length.
"""

from functools import reduce
from itertools import combinations

from pyspark.sql import DataFrame

from pipewell.functions.sql import explode_rows
from pipewell.operators.aggregates import summarize
from pipewell.session import get_shuffle_partitions
from pipewell.sources.scratch import stage

_MAX_EDIT_DISTANCE = 2
_NUM_SEGMENTS = 6
# Possible length changes of the two chosen segments, given that the total length does not decrease.
_LENGTH_DELTAS = [
    (first, second)
    for first in range(-_MAX_EDIT_DISTANCE, _MAX_EDIT_DISTANCE + 1)
    for second in range(-_MAX_EDIT_DISTANCE, _MAX_EDIT_DISTANCE + 1)
    if abs(first) + abs(second) <= _MAX_EDIT_DISTANCE and first + second >= 0
]


def find_near_spellings(
    df: DataFrame, column: str, anchors_per_bucket: int = 256
) -> DataFrame:
    """Return pairs ``text_a`` < ``text_b`` with an ``edit_distance`` of 1 or 2.

    The input should be a materialized column of distinct strings. ``anchors_per_bucket`` is the threshold
    above which re-bucketing is cheaper than pairwise comparison. It does not affect the result.
    """
    pending = df.selectExpr(
        f"{column} AS text", f"{column} AS rest", "0L AS bucket", "true AS is_anchor"
    )
    matches = []
    while True:
        # Bucketing expands the row count about 100x, so repartition across all tasks first.
        bucketed = _assign_buckets(
            pending.repartition(
                get_shuffle_partitions(df.sparkSession), "text", "bucket"
            )
        )
        anchors = bucketed.where("is_anchor")
        # Anchors with at most two characters left are all within two edits of each other, so all are true matches.
        is_oversized = f"count(*) > {anchors_per_bucket} AND max(length(rest)) > {_MAX_EDIT_DISTANCE} AS is_crowded"
        oversized = stage(
            summarize(anchors, ["bucket"], is_oversized).where("is_crowded")
        )
        matches.append(
            _compare_candidates(
                bucketed, anchors.join(oversized, "bucket", "left_anti")
            )
        )
        if oversized.isEmpty():
            return reduce(DataFrame.unionByName, matches).distinct()
        pending = stage(bucketed.join(oversized, "bucket", "left_semi"))


def _assign_buckets(df: DataFrame) -> DataFrame:
    def offset_expr(segment_index: str) -> str:
        return f"int(anchor_length * ({segment_index}) div {_NUM_SEGMENTS})"

    def substring_expr(start: str, end: str) -> str:
        return f"substring(rest, {start} + 1, {end} - {start})"

    unchanged = [
        substring_expr("0", "start_1"),
        substring_expr("end_1", "start_2"),
        substring_expr("end_2", "length(rest)"),
    ]
    return (
        df.selectExpr(
            "*",
            explode_rows(
                {"growth_1": str(a), "growth_2": str(b)} for a, b in _LENGTH_DELTAS
            ),
        )
        .selectExpr(
            "*",
            "bigint(length(rest) - growth_1 - growth_2) AS anchor_length",
            explode_rows(
                {"piece_1": str(a), "piece_2": str(b)}
                for a, b in combinations(range(_NUM_SEGMENTS), 2)
            ),
        )
        .selectExpr(
            "*",
            f"{offset_expr('piece_1')} AS start_1",
            f"{offset_expr('piece_1 + 1')} + growth_1 AS end_1",
            f"{offset_expr('piece_2')} + growth_1 AS start_2",
            f"{offset_expr('piece_2 + 1')} + growth_1 + growth_2 AS end_2",
        )
        .where("anchor_length >= 0 AND start_1 <= end_1 AND start_2 <= end_2")
        .selectExpr(
            "text",
            f"concat({substring_expr('start_1', 'end_1')}, {substring_expr('start_2', 'end_2')}) AS rest",
            f"xxhash64(bucket, anchor_length, piece_1, piece_2, {', '.join(unchanged)}) AS bucket",
            "is_anchor AND growth_1 = 0 AND growth_2 = 0 AS is_anchor",
        )
    )


def _compare_candidates(bucketed: DataFrame, anchors: DataFrame) -> DataFrame:
    """Compare each string with the anchors in its bucket and keep pairs within the maximum edit distance.

    Forces a sort-merge join because Spark underestimates the bucketed row count. AQE splits large buckets.
    """
    return (
        bucketed.join(
            anchors.selectExpr("bucket", "text AS anchor").hint("merge"), "bucket"
        )
        .where("text <> anchor")
        .selectExpr(
            "least(text, anchor) AS text_a",
            "greatest(text, anchor) AS text_b",
            f"levenshtein(text, anchor, {_MAX_EDIT_DISTANCE}) AS edit_distance",
        )
        .where("edit_distance > 0")
    )
