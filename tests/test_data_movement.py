"""Full rows and the keys of large tables are not broadcast, and rows with unique keys are not shuffled."""

import pytest

from pipewell.operators import dedup
from pipewell.plans import cleaning_audits, quality, strict
from pipewell.schemas import SEGMENT_KEY
from pipewell.sources.keyed_table import KeyedTable
from pipewell.sources.scratch import stage
from tests.rows import create_raw_segments_df, make_segment, collect_sorted

ROW_COUNT = 20_000


def get_exchange_metrics(df, node_name):
    """Return (rows, bytes) for each 'Exchange' or 'BroadcastExchange' node of an already collected DataFrame."""

    def visit(node):
        if node.nodeName() == node_name:
            row_metric = (
                "shuffleRecordsWritten" if node_name == "Exchange" else "numOutputRows"
            )
            yield tuple(
                node.metrics().apply(name).value() for name in (row_metric, "dataSize")
            )
        if node.nodeName().endswith("QueryStage"):
            yield from visit(node.plan())
        for index in range(node.children().size()):
            yield from visit(node.children().apply(index))

    return list(visit(df._jdf.queryExecution().executedPlan().executedPlan()))


@pytest.mark.parametrize("words", [1, 1 << 19])
def test_duplicate_keys_are_never_marked_unique_even_with_saturated_filter(
    spark, monkeypatch, words
):
    monkeypatch.setattr(dedup, "_FILTER_WORDS", words)
    df = spark.range(2_000).selectExpr(
        "id", "nullif(if(id < 600, id div 2, id), 0) AS key"
    )
    unique_ids, candidate_ids = (
        collect_sorted(split_df, "id") for split_df in dedup.split_unique(df, ["key"])
    )
    assert sorted(unique_ids + candidate_ids) == list(range(2_000)) and candidate_ids[
        :600
    ] == list(range(600))
    assert len(candidate_ids) == (2_000 if words == 1 else 600)


def test_counts_conflicts_without_broadcasting_rows(spark):
    column_exprs = [
        "if(id % 2 = 0, '', 'x') AS note",
        *(f"'same' AS column_{i}" for i in range(40)),
    ]
    raw_df = spark.range(ROW_COUNT).selectExpr(
        "id AS load_seq", "string(id div 2) AS key", *column_exprs
    )
    conflicts_df = quality.duplicate_conflicts(stage(raw_df), "key")
    assert [row for row in conflicts_df.collect() if row.differing_rows] == [
        ("note", *[ROW_COUNT // 2] * 3)
    ]
    assert get_exchange_metrics(conflicts_df, "Exchange") and not get_exchange_metrics(
        conflicts_df, "BroadcastExchange"
    )


def test_finds_rejects_without_shuffling_rows_with_unique_keys(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    overrides_df = spark.range(ROW_COUNT).selectExpr(
        "id AS load_seq",
        f"string(greatest(id, 2)) AS {SEGMENT_KEY}",
        "if(id IN (2, 7), '', '1') AS licence_number",
    )
    raw_df = stage(
        overrides_df.crossJoin(
            create_raw_segments_df(spark, make_segment(1, "1"))
            .drop(*overrides_df.columns)
            .hint("broadcast")
        )
    )
    rejects_df = cleaning_audits.get_rejected_rows(raw_df, strict.SEGMENTS)
    reasons = sorted((row.load_seq, row.reason) for row in rejects_df.collect())
    assert reasons == [(1, "duplicate"), (2, "duplicate"), (7, "no_licence")]
    assert (
        0
        < sum(size for _, size in get_exchange_metrics(rejects_df, "Exchange"))
        < 100 * ROW_COUNT
    )


@pytest.mark.parametrize(
    "highest, winners", [(False, [0, 0, 1, 2]), (True, [0, 2, 0, 0])]
)
def test_merges_large_batches_without_broadcasting_their_keys(
    spark, configure, tmp_path, highest, winners
):
    configure("spark.sql.autoBroadcastJoinThreshold", "100k")
    table = KeyedTable(spark, str(tmp_path), ["key"], ["position"], highest)
    null_exprs = [f"string(NULL) AS column_{i}" for i in range(60)]
    for batch, positions in enumerate(["5, 1, 7, 3", "5, 2, NULL, 2", "5, 3, 7, 1"]):
        key_expr = f"nullif(if(id < 4, id, id + {batch * ROW_COUNT}), 1) AS key"
        position_expr = f"get(array({positions}), int(id)) AS position"
        table.merge(
            spark.range(ROW_COUNT).selectExpr(
                "id", key_expr, position_expr, f"{batch} AS batch", *null_exprs
            )
        )
    current_df = table.read().select("id", "batch")
    actual = sorted(current_df.collect())
    assert actual == [
        *enumerate(winners),
        *((row_id, batch) for row_id in range(4, ROW_COUNT) for batch in range(3)),
    ]
    assert max(
        row_count
        for row_count, _ in get_exchange_metrics(current_df, "BroadcastExchange")
    ) <= len(winners)
