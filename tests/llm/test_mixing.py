"""Test that source targets match an iterative redistribution reference, and that sampling meets them."""

import math
from collections import Counter, defaultdict

import pytest

from pipewell.llm.mixing import MixingConfig, mix_sources, build_mixing_plan
from tests.llm.corpora import (
    make_documents_df,
    sort_rows,
    make_edge_case_rows,
    make_random_text,
)

SOURCES = {"hot": 300, "Zeta": 40, "alpha": 2, "é": 60, "￿": 1, "😀": 25, None: 4}
ROWS = [
    (doc_id, make_random_text(doc_id, 1 + doc_id * 7 % 40), source)
    for doc_id, source in enumerate(
        source for source, count in SOURCES.items() for _ in range(count)
    )
] + [(1_000, None, "blank"), (1_001, "a b\x0bc\x1cd", "hot")]


def compute_redistributed_targets(source_sizes):
    sorted_sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights, targets = {
        source: 1 + index % 3 for index, source in enumerate(sorted_sources)
    }, {}
    while True:
        budget_per_weight = (sum(source_sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            source
            for source, weight in weights.items()
            if budget_per_weight * weight > 3 * source_sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: budget_per_weight * weight for source, weight in weights.items()
            }
        targets |= {source: 3 * source_sizes[source] for source in capped_sources}
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in capped_sources
        }


def test_each_source_is_within_one_document_of_its_target(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    plan = build_mixing_plan(make_documents_df(spark, ROWS)).collect()
    source_sizes = Counter()
    rows_by_source = defaultdict(list)
    for _, text, source in ROWS:
        source_sizes[source] += len((text or "").encode().split())
    for row in plan:
        rows_by_source[row.source].append(row)
    for source, target in compute_redistributed_targets(source_sizes).items():
        rows, expected_copies = rows_by_source[source], target / max(
            source_sizes[source], 1
        )
        assert all(
            row.source_size == source_sizes[source]
            and row.target == pytest.approx(target)
            for row in rows
        )
        assert {row.copies for row in rows} <= {
            math.floor(expected_copies),
            math.ceil(expected_copies),
        }
        assert abs(sum(row.copies * row.size for row in rows) - target) <= max(
            row.size for row in rows
        )
    assert sort_rows(
        build_mixing_plan(make_documents_df(spark, ROWS[::-1]).repartition(5)).collect()
    ) == sort_rows(plan)


def test_explicit_weights_exclude_unlisted_sources(spark):
    rows = [
        (doc_id, "two words", source)
        for doc_id, source in enumerate(["a", "b", "c", None] * 30)
    ]
    mixed_df = mix_sources(
        make_documents_df(spark, rows), MixingConfig({"a": 3, None: 1}, volume=0.5)
    )
    assert Counter(row.source for row in mixed_df.collect()) == {"a": 45, None: 15}


def test_edge_case_rows_preserve_schema_and_match_planned_counts(spark):
    docs_df = make_documents_df(spark, make_edge_case_rows())
    mixed_df = mix_sources(docs_df)
    planned_counts = Counter()
    for row in build_mixing_plan(docs_df).collect():
        planned_counts[row.doc_id] += row.copies
    assert mixed_df.dtypes == docs_df.dtypes and planned_counts[904] == 6
    assert Counter(row.doc_id for row in mixed_df.collect()) == planned_counts


def test_heavily_duplicated_row_is_distributed_across_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = [(None, "two words", "a")] * 1_000 + [
        (doc_id, "two words", "b") for doc_id in range(2_000)
    ]
    mixed_df = mix_sources(
        make_documents_df(spark, rows), MixingConfig({"a": 1, "b": 1})
    )
    partition_assignments = mixed_df.selectExpr(
        "doc_id", "spark_partition_id() AS task"
    ).collect()
    copies_per_partition = Counter(
        row.task for row in partition_assignments if row.doc_id is None
    )
    assert len(partition_assignments) == 3_000 and copies_per_partition.total() == 1_500
    assert len(copies_per_partition) >= 3


def test_empty_input_returns_no_rows(spark):
    assert mix_sources(make_documents_df(spark, [])).collect() == []
