"""Test the column, row, join and ordering operators."""

import random
from collections import Counter
from fractions import Fraction
from itertools import accumulate, product

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import desc, spark_partition_id

from pipewell.errors import SchemaError
from pipewell.operators import (
    columns,
    dedup,
    joins,
    ordering,
    profiling,
    quantiles,
    updates,
)
from tests.rows import create_df, collect_sorted


@pytest.fixture
def skewed(spark):
    """Return skewed rows as a list and a DataFrame: about a third share a hot key and a sixth have a null key."""
    rng = random.Random(5)
    rows = [
        (rng.choice(["hot", "hot", None, *map(str, rng.sample(range(60), 3))]), i)
        for i in range(600)
    ]
    return rows, create_df(
        spark, "key string, position bigint", rng.sample(rows, len(rows))
    )


def largest_task_share(df) -> float:
    partition_sizes = Counter(
        collect_sorted(df.withColumn("task", spark_partition_id()), "task")
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def test_headers_are_normalized_and_may_contain_dots(spark):
    df = columns.normalize_headers(
        spark.range(1).selectExpr("1", "2").toDF(" 10.Top Depth (mKB) ", "Approx_Lat")
    )
    assert df.columns == ["10.top_depth_(mkb)", "approx_lat"]
    assert tuple(
        columns.select_columns(df, ["approx_lat", "10.top_depth_(mkb)"]).first()
    ) == (2, 1)
    assert collect_sorted(profiling.describe_schema(df), "column_no", "data_type") == [
        (1, "int"),
        (2, "int"),
    ]


@pytest.mark.parametrize(
    "mistake",
    [
        lambda df: columns.normalize_headers(df.toDF("A b", "a_B")),
        lambda df: columns.select_columns(df, ["c"]),
        lambda df: columns.drop_columns(df, ["c"]),
        lambda df: columns.rename_columns(df, {"c": "d"}),
        lambda df: columns.rename_columns(df, {"a": "b"}),
        lambda df: columns.add_column(df, "a", "int"),
    ],
)
def test_unknown_or_duplicate_columns_raise_schema_error(spark, mistake):
    with pytest.raises(SchemaError):
        mistake(spark.range(1).selectExpr("1 AS a", "2 AS b"))


def test_strict_cast_reports_invalid_value_and_allows_nulls(spark):
    df = create_df(
        spark, "year string, day string", [("2019.0", "2015-03-07"), (None, "soon")]
    )
    assert collect_sorted(columns.cast_columns(df, {"year": "int"}), "year") == [
        2019,
        None,
    ]
    with pytest.raises(SparkRuntimeException, match="day cannot become date: soon"):
        columns.cast_columns(df, {"day": "date"}).collect()


def test_row_ids_are_consecutive_for_sparse_positions(spark):
    boundary_values = [
        sign * 2**bits + offset
        for sign in (-1, 1)
        for bits in (21, 42, 62)
        for offset in (-1, 0, 1)
    ]
    positions = sorted([-(2**63), 2**63 - 1, 0, *boundary_values])
    numbered = ordering.add_row_id(
        create_df(spark, "position bigint", zip(positions)), "position"
    )
    assert collect_sorted(numbered, "row_id", "position") == list(
        enumerate(positions, start=1)
    )


def test_sort_puts_nulls_last_and_tail_preserves_order(spark, skewed):
    _, df = skewed
    for ascending in (True, False):
        keys = [row.key for row in ordering.sort_rows(df, ["key"], ascending).collect()]
        assert keys == sorted(filter(None, keys), reverse=not ascending) + [
            None
        ] * keys.count(None)
    assert [row.position for row in ordering.tail(df, ["position"], 3).collect()] == [
        597,
        598,
        599,
    ]


def test_running_aggregates_span_range_partitions(skewed, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows, df = skewed
    actual = ordering.with_preceding_aggregates(
        df,
        ["key"],
        [desc("position")],
        total=("sum", "position"),
        low=("min", "position"),
        high=("max", "position"),
    )
    expected = []
    for key in {key for key, _ in rows}:
        positions = sorted(
            (position for row_key, position in rows if row_key == key), reverse=True
        )
        expected += zip(
            positions,
            accumulate(positions, initial=0),
            [None, *positions],
            [None] + [positions[0]] * len(positions),
        )
    assert collect_sorted(actual, "position", "total", "low", "high") == sorted(
        expected
    )


def test_row_number_without_partition_keys(skewed, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    numbered = dedup.add_row_number(skewed[1], [], ["position"])
    assert collect_sorted(numbered, "row_num", "position") == list(
        enumerate(range(600), start=1)
    )


def test_keep_first_dedup_strategies_are_equivalent(skewed):
    rows, df = skewed
    expected = sorted(dict(reversed(rows)).values())
    duplicates = dedup.find_duplicate_rows(df, ["key"], "position")
    assert (
        collect_sorted(
            dedup.dedup_keep_first(df.repartition(7), ["key"], ["position"]), "position"
        )
        == expected
    )
    assert (
        collect_sorted(
            updates.delete_matching(df, duplicates, ["position"]), "position"
        )
        == expected
    )
    assert (
        collect_sorted(
            dedup.flag_first(df, ["key"], "position").where("is_first"), "position"
        )
        == expected
    )


def test_dedup_with_collation_ignores_case_and_accents(spark):
    df = create_df(
        spark,
        "key string, position int",
        [("ab", 1), ("AB", 2), ("áb", 3), ("007", 4), ("7", 5)],
    )
    assert dedup.dedup_keep_first(df, ["key"], ["position"]).count() == 5
    assert collect_sorted(
        dedup.dedup_keep_first(df, ["key"], ["position"], "UNICODE_CI_AI"), "position"
    ) == [1, 4, 5]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, configure, how):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    _, df = skewed
    lookup = create_df(
        spark,
        "key string, label string",
        [("hot", "a"), ("hot", "b"), (None, "c"), ("3", "d"), ("?", "e")],
    )
    unsalted = joins.join_null_safe(df, lookup, ["key"], how)
    salted = joins.join_spread(df, lookup, ["key"], how, rows_per_task=10)
    assert salted.columns == unsalted.columns
    assert collect_sorted(salted, *unsalted.columns) == collect_sorted(
        unsalted, *unsalted.columns
    )


def test_salted_join_distributes_hot_key_when_key_types_differ(spark, configure):
    configure("spark.sql.adaptive.enabled", "false")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    df = spark.range(900).selectExpr("id", "1L AS key")
    lookup = spark.range(3).selectExpr("int(id) AS key")
    joined = joins.join_spread(df, lookup, ["key"], rows_per_task=10)
    assert joined.count() == 900
    assert largest_task_share(joined) < 0.25


def test_tiled_join_distributes_key_skewed_on_both_sides(spark):
    left = spark.range(120).selectExpr("id AS a", "if(id < 100, NULL, id) AS key")
    right = spark.range(110).selectExpr("id AS b", "if(id < 50, NULL, id) AS key")
    joined = joins.join_tiled(left, right, ["key"], rows_per_side=8)
    assert collect_sorted(joined, "a", "b") == [
        *product(range(100), range(50)),
        *((n, n) for n in range(100, 110)),
    ]
    assert largest_task_share(joined) < 0.25


def test_update_copies_null_values_and_ignores_null_keys(spark):
    target = create_df(
        spark, "key string, depth int", [("a", 1), ("b", 2), ("c", 3), (None, 4)]
    )
    changes = [("a", 9, 2), ("a", 8, 1), ("b", None, 3), (None, 7, 4)]
    source = create_df(spark, "key string, depth int, position int", changes)
    updated = updates.update_from(target, source, ["key"], ["depth"], ["position"])
    assert collect_sorted(updated, "key", "depth") == [
        ("a", 8),
        ("b", None),
        ("c", 3),
        (None, 4),
    ]


def test_exact_quantiles(skewed, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows, df = skewed
    actual = quantiles.exact_quantiles(
        df.selectExpr("key", "position % 37 AS n"), ["key"], "n", q=Fraction(9, 10)
    )
    for key, value in actual.collect():
        sorted_values = sorted(
            position % 37 for row_key, position in rows if row_key == key
        )
        assert value == sorted_values[-(-9 * len(sorted_values) // 10) - 1]
