"""Skew handling: queries return the same rows when every join is salted and every group spans multiple tasks."""

import pytest

from pipewell.operators import joins, proximity
from pipewell.operators.proximity import join_sites_within_radius
from pipewell.sources.scratch import stage
from tests.test_spatial import haversine_km

QUERIES = [
    "csv_link_run",
    "damaged_intervals",
    "duplicate_conflicts",
    "exposure_since_permit",
    "inspection_plan_by_company",
    "link_nearby",
    "load_well_csv",
    "measure_correlations",
    "segment_history",
]


@pytest.fixture
def everything_is_large(configure, monkeypatch):
    original_parts_per_key = joins._parts_per_key
    monkeypatch.setattr(
        joins, "_parts_per_key", lambda df, keys, _: original_parts_per_key(df, keys, 6)
    )
    monkeypatch.setattr(joins, "_BYTES_PER_ROW", 0)
    monkeypatch.setattr(proximity, "_LOAD_PER_TASK", 6)
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")


def test_salts_every_key_when_many_keys_are_skewed(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = spark.range(150_000).selectExpr("id", "id % 1500 AS key")
    joined_df = joins.join_spread(
        df, spark.range(1_500).toDF("key"), ["key"], rows_per_task=5
    )
    counts_df = (
        joined_df.selectExpr("key", "spark_partition_id() AS task")
        .groupBy("key", "task")
        .count()
    )
    total_count, max_count = counts_df.selectExpr("sum(count)", "max(count)").first()
    assert total_count == 150_000 and max_count < 100


def test_skewed_grid_cell_is_split_across_tasks(spark):
    sites_df = spark.range(100).selectExpr(
        "54.5D + id % 10 / 100 AS lat", "-115.5D + id div 10 / 100 AS lon"
    )
    daily_df = sites_df.selectExpr("*", "explode(sequence(1, 400)) AS day")
    pairs_df = join_sites_within_radius(
        sites_df.where("lat = 54.5 AND lon = -115.5"),
        stage(daily_df),
        5,
        may_crowd=True,
    )
    rows_per_task = [
        n
        for _, n in pairs_df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    ]
    assert sum(rows_per_task) == 400 * sum(
        haversine_km((54.5, -115.5), site) <= 5 for site in sites_df.collect()
    )
    assert max(rows_per_task) < sum(rows_per_task) / 2
