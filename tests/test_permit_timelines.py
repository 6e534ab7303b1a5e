"""Correctness and shuffle tests for splitting nearby failures at the permit date. All data is synthetic."""

import random
from datetime import date, timedelta

import pytest

from pipewell.operators import proximity
from pipewell.plans.exposure import exposure_since_permit
from pipewell.sources.scratch import stage
from tests.comparing import assert_same_rows
from tests.rows import create_df
from tests.test_data_movement import get_exchange_metrics
from tests.test_spatial import haversine_km, generate_random_sites

SEGMENT_SCHEMA = "located boolean, lat double, lon double, segment_id string, permit_approval_date date"
FAILURE_SCHEMA = "lat double, lon double, licence_number string, detection_date date"
HUB = (54.5, -115.5)


def day(offset: int) -> date:
    return date(2000, 1, 1) + timedelta(offset)


def split(spark, segments: list, failures: list) -> list:
    return exposure_since_permit(
        create_df(spark, SEGMENT_SCHEMA, segments),
        create_df(spark, FAILURE_SCHEMA, failures),
    ).collect()


def brute_force_timelines(segments: list, failures: list):
    for _, *site, segment_id, permit_date in segments:
        nearby = [
            (detection_date, licence)
            for *failure_site, licence, detection_date in failures
            if haversine_km(site, failure_site) <= 5
        ]
        dates_before = [
            detection_date
            for detection_date, _ in nearby
            if detection_date < permit_date
        ]
        failures_since = [failure for failure in nearby if failure[0] >= permit_date]
        first_failure = min(failures_since, default=(None, None))
        yield segment_id, permit_date, len(dates_before), len(failures_since), max(
            dates_before, default=None
        ), *first_failure


def create_dense_field_dfs(spark):
    """Create 250 segments and 2,000 failures on 25 sites, nearly all within range of each other."""
    site_exprs = "54.5D + id % 5 / 100 AS lat", "-115.5D + id div 5 % 5 / 100 AS lon"
    base_df = spark.range(2_000).selectExpr(
        "id", *site_exprs, "date_add(DATE '2000-01-01', int(id)) AS day"
    )
    segments_df = base_df.where("id % 8 = 0").selectExpr(
        "true AS located",
        "lat",
        "lon",
        "string(id) AS segment_id",
        "day AS permit_approval_date",
    )
    return segments_df, base_df.selectExpr(
        "lat", "lon", "string(id) AS licence_number", "day AS detection_date"
    )


@pytest.fixture(params=[10**9, 100, 1], ids=["sparse", "partly_crowded", "crowded"])
def any_crowding(request, monkeypatch):
    monkeypatch.setattr(proximity, "_LOAD_PER_TASK", request.param)


def test_failure_split_matches_brute_force_with_and_without_skew(spark, any_crowding):
    rng = random.Random(1)
    sites = generate_random_sites(1, 25, 5) + [HUB] * 20
    segments = [
        (True, *rng.choice(sites), f"s{i}", day(rng.randrange(30))) for i in range(300)
    ]
    failures = [
        (*rng.choice(sites), f"w{i}", day(rng.randrange(5, 25))) for i in range(300)
    ]
    assert_same_rows(
        split(spark, segments, failures), brute_force_timelines(segments, failures)
    )


def test_handles_timeline_larger_than_window_buffer(spark):
    segments = [(True, *HUB, f"s{i}", day(i)) for i in range(-1, 13_000, 333)]
    failures = [(*HUB, f"w{i}", day(2 * i)) for i in range(6_000)]
    assert_same_rows(
        split(spark, segments, failures), brute_force_timelines(segments, failures)
    )


def test_preserves_nulls_and_duplicate_rows(spark, any_crowding):
    permits = [("a", day(2)), ("a", day(2)), (None, day(4)), ("undated", None)]
    segments = [
        *((True, *HUB, *permit) for permit in permits),
        (False, None, None, "unlocated", day(2)),
    ]
    reports = [
        ("w0", None),
        ("w1", day(1)),
        ("w1", day(1)),
        (None, day(2)),
        ("w2", day(2)),
        (None, day(5)),
    ]
    failures = [
        *((*HUB, *report) for report in reports),
        (54.51, -115.5, None, day(2)),
        (None, None, "w3", day(3)),
    ]
    expected = [
        *[("a", day(2), 3, 4, day(1), day(2), "w2")] * 2,
        (None, day(4), 6, 1, day(2), day(5), None),
        ("undated", None, 0, 7, None, day(1), "w0"),
    ]
    assert_same_rows(split(spark, segments, failures), expected)


def test_handles_empty_segments_or_failures(spark):
    segments_df, failures_df = create_dense_field_dfs(spark)
    assert not exposure_since_permit(segments_df.limit(0), failures_df).collect()
    unexposed_rows = exposure_since_permit(segments_df, failures_df.limit(0)).collect()
    assert [row[2:] for row in unexposed_rows] == [(0, 0, None, None, None)] * 250


@pytest.mark.parametrize(
    "load, most_rows", [(10**9, 17_000), (100, 70_000)], ids=["sparse", "crowded"]
)
def test_timelines_are_shuffled_once_and_only_for_skewed_cubes(
    spark, monkeypatch, load, most_rows
):
    monkeypatch.setattr(proximity, "_LOAD_PER_TASK", load)
    result_df = exposure_since_permit(*create_dense_field_dfs(spark))
    assert len(result_df.collect()) == 250
    # The failures produce at most 16,000 rows across their cubes and at most 50,000 timeline rows.
    assert (
        sum(row_count for row_count, _ in get_exchange_metrics(result_df, "Exchange"))
        < most_rows
    )


def test_task_count_scales_with_load_and_heavy_site_marks_cube_as_skewed(spark):
    weight_expr = f"if(id = 0, 2, 0.25D) * {proximity._LOAD_PER_TASK} AS weight"
    sites_df = stage(
        spark.range(81).selectExpr("double(id) AS lat", "0D AS lon", weight_expr)
    )
    skewed_cubes_df, num_tasks = proximity.estimate_cube_skew(
        sites_df, sites_df.limit(0), 5
    )
    assert (
        skewed_cubes_df.collect()
        == proximity.with_cube(sites_df.where("lat = 0"), 5)
        .select(*proximity.CUBE_COLUMNS)
        .collect()
    )
    assert num_tasks == 20
