"""Validate approximate queries against exact results, and models against holdout data and ground truth."""

import random
from collections import Counter
from datetime import date, datetime

import numpy as np
import pandas as pd
import pytest
from pipewell.models import (
    cell_forecast,
    exposure_model,
    factor_effects,
    wall_thickness,
)
from pipewell.models.adjusted_trend import compute_adjusted_trend
from pipewell.plans import exposure, inspections, strict
from pipewell.plans.facts import failure_facts, segment_facts
from pipewell.queries import failures as failure_queries
from pipewell.queries import quality, risk
from pipewell.sources.tables import read_table
from tests.comparing import run_statement
from tests.rows import (
    create_df,
    create_raw_segments_df,
    create_raw_wells_df,
    make_segment,
    collect_sorted,
    make_well,
)


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def run_statement_as_pandas(name: str, data_dir: str) -> pd.DataFrame:
    return run_statement(name, data_dir).to_pandas()


def build_segment_facts(spark, *rows: dict):
    return segment_facts(
        strict.clean(create_raw_segments_df(spark, *rows), strict.SEGMENTS)
    )


def test_column_cardinality(spark, data_dir):
    exact = (
        run_statement_as_pandas("raw_cells", data_dir)
        .groupby(["dataset", "column_name"])
        .cell.agg(["count", "nunique"])
    )
    actual = quality.approx_column_cardinality(spark, data_dir).collect()
    assert len(actual) == len(exact)
    for dataset, column, non_null_count, estimate in actual:
        count, distinct_count = exact.loc[dataset, column]
        assert non_null_count == count
        assert abs(estimate - distinct_count) <= 0.05 * distinct_count


def test_frequent_values(spark, data_dir):
    raw = run_statement_as_pandas("raw_registry", data_dir)
    actual = quality.approx_frequent_values(spark, data_dir).collect()
    assert {row.row_count for row in actual} == {len(raw)}
    for column in (
        "pipeline_licence_segment_id",
        "licence_number",
        "ba_code",
        "company_name",
        "segment_to_facility",
    ):
        exact = Counter(raw[column])
        estimates = {
            row.frequent_value: row.count_estimate
            for row in actual
            if row.column_name == column
        }
        assert {
            value for value, n in exact.items() if n >= 0.01 * len(raw)
        } <= estimates.keys()
        for value, estimate in estimates.items():
            assert exact[value] >= 0.005 * len(raw)
            assert abs(estimate - exact[value]) <= 0.0025 * len(raw)


def test_measure_quantiles(spark, data_dir):
    segments = run_statement_as_pandas("labelled_segments", data_dir)
    actual = risk.approx_measure_quantiles(spark, data_dir).collect()
    assert len(actual) == segments.material.nunique() * 6 * 6
    for material, measure, pct, count, estimate in actual:
        values = segments.loc[segments.material == material, measure].dropna()
        assert count == len(values)
        assert 100 * (values < estimate).mean() <= pct + 0.5
        assert 100 * (values <= estimate).mean() >= pct - 0.5


def test_models_return_defaults_without_training_data(spark):
    segments = build_segment_facts(spark, make_segment(1, "10"))
    model = exposure_model.fit(segments.selectExpr("*", "true AS exposed").limit(0))
    assert exposure_model.score(model, segments).first().probability == 0.5
    assert collect_sorted(
        wall_thickness.predict(wall_thickness.build_examples(segments)), "predicted_mm"
    ) == [None]


def test_wall_thickness_model_outperforms_median_baseline(spark, sample_dir, tmp_path):
    estimates = (
        risk.impute_wall_thickness(spark, sample_dir, str(tmp_path))
        .toPandas()
        .astype({"known_mm": float})
    )
    rows = run_statement_as_pandas("labelled_segments", sample_dir).merge(
        estimates, validate="1:1"
    )
    train, test = rows.query("data_split == 'train'"), rows.query(
        "data_split == 'test'"
    )
    medians = (
        train.groupby(["pipe_material", "pipe_outside_diameter_mm"])
        .known_mm.median()
        .rename("guess")
    )
    test = test.merge(medians.reset_index(), how="left").fillna(
        {"guess": train.known_mm.median()}
    )
    mean_abs_errors = [
        (test[column] - test.known_mm).abs().mean()
        for column in ("predicted_mm", "guess")
    ]
    assert mean_abs_errors[0] < mean_abs_errors[1]
    report = read_table(spark, f"{tmp_path}/wall_thickness/error_report").first()
    assert report == pytest.approx((len(test), *mean_abs_errors), rel=0.02)


@pytest.mark.parametrize(
    ("query", "estimate", "highest"),
    [
        (risk.impute_wall_thickness, "predicted_mm", 20_000),
        (risk.exposure_model_scores, "probability", 1),
        (risk.segment_integrity_score, "risk_score", 100),
    ],
)
def test_every_edge_case_segment_gets_an_estimate(
    spark, awkward_dir, query, estimate, highest
):
    actual = query(spark, awkward_dir).toPandas()
    assert Counter(actual.segment_id) == Counter(
        run_statement_as_pandas("labelled_segments", awkward_dir).segment_id
    )
    assert actual[estimate].between(0, highest, inclusive="right").all()


def test_adjusted_trend_handles_edge_case_reports(spark, awkward_dir):
    trend = (
        failure_queries.bias_adjusted_trend(spark, awkward_dir)
        .toPandas()
        .sort_values("period_start")
    )
    indexes = trend.filter(like="_index")
    assert (
        (indexes.iloc[0] == 1).all()
        and np.isfinite(indexes).all(axis=None)
        and (indexes > 0).all(axis=None)
    )
    annual_rate = trend.failures / trend.years
    assert list(trend.observed_index) == pytest.approx(
        list(annual_rate / annual_rate.iloc[0])
    )


@pytest.mark.parametrize("is_noisy", [False, True], ids=["exact", "noisy"])
@pytest.mark.parametrize("pattern", ["flat", "trending", "shifting"])
def test_forecast_mse_is_within_tolerance_of_naive_baseline(spark, pattern, is_noisy):
    years = np.arange(12)
    sign = np.resize([1, -1], (60, 1))
    change = {
        "flat": 0 * years,
        "trending": 3 * years - 16,
        "shifting": 14 * (years >= 10),
    }[pattern]
    counts = (
        np.random.default_rng(5).poisson(20 + sign * change)
        if is_noisy
        else 20 + sign * change
    )
    rows = [
        (float(cell), date(2013 + year, 1, 1), int(n))
        for (cell, year), n in np.ndenumerate(counts)
    ]
    failures = create_df(spark, "lon double, detection_date date, n int", rows)
    failures = failures.selectExpr(
        "*", "true AS located", "1D AS lat", "explode(array_repeat(0, n))"
    )
    report = cell_forecast.error_report(cell_forecast.forecast(failures)).first()
    assert report.test_rows == 60 and report.model_mse <= 1.25 * report.baseline_mse


def test_forecast_has_no_leakage_from_target_year(spark):
    def forecast_for_2024(failures_in_2024: int) -> list:
        days = [
            date(year, 1, 1)
            for year in [2019, 2021, 2023, 2023] + [2024] * failures_in_2024
        ]
        failures = create_df(spark, "detection_date date", zip(days)).selectExpr(
            "*", "true located", "1D lat", "1D lon"
        )
        return collect_sorted(
            cell_forecast.forecast(failures).where("forecast_year = 2024"),
            "expected_failures",
        )

    assert forecast_for_2024(1) == forecast_for_2024(50)


def trend_of(spark, rows: list[tuple]) -> pd.DataFrame:
    schema = "company_key string, kind string, detection_date date, report_date date, loaded_at timestamp_ntz"
    timestamped_rows = [(*row, datetime(2025, 1, 1)) for row in rows]
    return (
        compute_adjusted_trend(create_df(spark, schema, timestamped_rows))
        .toPandas()
        .sort_values("period_start")
    )


@pytest.mark.parametrize("real_growth", [1, 2])
def test_adjusted_trend_recovers_true_growth_rate(spark, real_growth):
    # Synthetic history: each decade adds one reporting company and triples the leak detection rate.
    rng, rows = random.Random(1), []
    for decade in range(4):
        for company in range(max(1, decade)):
            for kind, annual_rate in (("parted", 2), ("leak", 3**decade)):
                for year in (
                    [*range(1980 + 10 * decade, 1990 + 10 * decade)]
                    * annual_rate
                    * real_growth**decade
                ):
                    day = date(year, rng.randint(1, 12), 1)
                    rows.append((f"company{company}", kind, day, day))
    trend = trend_of(spark, rows)
    assert list(trend.adjusted_index) == pytest.approx(
        [real_growth**decade for decade in range(4)]
    )
    assert trend.observed_index.iloc[-1] == pytest.approx(29 * real_growth**3)
    assert (
        trend.adjusted_low.iloc[-1]
        < real_growth**3
        < trend.adjusted_high.iloc[-1]
        < trend.observed_index.iloc[-1]
    )


def test_adjusted_trend_corrects_for_three_year_reporting_delay(spark):
    days = [
        date(year, month, 1) for year in range(2000, 2025) for month in range(1, 13)
    ]
    rows = [
        ("acme", "parted", day, day.replace(year=day.year + delay))
        for day in days
        for delay in (0, 3)
    ]
    latest = trend_of(spark, [row for row in rows if row[3].year < 2025]).iloc[-1]
    assert (latest.observed_index, latest.with_late_reports_index) == pytest.approx(
        (0.7, 1), abs=0.01
    )


@pytest.mark.parametrize("evident", [9, 10])
def test_adjusted_trend_corrects_bias_in_small_samples(spark, evident):
    days = [date(1990, 1, 1), date(2009, 1, 1)]
    rows = [("acme", "parted", day, day) for day in days] * evident + [
        ("acme", "leak", days[1], days[1])
    ] * 50
    latest = trend_of(spark, rows).iloc[-1]
    assert (latest.adjusted_index, latest.rise_remaining) == pytest.approx(
        (1, 0)
    ) and latest.adjusted_high > 2


def test_wall_thickness_estimates_are_robust_to_group_size_and_outliers(spark):
    def make_pipe(diameter: int, n: int, **overrides) -> dict:
        measures = {
            "pipe_max_operating_pressure": str(2000 + 100 * n),
            "pipe_wall_thickness": str(3 + n / 10),
        }
        return make_segment(
            99 * diameter + n,
            f"{diameter}-{n}x",
            pipe_outside_diameter=str(diameter),
            **measures | overrides,
        )

    rows = [
        make_pipe(diameter, n)
        for diameter, count in ((1, 19), (2, 20), (3, 20))
        for n in range(count)
    ]
    rows += [
        make_pipe(3, 20, pipe_wall_thickness="9999"),
        *(make_pipe(diameter, 21, pipe_wall_thickness="") for diameter in (1, 2, 3)),
    ]
    predictions = wall_thickness.predict(
        wall_thickness.build_examples(build_segment_facts(spark, *rows))
    ).where("data_split = 'missing'")
    assert collect_sorted(predictions, "predicted_mm") == pytest.approx(
        [5.1] * 3, abs=0.2
    )


def test_regression_raises_on_non_convergence(monkeypatch):
    monkeypatch.setattr(factor_effects, "_MAX_STEPS", 1)
    with pytest.raises(ArithmeticError):
        factor_effects._minimise_loss(
            np.array([[1.0, 0], [1, 1]]),
            np.array([0.5, 0.5]),
            np.array([0.1, 0.4]),
            0.001,
        )


def test_each_risk_factor_increases_integrity_score(spark):
    baseline = dict(
        pipe_material="Polyethylene",
        operating_environment="Dry",
        h2s_content="0",
        approx_lat="10",
    )
    risk_factors = {
        "material": {"pipe_material": "Steel"},
        "environment": {"operating_environment": "Wet"},
        "h2s": {"h2s_content": "9999"},
        "stress": {"pipe_stress_level": "70"},
        "unknown stress": {"pipe_stress_level": ""},
        "age": {"permit_approval_date": "1/1/1960"},
        "failures": {"approx_lat": "54.5"},
        "unknown place": {"approx_lat": None},
    }
    rows = [
        make_segment(n, name, **baseline | overrides)
        for n, (name, overrides) in enumerate([("mild", {}), *risk_factors.items()])
    ]
    failures = failure_facts(
        strict.clean(create_raw_wells_df(spark, make_well(1, "w")), strict.WELLS)
    )
    linked = exposure.with_exposure(
        build_segment_facts(spark, *rows), failures, inspections.SCORE_INPUTS
    )
    scores = dict(
        collect_sorted(
            inspections.compute_integrity_scores(linked), "segment_id", "risk_score"
        )
    )
    assert all(0 < scores["mild"] < scores[name] <= 100 for name in risk_factors)
