"""Estimate wall thickness from material, diameter and pressure.

Pipe is made in standard sizes, and within a size the required thickness grows linearly with pressure.
The model therefore fits a linear regression on pressure for each material and diameter, shrunk towards
the group median when the sample is small or R-squared is low. All training rows are used, with weights
that decay with distance from the medians, so outliers in the registry do not distort the fit.
"""

from pyspark.sql import DataFrame

from pipewell.models import IS_HELD_OUT
from pipewell.operators.aggregates import summarize
from pipewell.operators.joins import join_spread
from pipewell.sources.scratch import stage

_SIZE_KEYS = ("material", "diameter")
_IS_TRAIN = "data_split = 'train'"
# The relative rank error is 1 / accuracy. This value keeps the sketches merged by a single task small.
_PERCENTILE_ACCURACY = 1_000
_MEDIAN_WALL = f"percentile_approx(double(known_mm), 0.5, {_PERCENTILE_ACCURACY})"
# Shrinkage: a regression's weight is halved at this sample size, and halved again at this R-squared.
_HALF_TRUST_ROWS, _HALF_TRUST_R2 = 3, 0.1
# A row's weight is halved at twice or half the median thickness, and at four times the median pressure.
_WALL_WEIGHT = (
    "1 / (1 + pow(greatest(known_mm / usual_mm, usual_mm / known_mm) / 2, 12))"
)
_PRESSURE_WEIGHT = "1 / (1 + pow(pressure / usual_pressure / 4, 12))"


def build_examples(segments: DataFrame) -> DataFrame:
    """Return each segment's features, ``known_mm`` label (null unless positive) and ``data_split``."""
    return stage(
        segments.selectExpr(
            "segment_id",
            "CASE WHEN pipe_wall_thickness_mm > 0 THEN pipe_wall_thickness_mm END AS known_mm",
            f"CASE WHEN known_mm IS NULL THEN 'missing' WHEN {IS_HELD_OUT} THEN 'test' ELSE 'train' END AS data_split",
            "pipe_material",
            "material",
            "double(pipe_outside_diameter_mm) AS diameter",
            "if(pipe_max_operating_pressure_kpa > 0, double(pipe_max_operating_pressure_kpa), NULL) AS pressure",
        )
    )


def _fit_size_models(train: DataFrame) -> DataFrame:
    median_pressure = f"percentile_approx(pressure, 0.5, {_PERCENTILE_ACCURACY})"
    medians = stage(
        summarize(
            train,
            _SIZE_KEYS,
            f"{_MEDIAN_WALL} AS usual_mm",
            f"{median_pressure} AS usual_pressure",
        )
    )
    weighted = join_spread(train, medians, _SIZE_KEYS).selectExpr(
        "*", f"{_WALL_WEIGHT} * {_PRESSURE_WEIGHT} AS weight"
    )
    terms = {
        "x": "pressure",
        "y": "known_mm",
        "xx": "pow(pressure, 2)",
        "yy": "pow(known_mm, 2)",
    }
    terms["xy"] = "pressure * known_mm"
    means = (
        f"sum(weight * {term}) / sum(weight) AS {name}" for name, term in terms.items()
    )
    moments = summarize(
        weighted,
        [*_SIZE_KEYS, "usual_mm", "usual_pressure"],
        "sum(weight) AS n",
        *means,
    )
    # The epsilon keeps the division numerically stable when a group's pressure or thickness is constant.
    return moments.selectExpr(
        *medians.columns,
        "(xy - x * y) / (xx * (1 + 1e-9) - x * x) AS slope",
        "y - slope * x AS intercept",
        "slope * (xy - x * y) / (yy * (1 + 1e-9) - y * y) AS r2",
        f"n / (n + {_HALF_TRUST_ROWS}) * r2 * r2 / (r2 * r2 + pow({_HALF_TRUST_R2}, 2)) AS trust",
    )


def predict(examples: DataFrame) -> DataFrame:
    """Add ``predicted_mm`` to the output of ``build_examples``, fitting on the training split only.

    A size with no training rows falls back to its material's median thickness-to-diameter ratio, provided
    the result is plausible for that material. An unseen material falls back to the overall median.
    """
    train = examples.where(_IS_TRAIN)
    material_stats = summarize(
        train,
        ["material"],
        f"percentile_approx(CASE WHEN diameter > 0 THEN known_mm / diameter END, 0.5, {_PERCENTILE_ACCURACY}) AS ratio",
        f"percentile_approx(double(known_mm), array(0.01, 0.5, 0.99), {_PERCENTILE_ACCURACY}) AS walls",
    )
    adjustment = f"coalesce(trust * {_PRESSURE_WEIGHT} * (intercept + slope * pressure - usual_mm), 0)"
    estimate = f"""CASE
        WHEN usual_mm IS NOT NULL THEN least(greatest(usual_mm + {adjustment}, usual_mm / 2), usual_mm * 2)
        WHEN ratio * diameter BETWEEN walls[0] / 2 AND walls[2] * 2 THEN ratio * diameter
        ELSE coalesce(walls[1], overall_mm) END"""
    with_coefficients = join_spread(
        examples, stage(_fit_size_models(train)), _SIZE_KEYS, "left"
    )
    return (
        join_spread(with_coefficients, material_stats, ["material"], "left")
        .withColumn("overall_mm", train.selectExpr(_MEDIAN_WALL).scalar())
        .selectExpr(*examples.columns, f"{estimate} AS predicted_mm")
    )


def error_report(predicted: DataFrame) -> DataFrame:
    """Return the test MAE of the model and of a baseline: the training median per material label and diameter."""
    group_keys = ["pipe_material", "diameter"]
    train = predicted.where(_IS_TRAIN)
    medians = summarize(
        train.dropna(subset=group_keys), group_keys, f"{_MEDIAN_WALL} AS guess"
    )
    return (
        join_spread(predicted.where("data_split = 'test'"), medians, group_keys, "left")
        .withColumn("overall_mm", train.selectExpr(_MEDIAN_WALL).scalar())
        .selectExpr(
            "count(*) AS test_rows",
            "avg(abs(predicted_mm - known_mm)) AS model_mae",
            "avg(abs(coalesce(guess, overall_mm) - known_mm)) AS baseline_mae",
        )
    )
