"""Forecast next year's well failures in each grid cell.

The forecast shrinks the cell's latest count towards its exponentially weighted historical share of the latest total.
The decay factor and shrinkage are chosen by backtesting on earlier years, so when cells have trends the forecast
stays at the latest count. Shrinkage is also capped at the fraction of the gap that noise can explain, so that a
sudden level shift not seen in the backtest is preserved.
"""

from statistics import median

from pyspark.sql import DataFrame, Row

from pipewell.functions.sql import literal, sql_literal_list
from pipewell.operators.aggregates import summarize
from pipewell.plans.geography import CELL_COLUMNS, CELL_DEG, count_yearly_cell_failures
from pipewell.sources.scratch import stage

# Candidate per-year exponential decay factors for the backtest.
_DECAY_FACTORS = (0.3, 0.6, 0.8, 0.9)


def forecast(failures: DataFrame, cell_deg: float = CELL_DEG) -> DataFrame:
    """Forecast the latest observed year, as a holdout, and the following year. Each uses only earlier years."""
    history = count_yearly_cell_failures(failures, cell_deg).selectExpr(
        "*",
        "posexplode(sequence(year, latest_year + 1)) AS (age, forecast_year)",
        f"explode(array({sql_literal_list(_DECAY_FACTORS)})) AS memory",
    )
    cells = summarize(
        history,
        [*CELL_COLUMNS, "memory", "forecast_year", "latest_year"],
        "sum(if(age = 1, n, 0)) AS previous_failures",
        "sum(if(age = 0, n, 0)) FILTER (WHERE forecast_year <= latest_year) AS actual_failures",
        "sum(n * pow(memory, age)) FILTER (WHERE age > 0) AS remembered",
    ).where("remembered IS NOT NULL")
    # Each window partition has one row per cell, so its size is bounded by the global grid.
    year_window = "OVER (PARTITION BY memory, forecast_year)"
    smoothed_expr = f"remembered / sum(remembered) {year_window} * sum(previous_failures) {year_window}"
    change_expr = "double(actual_failures - previous_failures)"
    cells = stage(
        cells.selectExpr(
            "*",
            f"{smoothed_expr} - previous_failures AS gap",
            f"{change_expr} AS change",
        )
    )
    yearly_stats = summarize(
        cells,
        ["memory", "forecast_year", "latest_year"],
        "sum(gap * gap) AS gaps",
        "sum(gap * change) AS agreement",
        "sum(previous_failures) AS total",
        "try_divide(sum(change * change), sum(actual_failures + previous_failures)) AS dispersion",
    ).collect()

    target_years = {
        row.forecast_year
        for row in yearly_stats
        if row.forecast_year >= row.latest_year
    }
    params = {
        year: map(literal, _backtest(yearly_stats, year)) for year in target_years
    }
    cases = (
        f"if(forecast_year = {year} AND memory = {decay}, {shrinkage}, NULL), "
        for year, (decay, shrinkage) in params.items()
    )
    forecast_expr = (
        f"previous_failures + gap * coalesce({''.join(cases)}NULL) AS expected_failures"
    )
    forecasts = cells.selectExpr(
        *CELL_COLUMNS,
        "forecast_year",
        "previous_failures",
        "actual_failures",
        forecast_expr,
    )
    return forecasts.where("expected_failures IS NOT NULL")


def _backtest(yearly_stats: list[Row], year: int) -> tuple[float, float]:
    """Return the decay factor and noise-capped shrinkage that most reduce squared error before ``year``."""

    def evaluate_decay(decay: float) -> tuple[float, float, float]:
        history = [
            row
            for row in yearly_stats
            if row.memory == decay and row.forecast_year < year
        ]
        (current,) = (
            row
            for row in yearly_stats
            if row.memory == decay and row.forecast_year == year
        )
        sum_squares = sum(row.gaps for row in history)
        sum_products = sum(row.agreement for row in history)
        if sum_products <= 0 or not current.gaps:
            return 0.0, decay, 0.0
        shrinkage = min(sum_products / sum_squares, 1.0)
        noise = current.total * median(
            row.dispersion for row in history if row.dispersion is not None
        )
        return (
            shrinkage * (2 * sum_products - shrinkage * sum_squares),
            decay,
            round(min(shrinkage, noise / current.gaps), 9),
        )

    return max(map(evaluate_decay, _DECAY_FACTORS))[1:]


def error_report(forecasts: DataFrame) -> DataFrame:
    """Compare the latest observed year's mean squared error with a naive baseline that repeats the previous year."""
    return forecasts.selectExpr(
        "count(actual_failures) AS test_rows",
        "avg(pow(expected_failures - actual_failures, 2)) AS model_mse",
        "avg(pow(previous_failures - actual_failures, 2)) AS baseline_mse",
    )
