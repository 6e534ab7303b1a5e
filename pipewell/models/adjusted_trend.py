"""Estimate how much of the rise in recorded failures remains after adjusting for reporting and detection bias.

Three adjustments are applied in order. Each produces an index of failures per year, with the first period set to 1.

1. Reporting delay. Recent months are missing late-arriving reports, so each failure is weighted by the
   inverse of the fraction of reports that usually arrive within the time elapsed since its detection.
2. Improved detection. A parted or collapsed casing is noticed in any era, while finding a leak depends
   on testing, so only growth in those evident failures is treated as real. Their share comes from a single
   trend fitted over all periods, so that noise in a sparse first period does not scale all later ones.
3. Reporting coverage. Newly reporting companies add failures without any real deterioration, so growth
   between two periods is measured on the panel of companies that reported before both, then chain-linked.

The data has no count of intact wells, so the adjusted trend still includes growth and ageing of the well population.
"""

from itertools import accumulate
from operator import mul

from pyspark.sql import DataFrame

from pipewell.functions.dates import period_start
from pipewell.functions.sql import sql_literal_list
from pipewell.operators.aggregates import summarize, with_totals

EVIDENT_KINDS = ("parted", "collapse")


def _estimate_reporting_completeness(counts: DataFrame) -> list[float]:
    """Estimate the fraction of reports received within 0, 1, 2... months of the detection month.

    Delays are right-truncated: recent failures cannot show long delays yet. The probability of each delay is
    therefore estimated among reports with at most that delay and at least that much observation time, and the
    fractions are multiplied from the longest delay down. All reports are used, and the date range bounds the list size.
    """
    events = counts.selectExpr(
        "stack(2, delay, n, 0L, waited + 1, 0L, n) AS (months, arrived, expired)"
    )
    by_month = summarize(
        events, ["months"], "sum(arrived) AS arrived", "sum(expired) AS expired"
    ).collect()
    shorter_delay_probs = [1.0] * (max((row.months for row in by_month), default=0) + 1)
    at_risk = 0
    for months, arrived, expired in sorted(by_month):
        at_risk += arrived - expired
        shorter_delay_probs[months] = 1 - arrived / (at_risk + 1)
    return list(accumulate(reversed(shorter_delay_probs[1:]), mul, initial=1.0))[::-1]


def compute_adjusted_trend(failures: DataFrame, period_years: int = 10) -> DataFrame:
    """Return one row per period with the observed index, the index after each adjustment and the remaining rise.

    ``adjusted_low`` and ``adjusted_high`` give an approximate 95% confidence interval. Failures dated after their
    load date cannot be assigned to a period and are excluded. All adjustments apply regardless of sample size, with
    zero counts replaced by 0.5, so sparse periods get a wide interval.
    """
    counts = summarize(
        failures.where(
            "greatest(detection_date, report_date) <= CAST(loaded_at AS date)"
        ),
        [
            "company_key",
            "trunc(detection_date, 'month') AS month",
            "trunc(report_date, 'month') AS report_month",
            f"kind IN ({sql_literal_list(EVIDENT_KINDS)}) AS is_evident",
        ],
        "count(*) AS n",
    )
    counts = with_totals(
        counts, "max(greatest(month, report_month)) AS closing_month"
    ).selectExpr(
        "*",
        "greatest(int(months_between(report_month, month)), 0) AS delay",
        "int(months_between(closing_month, month)) AS waited",
    )
    weighted_count = f"n / array({sql_literal_list(_estimate_reporting_completeness(counts))})[waited]"
    per_company = summarize(
        counts,
        ["company_key", f"{period_start('month', period_years)} AS period_start"],
        "min(year(month)) AS first_year",
        "max(year(month)) AS last_year",
        "sum(n) AS failures",
        f"sum({weighted_count}) AS completed",
        f"sum(if(is_evident, {weighted_count}, 0)) AS evident",
    ).selectExpr(
        "*",
        "min(if(company_key IS NULL, NULL, period_start)) OVER (PARTITION BY company_key) AS since",
    )
    agg_exprs = (
        "min(first_year) AS first_year",
        "max(last_year) AS last_year",
        *(f"sum({name}) AS {name}" for name in ("failures", "completed", "evident")),
    )
    prev_period = "max(period_start) OVER (ORDER BY period_start RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    cohorts = summarize(per_company, ["period_start", "since"], *agg_exprs).selectExpr(
        "*", f"{prev_period} AS before"
    )
    periods = summarize(
        cohorts,
        ["period_start"],
        *agg_exprs,
        "sum(if(since < period_start, completed, 0)) AS panel_as_earlier",
        "sum(if(since < before, completed, 0)) AS panel_as_later",
    )
    return _compute_chained_indexes(_with_evident_trend(periods), period_years)


def _with_evident_trend(periods: DataFrame) -> DataFrame:
    """Fit a linear trend to the log-odds that a failure is evident, weighting each period by inverse variance."""
    window = "OVER ()"
    return (
        periods.selectExpr(
            "*",
            "greatest(evident, 0.5) AS seen",
            "greatest(completed - evident, 0.5) AS tested",
            "1 / (1 / seen + 1 / tested) AS weight",
        )
        .selectExpr(
            "*",
            f"sum(weight) {window} AS weights",
            f"sum(weight * period_start) {window} AS moment",
        )
        .selectExpr(
            "*",
            "period_start - moment / weights AS elapsed",
            "weight * ln(seen / tested) AS odds",
        )
        .selectExpr(
            "*", f"greatest(sum(weight * elapsed * elapsed) {window}, 1e-6) AS spread"
        )
        .selectExpr(
            "*",
            f"sum(odds) {window} / weights + elapsed * sum(odds * elapsed) {window} / spread AS line",
        )
        .selectExpr("*", "1 / (1 + exp(-line)) AS share")
    )


def _compute_chained_indexes(periods: DataFrame, period_years: int) -> DataFrame:
    """Chain-link period-over-period growth into indexes. The unpartitioned windows see only one row per period."""
    window = "OVER (ORDER BY period_start)"
    start_year = f"if(lag(period_start) {window} IS NULL, first_year, period_start)"
    end_year = f"if(lead(period_start) {window} IS NULL, last_year + 1, period_start + {period_years})"

    def log_growth(count_expr: str) -> str:
        return f"ln({count_expr} / years / lag({count_expr} / years) {window})"

    def diff_from_first(expr: str) -> str:
        return f"({expr} - first({expr}) {window})"

    evident = "(seen + tested) * share"
    panel_curr = "panel_as_later"
    panel_prev = f"lag(panel_as_earlier) {window}"
    panel_expected = f"{panel_prev} * completed / lag(completed) {window}"
    growth_exprs = {
        "observed_index": log_growth("failures"),
        "with_late_reports_index": log_growth("completed"),
        "evident_only_index": log_growth(evident),
        "adjusted_index": f"{log_growth(evident)} + ln(greatest({panel_curr}, 0.5) / greatest({panel_expected}, 0.5))",
    }
    # Noise in intermediate periods cancels along the chain. What remains is the Poisson variance of the two
    # endpoints, the variance of the fitted trend, and each step's excess variance of panel counts over total counts.
    panel_variance = f"""if({panel_curr} + {panel_prev} > 0, 1 / greatest({panel_curr}, 0.5) - 1 / completed
        + 1 / greatest({panel_prev}, 0.5) - 1 / lag(completed) {window}, 0) AS panel_variance"""
    variance = f"""1 / first(failures) {window} + 1 / failures + sum(panel_variance) {window}
        + pow({diff_from_first("(1 - share) * elapsed")}, 2) / spread + pow({diff_from_first("share")}, 2) / weights"""
    margin = f"if(lag(period_start) {window} IS NULL, 1, exp(1.96 * sqrt({variance}))) AS margin"
    base_cols = ("period_start", "years", "failures")
    return (
        periods.selectExpr("*", f"{end_year} - {start_year} AS years", panel_variance)
        .selectExpr(
            *base_cols,
            margin,
            *(f"{expr} AS {name}" for name, expr in growth_exprs.items()),
        )
        .selectExpr(
            *base_cols,
            "margin",
            *(
                f"exp(coalesce(sum({name}) {window}, 0)) AS {name}"
                for name in growth_exprs
            ),
        )
        .selectExpr(
            "* EXCEPT (margin)",
            "adjusted_index / margin AS adjusted_low",
            "adjusted_index * margin AS adjusted_high",
            "CASE WHEN observed_index > 1 THEN (adjusted_index - 1) / (observed_index - 1) END AS rise_remaining",
        )
    )
