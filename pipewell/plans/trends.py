"""Failure trends over time. Rows are pre-aggregated by period, so the number of periods bounds each window's size."""

from pyspark.sql import DataFrame

from pipewell.functions.dates import period_start
from pipewell.operators.aggregates import summarize


def failure_trend(failures: DataFrame, period_years: int = 10) -> DataFrame:
    """Count failed wells per detection period, with the change from the previous period that had failures."""
    period_counts = summarize(
        failures,
        [f"{period_start('detection_date', period_years)} AS period_start"],
        "count(*) AS failures",
    )
    return period_counts.selectExpr(
        "*", "lag(failures) OVER (ORDER BY period_start) AS earlier"
    ).selectExpr(
        "period_start",
        "failures",
        "failures - earlier AS failures_change",
        "(failures - earlier) / earlier AS change_ratio",
    )


def count_monthly_company_failures(failures: DataFrame) -> DataFrame:
    """Count failed wells per company and month, with trailing 12-month and running totals.

    Missing months between a company's first and last failure are filled with zero.
    """
    monthly_counts = summarize(
        failures.where("company_name <> ''"),
        ["company_name", "trunc(detection_date, 'month') AS month"],
        "count(*) AS n",
    )
    gap_end_expr = "coalesce(add_months(lead(month) OVER (PARTITION BY company_name ORDER BY month), -1), month)"
    company_window = "PARTITION BY company_name ORDER BY month_start"
    return (
        monthly_counts.selectExpr("*", f"{gap_end_expr} AS gap_end")
        .selectExpr(
            "*", "explode(sequence(0, int(months_between(gap_end, month)))) AS step"
        )
        .selectExpr(
            "company_name",
            "add_months(month, step) AS month_start",
            "if(step = 0, n, 0) AS failures",
        )
        .selectExpr(
            "*",
            f"sum(failures) OVER ({company_window} ROWS 11 PRECEDING) AS trailing_12",
            f"sum(failures) OVER ({company_window} ROWS UNBOUNDED PRECEDING) AS running_total",
        )
    )


def summarize_report_delay_by_year(failures: DataFrame) -> DataFrame:
    """Summarize the delay in days from detection to report, per detection year.

    Exact percentiles store one counter per distinct value, which is cheap because delays in days have low cardinality.
    """
    delays = failures.selectExpr(
        "year(detection_date) AS detection_year",
        "CASE WHEN report_date >= detection_date THEN datediff(report_date, detection_date) END AS delay",
    )
    return summarize(
        delays,
        ["detection_year"],
        "count(*) AS failures",
        "count_if(delay IS NULL) AS negative_delays",
        "count_if(delay > 365) AS over_a_year",
        "int(percentile_disc(0.5) WITHIN GROUP (ORDER BY delay)) AS median_days",
        "int(percentile_disc(0.9) WITHIN GROUP (ORDER BY delay)) AS p90_days",
        "avg(delay) AS mean_days",
    )


def build_failure_age_cohorts(
    repaired_wells: DataFrame, band_years: int = 5
) -> DataFrame:
    """Compute the distribution of well age at failure per drilling decade, from ``repairs.repair_century`` output."""
    age_band_counts = summarize(
        repaired_wells.where("age_days >= 0"),
        [
            f"{period_start('final_drill_date')} AS drill_decade",
            f"int({band_years} * floor(age_days / ({band_years} * 365.25D))) AS age_from",
        ],
        "count(*) AS failures",
    )
    cohort_total = "sum(failures) OVER (PARTITION BY drill_decade)"
    return age_band_counts.selectExpr(
        "*",
        f"failures / {cohort_total} AS cohort_share",
        f"sum(failures) OVER (PARTITION BY drill_decade ORDER BY age_from) / {cohort_total} AS cumulative_share",
    )
