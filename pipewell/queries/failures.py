"""Queries on the timing, frequency and depth of well casing failures."""

from pyspark.sql import DataFrame, SparkSession

from pipewell.models.adjusted_trend import compute_adjusted_trend
from pipewell.plans import casing, repairs, strict, trends
from pipewell.queries import inputs


def failure_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the decade-over-decade trend in the number of failed wells."""
    return trends.failure_trend(inputs.clean_wells(spark, data_dir))


def bias_adjusted_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the failure trend adjusted for improvements in detection and reporting."""
    return compute_adjusted_trend(inputs.failures(spark, data_dir))


def monthly_company_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled monthly series of failed wells per company, with rolling and cumulative totals."""
    return trends.count_monthly_company_failures(inputs.clean_wells(spark, data_dir))


def report_delay_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the delay between detection and reporting by year."""
    return trends.summarize_report_delay_by_year(inputs.clean_wells(spark, data_dir))


def failure_age_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize well age at failure by drilling decade."""
    return trends.build_failure_age_cohorts(
        repairs.repair_century(inputs.clean_wells(spark, data_dir))
    )


def repeat_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the repeat failures that deduplicating by well would drop, with the days between failures."""
    return casing.find_repeat_failures(
        strict.valid_rows(inputs.raw_wells(spark, data_dir), strict.WELLS)
    )


def damaged_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each well's reported depth intervals into non-overlapping damaged intervals."""
    return casing.damaged_intervals(
        strict.valid_rows(inputs.raw_wells(spark, data_dir), strict.WELLS)
    )


def failure_depth_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of casing failure depths by cause, in 100 m bins."""
    return casing.compute_depth_profile(inputs.failures(spark, data_dir))
