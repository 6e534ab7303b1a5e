"""Queries for segment risk analysis and inspection planning."""

from pyspark.sql import DataFrame, SparkSession

from pipewell.jobs import model_runs
from pipewell.models.factor_effects import estimate_factor_effects
from pipewell.operators import sketches
from pipewell.operators.proximity import SITE_COLUMNS
from pipewell.plans import exposure, inspections, risk_factors
from pipewell.plans.facts import SEGMENT_MEASURES
from pipewell.plans.risk_factors import FACTORS, RISK_GROUP
from pipewell.queries import inputs
from pipewell.schemas import WELL_KEY
from pipewell.sources.scratch import stage


def registry_composition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the registry by material, substance and permit decade, including all subtotals."""
    return risk_factors.summarize_registry_composition(inputs.segments(spark, data_dir))


def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the percentiles of each pipe measurement by material."""
    percentiles = (5, 25, 50, 75, 95, 99)
    return sketches.estimate_quantiles(
        inputs.segments(spark, data_dir), ["material"], SEGMENT_MEASURES, percentiles
    )


def risk_by_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare exposure across materials, operating environments and their combinations."""
    counts_df = exposure.count_segments_by_exposure(
        inputs.segments(spark, data_dir), inputs.failures(spark, data_dir), RISK_GROUP
    )
    return risk_factors.compute_risk_by_factor(counts_df, weight="n")


def steel_odds_by_environment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exposure odds ratios for steel versus other materials, per environment and overall."""
    located_df = inputs.segments(spark, data_dir).where("located")
    counts_df = exposure.count_segments_by_exposure(
        located_df, inputs.failures(spark, data_dir), RISK_GROUP
    )
    return risk_factors.compute_steel_odds_ratios(counts_df, weight="n")


def factor_association(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the association between each categorical segment attribute and exposure."""
    return risk_factors.compute_factor_association(
        inputs.located_exposure(spark, data_dir, *FACTORS)
    )


def measure_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate the pipe measurements with each other and with the number of nearby failures."""
    return risk_factors.measure_correlations(
        inputs.located_exposure(spark, data_dir, *SEGMENT_MEASURES)
    )


def time_to_nearby_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the time from a segment's permit date to its first nearby well failure, by material."""
    failures_df = stage(
        inputs.failures(spark, data_dir).select(
            *SITE_COLUMNS, WELL_KEY, "detection_date"
        )
    )
    exposure_df = exposure.exposure_since_permit(
        inputs.segments(spark, data_dir), failures_df, ["material"]
    )
    return risk_factors.estimate_time_to_nearby_failure(exposure_df, failures_df)


def exposure_factor_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effects of steel, corrosive service and permit age on the odds of exposure."""
    return estimate_factor_effects(
        inputs.located_exposure(spark, data_dir, *RISK_GROUP, "permit_approval_date")
    )


def exposure_model_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train an exposure classifier and score all segments, including those without a location."""
    model_dir = f"{inputs.resolve_output_dir(spark, output_dir)}/exposure_model"
    scores_df = model_runs.run_exposure_model(
        inputs.segments(spark, data_dir), inputs.failures(spark, data_dir), model_dir
    )
    return scores_df.select("segment_id", "data_split", "exposed", "probability")


def impute_wall_thickness(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute wall thicknesses that are null or zero-filled after cleaning."""
    model_dir = f"{inputs.resolve_output_dir(spark, output_dir)}/wall_thickness"
    predictions_df = model_runs.run_wall_imputation(
        inputs.segments(spark, data_dir), model_dir
    )
    return predictions_df.select("segment_id", "data_split", "known_mm", "predicted_mm")


def segment_integrity_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a composite risk score per segment from material, service, stress, age and nearby failures."""
    return inspections.compute_integrity_scores(
        inputs.exposure(spark, data_dir, *inspections.SCORE_INPUTS)
    )


def inspection_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 segments by inspection priority."""
    exposure_df = stage(inputs.exposure(spark, data_dir, *RISK_GROUP))
    return inspections.rank_inspection_priority(
        exposure_df, risk_factors.compute_risk_by_factor(exposure_df)
    )


def inspection_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the inspection ranking as of five years earlier against subsequent nearby failures."""
    return inspections.backtest(
        inputs.segments(spark, data_dir), inputs.failures(spark, data_dir)
    )


def inspection_plan_by_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an inspection plan for each company covering the highest-risk 10% of its pipe length."""
    exposure_df = stage(
        inputs.exposure(
            spark, data_dir, *RISK_GROUP, "company_key", "segment_length_km"
        )
    )
    return inspections.build_company_plans(
        exposure_df, risk_factors.compute_risk_by_factor(exposure_df)
    )


def inspection_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the exposed segments into 20 compact zones, one per inspection crew."""
    return inspections.assign_crew_zones(inputs.located_exposure(spark, data_dir))
