"""Queries that link segments and well failures by location, time, company and network flow."""

from pyspark.sql import DataFrame, SparkSession

from pipewell.plans import exposure, networks
from pipewell.queries import inputs
from pipewell.sources.tables import StoredTable


def link_nearby(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all (segment, well failure) pairs within 5 km of each other."""
    return exposure.link_nearby(
        inputs.segments(spark, data_dir), inputs.failures(spark, data_dir)
    )


def segment_exposure(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the exposure table: every cleaned segment with its failures within 5 km and the nearest distance."""
    exposure_df = exposure.select_linked_columns(
        inputs.exposure(spark, data_dir, "material", "environment")
    )
    return StoredTable(
        spark, f"{inputs.resolve_output_dir(spark, output_dir)}/segment_exposure"
    ).replace(exposure_df)


def nearest_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the three nearest segments to each well failure, with no distance limit."""
    return exposure.find_nearest_segments(
        inputs.segments(spark, data_dir), inputs.failures(spark, data_dir)
    )


def exposure_by_radius(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exposure per material for search radii of 2, 5, 10 and 20 km."""
    return exposure.compute_exposure_by_radius(
        inputs.segments(spark, data_dir), inputs.failures(spark, data_dir)
    )


def exposure_since_permit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each segment's nearby failures into those detected before and since its permit date."""
    return exposure.exposure_since_permit(
        inputs.segments(spark, data_dir), inputs.failures(spark, data_dir)
    )


def company_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize network size, exposed length and failed wells per company."""
    return exposure.build_company_scorecard(
        inputs.segments(spark, data_dir), inputs.failures(spark, data_dir)
    )


def approx_wells_near_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of failed wells near each company's pipelines, by material and in total."""
    return exposure.estimate_wells_near_company(
        inputs.segments(spark, data_dir), inputs.failures(spark, data_dir)
    )


def segment_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group segments into connected components and aggregate length and exposure per component."""
    return networks.summarize_segment_networks(
        inputs.exposure(
            spark, data_dir, *networks.ENDPOINT_COLUMNS, "segment_length_km"
        )
    )


def downstream_of_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every segment downstream of an exposed segment, with its hop count."""
    return networks.find_downstream_segments(
        inputs.exposure(spark, data_dir, *networks.ENDPOINT_COLUMNS)
    )
