"""Queries on the spatial distribution of well failures."""

from pyspark.sql import DataFrame, SparkSession

from pipewell.jobs import model_runs
from pipewell.plans import geography
from pipewell.queries import inputs


def failure_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute failure count, segment count and failures per 100 km of pipe for each half-degree grid cell."""
    return geography.compute_failure_hotspots(
        inputs.segments(spark, data_dir), inputs.failures(spark, data_dir)
    )


def hotspot_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test hotspots for statistical significance using each grid cell's Getis-Ord Gi* score."""
    return geography.compute_hotspot_significance(failure_hotspots(spark, data_dir))


def spatial_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the spatial autocorrelation of failures using Moran's I at four grid resolutions."""
    return geography.compute_spatial_autocorrelation(
        inputs.segments(spark, data_dir), inputs.failures(spark, data_dir)
    )


def failure_density_surface(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a smoothed density surface of well failures per square kilometre."""
    return geography.estimate_failure_density(inputs.failures(spark, data_dir))


def emerging_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each grid cell's share of failures in the last five years with the previous five years."""
    return geography.find_emerging_hotspots(inputs.failures(spark, data_dir))


def failure_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply density-based clustering to failures and label isolated points as noise."""
    return geography.cluster_failures(inputs.failures(spark, data_dir))


def cell_failure_forecast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Forecast next year's failures per grid cell and evaluate the model on the latest observed year."""
    model_dir = f"{inputs.resolve_output_dir(spark, output_dir)}/cell_forecast"
    return model_runs.run_cell_forecast(inputs.failures(spark, data_dir), model_dir)
