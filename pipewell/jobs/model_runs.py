"""Fit a model, publish its predictions, and publish and log its test error alongside the baseline error."""

import logging
import uuid
from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from pipewell.models import cell_forecast, exposure_model, wall_thickness
from pipewell.plans.exposure import with_exposure
from pipewell.sources.scratch import stage
from pipewell.sources.tables import StoredTable

_log = logging.getLogger(__name__)


def run_exposure_model(
    segments: DataFrame, failures: DataFrame, output_dir: str
) -> DataFrame:
    """Predict each segment's exposure probability and save the model for ``load_exposure_model``."""
    examples_df = stage(
        exposure_model.with_data_split(
            with_exposure(segments, failures, exposure_model.INPUTS)
        )
    )
    model = exposure_model.fit(examples_df.where("data_split = 'train'"))
    model_id = uuid.uuid4().hex
    model.save(f"{output_dir}/models/{model_id}")
    return _publish(
        exposure_model.score(model, examples_df),
        exposure_model.error_report,
        output_dir,
        model_id,
    )


def load_exposure_model(spark: SparkSession, output_dir: str) -> PipelineModel:
    """Load the model that produced the published scores, for scoring new segments with ``exposure_model.score``."""
    model_id = StoredTable(spark, f"{output_dir}/estimates").current_label()
    return PipelineModel.load(f"{output_dir}/models/{model_id}")


def run_wall_imputation(segments: DataFrame, output_dir: str) -> DataFrame:
    """Estimate every segment's wall thickness."""
    predictions_df = wall_thickness.predict(wall_thickness.build_examples(segments))
    return _publish(predictions_df, wall_thickness.error_report, output_dir)


def run_cell_forecast(failures: DataFrame, output_dir: str) -> DataFrame:
    """Forecast failures for each grid cell."""
    return _publish(
        cell_forecast.forecast(failures), cell_forecast.error_report, output_dir
    )


def _publish(
    predictions_df: DataFrame,
    build_error_report: Callable[[DataFrame], DataFrame],
    output_dir: str,
    label: str | None = None,
) -> DataFrame:
    spark = predictions_df.sparkSession
    published_df = StoredTable(spark, f"{output_dir}/estimates").replace(
        predictions_df, label
    )
    report_df = StoredTable(spark, f"{output_dir}/error_report").replace(
        build_error_report(published_df), label
    )
    if _log.isEnabledFor(logging.INFO):
        _log.info("Test error of %s: %s", output_dir, report_df.first().asDict())
    return published_df
