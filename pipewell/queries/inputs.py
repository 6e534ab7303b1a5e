"""Load the source tables in a data directory as raw, cleaned or analysis-ready query inputs."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from pipewell.operators.aggregates import stack_labelled
from pipewell.plans import strict
from pipewell.plans.exposure import with_exposure
from pipewell.plans.facts import failure_facts, segment_facts
from pipewell.plans.strict import StrictProfile
from pipewell.schemas import DATASETS
from pipewell.session import map_concurrently
from pipewell.sources.csv_records import read_archived_records, restore_files
from pipewell.sources.scratch import new_scratch_folder
from pipewell.sources.tables import scan_table

CSV_ARCHIVES = ("segment_csv", "well_csv")


def raw_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw segment registry."""
    return scan_table(spark, data_dir, "segments_raw")


def raw_wells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw well failure reports."""
    return scan_table(spark, data_dir, "well_failures_raw")


def read_amendment_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the segment amendment feed."""
    return scan_table(spark, data_dir, "segment_amendments")


def read_correction_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the failure depth correction feed."""
    return scan_table(spark, data_dir, "depth_corrections")


def clean_segments(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    """Return the segments after strict cleaning."""
    return strict.clean(
        raw_segments(spark, data_dir), strict.SEGMENTS.keeping(*extra_columns)
    )


def clean_wells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the well failures after strict cleaning."""
    return strict.clean(raw_wells(spark, data_dir), strict.WELLS)


def segments(spark: SparkSession, data_dir: str, *extra_columns: str) -> DataFrame:
    """Return the cleaned segments, prepared for analysis."""
    return segment_facts(clean_segments(spark, data_dir, *extra_columns))


def failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned failures, prepared for analysis."""
    return failure_facts(clean_wells(spark, data_dir))


def exposure(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Return every cleaned segment with the given columns and its exposure to nearby failures."""
    return with_exposure(
        segments(spark, data_dir, *columns), failures(spark, data_dir), columns
    )


def located_exposure(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Return ``exposure`` for segments with a known location."""
    return with_exposure(
        segments(spark, data_dir).where("located"), failures(spark, data_dir), columns
    )


def csv_folder(spark: SparkSession, data_dir: str, archive: str) -> str:
    """Extract the ``segment_csv`` or ``well_csv`` archive table to a new directory and return its path."""
    return restore_files(
        scan_table(spark, data_dir, archive), new_scratch_folder(spark, archive).path
    )


def resolve_output_dir(spark: SparkSession, output_dir: str | None = None) -> str:
    """Return ``output_dir`` if provided, otherwise the path of a new scratch directory."""
    return output_dir or new_scratch_folder(spark, "output").path


def apply_to_raw_tables(
    spark: SparkSession,
    data_dir: str,
    transform: Callable[[DataFrame, StrictProfile], DataFrame],
) -> DataFrame:
    """Apply ``transform`` to both raw tables and union the results with a ``dataset`` label column."""

    def load_and_transform(
        loader: Callable[[SparkSession, str], DataFrame], profile: StrictProfile
    ) -> DataFrame:
        return transform(loader(spark, data_dir), profile)

    results = map_concurrently(
        spark,
        load_and_transform,
        (raw_segments, raw_wells),
        (strict.SEGMENTS, strict.WELLS),
    )
    return stack_labelled("dataset", dict(zip(DATASETS, results)))


def apply_to_csv_archives(
    spark: SparkSession, data_dir: str, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``transform`` to each CSV archive's records and union the results with a ``dataset`` label column."""
    results = map_concurrently(
        spark,
        lambda archive: transform(
            read_archived_records(scan_table(spark, data_dir, archive))
        ),
        CSV_ARCHIVES,
    )
    return stack_labelled("dataset", dict(zip(DATASETS, results)))
