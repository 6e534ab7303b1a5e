"""Queries that inspect and load CSV deliveries."""

from pyspark.sql import DataFrame, SparkSession

from pipewell.jobs import csv_inspection, raw_tables
from pipewell.operators.aggregates import stack_labelled
from pipewell.operators.profiling import count_nulls
from pipewell.plans import deliveries
from pipewell.queries import inputs
from pipewell.schemas import DATASETS, LOAD_COLUMNS
from pipewell.session import map_concurrently
from pipewell.sources.csv_dataset import CsvDataset
from pipewell.sources.csv_records import read_archived_records
from pipewell.sources.tables import scan_table


def csv_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every delivered file with its column names and its counts of valid and malformed records."""
    return inputs.apply_to_csv_archives(spark, data_dir, deliveries.audit_files)


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing values in each column of both deliveries, and rank the columns by ascending count."""
    return inputs.apply_to_csv_archives(
        spark, data_dir, lambda records: count_nulls(CsvDataset(records).rows(keep=()))
    )


def preview_head_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last five records of each delivery in file order."""
    return inputs.apply_to_csv_archives(
        spark, data_dir, lambda records: deliveries.preview(CsvDataset(records))
    )


def csv_inspection_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Infer a data type for each column of both deliveries, and find the values that would fail conversion."""
    output_root = inputs.resolve_output_dir(spark, output_dir)

    def infer_column_types(dataset: str, archive: str) -> DataFrame:
        csv_dir = inputs.csv_folder(spark, data_dir, archive)
        return csv_inspection.inspect_delivery(
            spark, csv_dir, f"{output_root}/{dataset}"
        )["column_types"]

    return stack_labelled(
        "dataset",
        dict(
            zip(
                DATASETS,
                map_concurrently(
                    spark, infer_column_types, DATASETS, inputs.CSV_ARCHIVES
                ),
            )
        ),
    )


def load_well_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the failure files into a raw text table without dropping or modifying any data."""
    target_path = f"{inputs.resolve_output_dir(spark, output_dir)}/well_files_raw"
    return raw_tables.load_well_files(
        spark, inputs.csv_folder(spark, data_dir, "well_csv"), target_path
    ).drop(*LOAD_COLUMNS)


def well_release_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the failure files with the stored raw reports and return the added, removed and changed wells."""
    release = CsvDataset(read_archived_records(scan_table(spark, data_dir, "well_csv")))
    return deliveries.diff_release(inputs.raw_wells(spark, data_dir), release)
