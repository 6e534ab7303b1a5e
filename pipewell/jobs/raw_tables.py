"""Load and clone raw tables. Raw data is append-only."""

from pyspark.sql import DataFrame, SparkSession

from pipewell.operators.updates import delete_matching
from pipewell.plans import deliveries
from pipewell.schemas import LOAD_COLUMNS
from pipewell.sources.batch_table import BatchTable
from pipewell.sources.csv_dataset import read_csv
from pipewell.sources.scratch import stage
from pipewell.sources.tables import StoredTable, open_table


def load_well_files(spark: SparkSession, folder: str, target: str) -> DataFrame:
    """Append a directory of failure files to a raw table that the strict job can read, and return the table.

    Records with the wrong field count go to ``<target>_quarantine``. Each table skips file names it has
    already ingested, so the load is idempotent, even after a failure between the two writes.
    """
    dataset = read_csv(spark, folder, multiline=True)
    deliveries.validate_well_columns(dataset)
    records_df = stage(deliveries.number_records(dataset.body))
    malformed_df = (
        dataset.parse(records_df)
        .where(f"field_count <> {len(dataset.columns)}")
        .drop("record_seq", "parsed")
    )
    _append_new_files(BatchTable(spark, f"{target}_quarantine"), malformed_df)
    table = BatchTable(spark, target)
    last_seq = (
        table.read().selectExpr("max(load_seq)").first()[0] if table.exists() else None
    )
    with_metadata_df = deliveries.with_load_columns(records_df, after=last_seq or 0)
    _append_new_files(
        table,
        deliveries.to_raw_well_rows(
            dataset, with_metadata_df, (*LOAD_COLUMNS, "file_name", "record_no")
        ),
    )
    return table.read()


def _append_new_files(table: BatchTable, df: DataFrame) -> None:
    table.append(
        delete_matching(df, table.read(), ["file_name"]) if table.exists() else df
    )


def clone_table(raw_df: DataFrame, target: str) -> StoredTable:
    """Create a working copy of a raw table unless the target is already populated. Use ``replace`` to reset it."""
    clone = open_table(raw_df.sparkSession, target)
    clone.create_like(raw_df)
    if clone.read().isEmpty():
        clone.append(raw_df)
    return clone
