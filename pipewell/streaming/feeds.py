"""Helpers for reading, configuring and starting Structured Streaming queries."""

import math
import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from pipewell.sources.scratch import new_scratch_folder, scratch_scope

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_settings_lock = threading.Lock()


def read_parquet_stream(
    spark: SparkSession, input_dir: str, schema: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read the Parquet files arriving in a directory as a stream with an explicit schema."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(input_dir)
    )


def replay_table(df: DataFrame, schema: str, num_batches: int = 3) -> DataFrame:
    """Replay a static table as several micro-batches to backfill a streaming job from historical data."""
    spark = df.sparkSession
    replay_dir = new_scratch_folder(spark, "replay").path
    df.write.option(
        "maxRecordsPerFile", max(1, math.ceil(df.count() / num_batches))
    ).parquet(replay_dir)
    num_files = len(spark.read.schema(schema).parquet(replay_dir).inputFiles())
    return read_parquet_stream(
        spark, replay_dir, schema, max(1, num_files // num_batches)
    )


def start_stream(
    writer: DataStreamWriter, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Start a query from its checkpoint. It stops once caught up, unless ``every`` sets a trigger interval."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        writer.option("checkpointLocation", f"{output_dir}/checkpoint")
        .trigger(**trigger)
        .start()
    )


@contextmanager
def state_on_disk(spark: SparkSession, partitions: int) -> Iterator[None]:
    """Use the RocksDB state store with the given partition count for queries started in this context.

    Late rows are never dropped, so state is unbounded and must stay off the heap. Spark reads these
    settings from the session when a query first starts, and from its checkpoint on restarts.
    """
    settings = {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }
    with _settings_lock:
        previous_settings = {key: spark.conf.get(key, None) for key in settings}
        try:
            for key, value in settings.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in previous_settings.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)


def for_each_batch(
    stream: DataFrame, process_batch: Callable[[DataFrame, str], object]
) -> DataStreamWriter:
    """Return a writer that calls ``process_batch`` with each micro-batch and its label.

    Spark retries an interrupted batch under the same label, and the sink tables skip labels they have
    already committed. Together, these give exactly-once writes.
    """

    def process_in_scratch_scope(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            process_batch(batch_df, f"batch-{batch_id}")

    return stream.writeStream.foreachBatch(process_in_scratch_scope)
