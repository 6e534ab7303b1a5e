"""Shared DataFrame helpers for corpus operators."""

import pickle
from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, expr
from pyspark.sql.pandas.types import from_arrow_type

from pipewell.llm.arrays import slice_batches
from pipewell.operators.aggregates import summarize
from pipewell.sources.scratch import stage

DOC_ID = "bigint(doc_id) AS doc_id"
TEXT = "coalesce(string(text), '') AS text"

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def document_key(*content_columns: str) -> str:
    """Return SQL for a non-null join key, ``doc``, that links results to their rows despite null or duplicate IDs.

    The key combines the ID with a hash of the content columns, so only duplicate rows share it.
    """
    hash_args = ", ".join(f"isnull({name}), {name}" for name in content_columns)
    return f"struct(coalesce(bigint(doc_id), xxhash64({hash_args})) AS id, hash(doc_id, {hash_args}) AS content) AS doc"


def stage_with_shuffle_cleanup(df: DataFrame) -> DataFrame:
    """Stage ``df`` and have Spark delete the job's shuffle files without waiting for garbage collection."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return stage(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], *aggregates: str, having: str = "true"
) -> DataFrame:
    """Add group aggregates to each row, keeping only groups that satisfy ``having``. Groups may be any size.

    Unlike a window function, this partially aggregates before the shuffle. The aggregates are staged because Spark's
    skew join optimization requires both sides to come directly from a shuffle, not from an aggregate.
    """
    return df.join(
        stage_with_shuffle_cleanup(summarize(df, keys, *aggregates).where(having)),
        list(keys),
    )


def map_texts(
    func: Callable[[pa.Array], pa.Array], return_type: pa.DataType, column: str = "text"
) -> Column:
    """Apply ``func`` to a text column as an Arrow UDF in size-bounded batches, treating nulls as empty strings."""

    def apply_in_batches(texts: pa.Array) -> pa.Array:
        results = [
            func(batch["text"]).cast(return_type)
            for batch in slice_batches([pa.record_batch({"text": texts})])
        ]
        return pa.concat_arrays([pa.array([], return_type), *results])

    return arrow_udf(apply_in_batches, from_arrow_type(return_type))(
        expr(f"coalesce(string({column}), '')")
    )


def broadcast_with_code(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object from this package with its class definition, which Spark would pickle only by name."""

    class CloudpickleWrapper:
        def __reduce__(self):
            return pickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())
