"""Materialise intermediate DataFrames in the cluster's shared checkpoint folder.

Unlike cached blocks and shuffle files, a staged table survives executor loss. It also gives the optimiser
accurate size statistics and enables column pruning in later scans.
"""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from pipewell.session import map_concurrently
from pipewell.sources.filesystem import OwnFolder

_application_folders: dict[str, str] = {}
_folder_by_df: WeakKeyDictionary[DataFrame, OwnFolder] = WeakKeyDictionary()
_staged_in_scope: ContextVar[list[OwnFolder] | None] = ContextVar(
    "staged_in_scope", default=None
)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    folder = OwnFolder(spark, tempfile.gettempdir(), "pipewell")
    folder.create()
    folder.remove_at_exit()
    sc.setCheckpointDir(folder.path)
    return sc.getCheckpointDir()


def new_scratch_folder(spark: SparkSession, prefix: str) -> OwnFolder:
    """Return a unique subfolder of this application's scratch folder, which is deleted on exit."""
    root = _get_checkpoint_dir(spark)
    if root not in _application_folders:
        folder = OwnFolder(spark, root, "pipewell")
        folder.create()
        folder.remove_at_exit()
        _application_folders[root] = folder.path
    return OwnFolder(spark, _application_folders[root], prefix)


def stage(df: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Eagerly write ``df`` to Parquet and read it back, truncating its lineage."""
    folder = new_scratch_folder(df.sparkSession, "stage")
    if (scope := _staged_in_scope.get()) is not None:
        scope.append(folder)
    df.write.parquet(folder.path, partitionBy=partition_by)
    staged_df = df.sparkSession.read.schema(df.schema).parquet(folder.path)
    _folder_by_df[staged_df] = folder
    return staged_df


def stage_all(*dfs: DataFrame) -> list[DataFrame]:
    """Stage several independent DataFrames concurrently."""
    return map_concurrently(dfs[0].sparkSession, stage, dfs)


def release_staged(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames returned by ``stage``. They must not be read afterwards."""
    for df in dfs:
        _folder_by_df.pop(df).remove()


@contextmanager
def scratch_scope() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete tables staged inside the block on exit, so that they do not accumulate in loops and streams.

    Yields a function that retains a staged DataFrame, such as the block's result, beyond this scope.
    """
    staged_folders: list[OwnFolder] = []
    outer_scope = _staged_in_scope.get()

    def retain(df: DataFrame) -> DataFrame:
        staged_folders.remove(_folder_by_df[df])
        if outer_scope is not None:
            outer_scope.append(_folder_by_df[df])
        return df

    token = _staged_in_scope.set(staged_folders)
    try:
        yield retain
    finally:
        _staged_in_scope.reset(token)
        for folder in staged_folders:
            folder.remove()
