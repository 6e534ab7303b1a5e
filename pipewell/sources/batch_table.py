"""A Parquet table that supports atomic, idempotent appends of many small batches.

Each batch is a subfolder that is committed by writing its labels file. Folders of similar size are compacted, so
a table of n batches has about log n folders, and a large folder is rewritten only when the combined size of newer
folders reaches its own. Concurrent writers are not supported.

Superseded folders are retained until the next compaction to protect in-flight reads. They are then deleted if this
application created them. Folders from earlier runs move to ``_superseded``, subject to the owner's retention policy.
"""

import re
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pipewell.errors import SchemaError
from pipewell.sources.filesystem import Folder, OwnFolder

_LABELS = "_labels"
_PART_NAME_PATTERN = re.compile(r"(\d{8})-(\d{8})-[0-9a-f]{32}")
_made_here: dict[str, OwnFolder] = {}


def validate_label(label: str) -> str:
    """Return the label if it is safe to use in a file name; otherwise raise ``ValueError``."""
    if not re.fullmatch(r"[\w.-]+", label):
        raise ValueError(
            f"A label may hold only letters, digits, '_', '.' and '-': {label!r}"
        )
    return label


def align_columns_by_position(
    df: DataFrame, schema: StructType, table: str
) -> DataFrame:
    """Rename columns by position to match ``schema``. Raise ``SchemaError`` if the types do not match in order."""
    if [dtype for _, dtype in df.dtypes] != [
        field.dataType.simpleString() for field in schema
    ]:
        raise SchemaError(
            f"Cannot append {df.schema.simpleString()} to {table}: it holds {schema.simpleString()}"
        )
    return df.toDF(*schema.names)


class _Part(Folder):
    """A folder containing batches ``first`` to ``last``, inclusive."""

    def __init__(self, spark: SparkSession, parent: str, name: str):
        super().__init__(spark, f"{parent}/{name}")
        self.name = name
        self.first, self.last = map(int, _PART_NAME_PATTERN.fullmatch(name).groups())

    @cached_property
    def labels(self) -> list[str]:
        return self.read_text(_LABELS).split()

    @cached_property
    def bytes(self) -> int:
        return self.size()


class BatchTable:
    """A table of all batches since the last overwrite. Each compaction merges at least ``merge_after`` folders."""

    def __init__(self, spark: SparkSession, path: str, merge_after: int = 6):
        self.spark = spark
        self.path = path.rstrip("/")
        self.merge_after = merge_after
        self._folder = Folder(spark, self.path)
        self._complete: dict[str, _Part] = {}
        self._schema: StructType | None = None

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return bool(self._parts())

    def folders(self) -> list[str]:
        """Return the paths of the active data folders, oldest first."""
        return [part.path for part in self._parts()]

    def labels(self) -> list[str]:
        """Return the labels of all committed writes, oldest first. These track which batches have been applied."""
        return [label for part in self._parts() for label in part.labels]

    def next_number(self) -> int:
        """Return the next batch number, starting from 1."""
        return max((part.last for part in self._parts()), default=0) + 1

    def schema(self) -> StructType:
        """Return the table schema, with all columns nullable."""
        return self._read(self.folders()[:1]).schema

    def read(self) -> DataFrame:
        """Read the current snapshot of the table."""
        return self._combined(self.folders())

    def append(self, df: DataFrame, label: str | None = None) -> None:
        """Append rows, matching columns by position. Skip the batch if its label is already committed."""
        if label in self.labels():
            return
        if self.exists():
            df = align_columns_by_position(df, self._schema or self.schema(), self.path)
        batch_number = self.next_number()
        self._write(df, batch_number, batch_number, [label])
        self._merge_small_parts()

    def replace(self, df: DataFrame, label: str | None = None) -> None:
        """Overwrite the table with ``df``, which may itself read from this table."""
        self._clear_superseded()
        self._write(df, 1, self.next_number(), [*self.labels(), label])

    def _combined(self, folders: list[str]) -> DataFrame:
        return self._read(folders)

    def _merge_small_parts(self) -> None:
        parts = self._parts()
        while len(parts) >= self.merge_after and parts[0].bytes > sum(
            part.bytes for part in parts[1:]
        ):
            parts = parts[1:]
        if len(parts) >= self.merge_after:
            self._clear_superseded()
            merged_df = self._combined([part.path for part in parts]).hint("rebalance")
            self._write(
                merged_df,
                parts[0].first,
                parts[-1].last,
                [label for part in parts for label in part.labels],
            )

    def _clear_superseded(self) -> None:
        active_names = {part.name for part in self._parts()}
        for name in (
            set(filter(_PART_NAME_PATTERN.fullmatch, self._folder.names()))
            - active_names
        ):
            if owned_folder := _made_here.pop(f"{self.path}/{name}", None):
                owned_folder.remove()
            else:
                _Part(self.spark, self.path, name).move_to(
                    Folder(self.spark, f"{self.path}/_superseded/{name}")
                )

    def _parts(self) -> list[_Part]:
        self._complete = {
            name: self._complete.get(name) or _Part(self.spark, self.path, name)
            for name in filter(_PART_NAME_PATTERN.fullmatch, self._folder.names())
            if name in self._complete or self._folder.contains(f"{name}/{_LABELS}")
        }
        active_parts = []
        for part in sorted(
            self._complete.values(), key=lambda part: (part.first, -part.last)
        ):
            if not active_parts or part.first > active_parts[-1].last:
                active_parts.append(part)
        return active_parts

    def _write(
        self, df: DataFrame, first: int, last: int, labels: list[str | None]
    ) -> None:
        labels_text = "".join(
            f"{validate_label(label)}\n" for label in dict.fromkeys(labels) if label
        )
        folder = OwnFolder(self.spark, self.path, f"{first:08d}-{last:08d}")
        _made_here[folder.path] = folder
        df.write.parquet(folder.path)
        folder.write_text(_LABELS, labels_text)
        self._schema = df.schema

    def _read(self, folders: list[str]) -> DataFrame:
        if not folders:
            raise FileNotFoundError(f"No complete table at {self.path}")
        return self.spark.read.load(folders, "parquet", self._schema)
