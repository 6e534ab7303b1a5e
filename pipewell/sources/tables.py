"""Tables with atomic overwrites, stored at a fixed path that any tool can read.

Spark's built-in overwrite deletes the old files first, so an interrupted write loses the data and a table cannot be
overwritten from itself. Here the new version is written alongside the table and swapped in once complete. Old versions
remain in the sibling ``_versions/<table>`` folder until the owner expires them. Concurrent writers are not supported.
"""

from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pipewell.sources.batch_table import (
    BatchTable,
    align_columns_by_position,
    validate_label,
)
from pipewell.sources.filesystem import Folder, OwnFolder

CATALOG_PREFIX = "table:"
_LABEL = "_label"


def scan_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the full source table at ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read Parquet files, a ``BatchTable`` or, given ``table:<name>``, a catalog table."""
    if path.startswith(CATALOG_PREFIX):
        return spark.table(path.removeprefix(CATALOG_PREFIX))
    batch_table = BatchTable(spark, path)
    return batch_table.read() if batch_table.exists() else spark.read.parquet(path)


def open_table(spark: SparkSession, target: str) -> "StoredTable":
    """Return a writable table for a path or a ``table:<name>`` catalog reference."""
    if target.startswith(CATALOG_PREFIX):
        return CatalogTable(spark, target.removeprefix(CATALOG_PREFIX))
    return StoredTable(spark, target)


class StoredTable:
    """A table stored as a plain folder of Parquet files."""

    file_format = "parquet"
    options: dict[str, str] = {}

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | None = None
    ):
        self.spark = spark
        self._folder = Folder(spark, path)
        self.path = self._folder.absolute()
        self._versions = Folder(
            spark, "{0}/_versions/{2}".format(*self.path.rpartition("/"))
        )
        self._schema = schema

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self._current().contains("_SUCCESS")

    def superseded(self) -> list[str]:
        """Return the folders of old versions and interrupted writes, which a retention policy may expire."""
        folders = (f"{self._versions.path}/{name}" for name in self._versions.names())
        return [folder for folder in folders if folder != self._current().path]

    def current_label(self) -> str | None:
        """Return the label of the current version, if any."""
        current_folder = self._current()
        return (
            current_folder.read_text(_LABEL)
            if current_folder.contains(_LABEL)
            else None
        )

    def read(self) -> DataFrame:
        """Read the current version of the table."""
        if not self.exists():
            raise FileNotFoundError(f"No complete table at {self.path}")
        return self.spark.read.load(
            self._current().path, self.file_format, self._schema, **self.options
        )

    def replace(self, df: DataFrame, label: str | None = None) -> DataFrame:
        """Overwrite the table with ``df``, which may itself read from this table. Return the stored rows."""
        timestamp = f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S.%f}"
        staging_folder = OwnFolder(self.spark, self._versions.path, f"{timestamp}-new")
        self._save(df, staging_folder.path, "error")
        if label:
            staging_folder.write_text(_LABEL, validate_label(label))
        if self._folder.exists():
            self._folder.move_to(
                Folder(self.spark, f"{self._versions.path}/{timestamp}-old")
            )
        staging_folder.move_to(self._folder)
        self._schema = df.schema
        return self.spark.read.load(
            self.path, self.file_format, df.schema, **self.options
        )

    def create_like(self, source_df: DataFrame) -> None:
        """Create an empty table with the schema of ``source_df`` if the table does not exist."""
        if not self.exists():
            self.replace(source_df.limit(0))

    def append(self, df: DataFrame) -> None:
        """Append rows, matching columns by position. The table must already exist."""
        self._save(
            align_columns_by_position(df, self.read().schema, self.path),
            self._current().path,
            "append",
        )

    def _save(self, df: DataFrame, path: str, mode: str) -> None:
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.save(path, self.file_format, mode, **self.options)

    def _current(self) -> Folder:
        """Return the table folder, or the staging folder if an overwrite was interrupted between its two renames."""
        latest_versions = [] if self._folder.exists() else self._versions.names()[-2:]
        if len(latest_versions) == 2 and latest_versions[0].startswith(
            latest_versions[1].replace("-old", "-new-")
        ):
            return Folder(self.spark, f"{self._versions.path}/{latest_versions[0]}")
        return self._folder


class ValidatedTable(StoredTable):
    """A stored table that runs ``validator`` on written data. If it raises, an overwrite is not published."""

    def __init__(
        self, spark: SparkSession, path: str, validator: Callable[[DataFrame], None]
    ):
        super().__init__(spark, path)
        self._check = validator

    def _save(self, df: DataFrame, path: str, mode: str) -> None:
        super()._save(df, path, mode)
        self._check(
            self.spark.read.load(path, self.file_format, df.schema, **self.options)
        )


class CatalogTable(StoredTable):
    """A stored table registered in the session catalog, located at ``path`` or under its database's location.

    It is registered as an external table so that re-registering it never deletes files. For the same reason,
    an existing managed table can be read and appended to, but not overwritten.
    """

    def __init__(self, spark: SparkSession, name: str, path: str | None = None):
        database, _, table = name.rpartition(".")
        if path is None:
            database_info = spark.sql(
                f"DESCRIBE DATABASE {database or spark.catalog.currentDatabase()}"
            ).collect()
            path = f"{dict(database_info)['Location']}/{table.lower()}"
        super().__init__(spark, path)
        self.name = name

    def exists(self) -> bool:
        """Return whether the table exists in the catalog."""
        return self.spark.catalog.tableExists(self.name)

    def read(self) -> DataFrame:
        """Read the table through the catalog."""
        return self.spark.table(self.name)

    def replace(self, df: DataFrame, label: str | None = None) -> DataFrame:
        """Overwrite the data and re-register the table. Return the rows as read through the catalog."""
        if (
            self.exists()
            and self.spark.catalog.getTable(self.name).tableType != "EXTERNAL"
        ):
            raise FileExistsError(
                f"{self.name} is not an external table; drop it first or choose another name"
            )
        stored_df = super().replace(df, label)
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name}")
        return self.spark.catalog.createTable(
            self.name, self.path, self.file_format, stored_df.schema
        )

    def append(self, df: DataFrame) -> None:
        """Append rows, matching columns by position. The table must already exist."""
        align_columns_by_position(df, self.read().schema, self.name).write.insertInto(
            self.name
        )


class CsvExport(StoredTable):
    """A table stored as CSV part files with headers. Pass a schema to preserve column types on read."""

    file_format = "csv"
    options = {
        "header": "true",
        "escape": '"',
        "lineSep": "\n",
        "multiLine": "true",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    }
