"""Incremental updates to typed tables, shared by batch and streaming jobs."""

from pyspark.sql import DataFrame, SparkSession

from pipewell.plans import amendments, strict
from pipewell.plans.strict import StrictProfile
from pipewell.schemas import DEPTH_COLUMNS, SEGMENT_KEY, WELL_KEY
from pipewell.sources.batch_table import BatchTable
from pipewell.sources.keyed_table import MERGED_BATCHES, KeyedTable
from pipewell.sources.tables import CATALOG_PREFIX, open_table, read_table


class IncrementalCleanTable:
    """A strictly cleaned table loaded from raw batches. It matches a full rebuild regardless of batch order.

    The row with the lowest ``load_seq`` per key is stored with its validation result, even if invalid. This lets a
    late-arriving invalid row supersede a stored row, and keeps a rejected key excluded when a valid duplicate arrives.
    """

    def __init__(self, spark: SparkSession, path: str, profile: StrictProfile):
        self.profile = profile
        self.table = KeyedTable(spark, path, [profile.key], ["load_seq"])

    def apply(self, raw_batch: DataFrame, batch_label: str) -> None:
        """Merge one raw batch without reading earlier batches."""
        self.table.merge(
            strict.assess_with_load_seq(raw_batch, self.profile), batch_label
        )

    def applied_batches(self) -> list[str]:
        """Return the labels of the merged batches."""
        return self.table.labels()

    def rows(self) -> DataFrame:
        """Return the valid rows, with ``load_seq`` in place of a rebuilt table's ``row_id``."""
        return strict.accepted(self.table.read())

    def quarantined(self) -> DataFrame:
        """Return the raw values of the deduplicated rows that failed type conversion."""
        return strict.quarantined(self.table.read())


class AmendedSegments:
    """The typed segment table, updated from a change feed of upserts and withdrawals that may be late or redelivered.

    Withdrawals are stored as tombstones so that an older upsert cannot restore the row.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(
            spark, path, [SEGMENT_KEY], ["issued_at", "amendment_id"], highest=True
        )
        self.quarantine = KeyedTable(
            spark, f"{path}_quarantine", ["amendment_id"], ["issued_at"]
        )

    def start_from(self, clean_segments: DataFrame) -> None:
        """Initialise the table with the baseline segments if it does not exist yet."""
        if not self.table.exists():
            self.table.replace(amendments.as_baseline_changes(clean_segments))

    def apply(self, change_feed: DataFrame, batch_label: str | None = None) -> None:
        """Quarantine invalid amendments and merge the valid ones atomically."""
        assessed = amendments.validate_amendments(change_feed)
        self.quarantine.merge(amendments.get_rejected_amendments(assessed), batch_label)
        self.table.merge(
            amendments.get_valid_changes(assessed).to(self.table.schema()), batch_label
        )

    def rows(self) -> DataFrame:
        """Return the active segments, each with the ``amendment_id`` that last updated it."""
        return self.table.read().where("NOT withdrawn").drop("issued_at", "withdrawn")


def _find_batch_table(spark: SparkSession, path: str) -> BatchTable | None:
    """Return the table of merged batches at ``path``, or None if the path is not an incremental table."""
    if path.startswith(CATALOG_PREFIX):
        return None
    batch_table = BatchTable(spark, f"{path}/{MERGED_BATCHES}")
    return batch_table if batch_table.exists() else None


def _get_corrections_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(
        spark,
        f"{path}/corrections",
        [WELL_KEY],
        ["issued_at", "correction_id"],
        highest=True,
    )


def read_segments(spark: SparkSession, path: str) -> DataFrame:
    """Read the current rows of a typed segment table, whether rebuilt, loaded incrementally or amended."""
    if not (batch_table := _find_batch_table(spark, path)):
        return read_table(spark, path)
    if "withdrawn" in batch_table.schema().names:
        return AmendedSegments(spark, path).rows()
    return IncrementalCleanTable(spark, path, strict.SEGMENTS).rows()


def read_wells(spark: SparkSession, path: str) -> DataFrame:
    """Read the current rows of a typed well failure table, whether rebuilt or loaded incrementally."""
    if not _find_batch_table(spark, path):
        return read_table(spark, path)
    wells = IncrementalCleanTable(spark, path, strict.WELLS).rows()
    corrections = _get_corrections_table(spark, path)
    return (
        amendments.apply_depth_corrections(wells, corrections.read())
        if corrections.exists()
        else wells
    )


def backfill_depths(target: str, corrections: DataFrame) -> DataFrame:
    """Apply depth corrections to a stored well failure table and return the updated table.

    For an incremental table, corrections are stored alongside the batches and applied on read by ``read_wells``.
    They therefore also cover late-arriving wells, and the stream writing to the table can keep running.
    """
    spark = corrections.sparkSession
    corrected_wells = amendments.apply_depth_corrections(
        read_wells(spark, target), corrections
    )
    if not _find_batch_table(spark, target):
        return open_table(spark, target).replace(corrected_wells)
    _get_corrections_table(spark, target).merge(
        corrections.select(WELL_KEY, "issued_at", "correction_id", *DEPTH_COLUMNS)
    )
    return read_wells(spark, target)


def store_segment_history(
    clean_segments: DataFrame, change_feed: DataFrame, target: str
) -> DataFrame:
    """Overwrite the history table of effective-dated segment versions and return it."""
    changes = amendments.get_valid_changes(amendments.validate_amendments(change_feed))
    return open_table(change_feed.sparkSession, target).replace(
        amendments.segment_history(clean_segments, changes)
    )
