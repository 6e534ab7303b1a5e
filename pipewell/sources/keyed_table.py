"""A merge-on-read table with one row per key, upserted from batches that may be late or replayed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc, desc, expr

from pipewell.functions.sql import quoted
from pipewell.operators.dedup import dedup_keep_first, split_unique
from pipewell.operators.joins import join_null_safe, will_be_broadcast
from pipewell.sources.batch_table import BatchTable

MERGED_BATCHES = "merged_batches"


class KeyedTable(BatchTable):
    """Keeps the row with the lowest ``order`` per key across all batches, or the highest if ``highest`` is set.

    Nulls sort lowest. The result is independent of batching, arrival order and replays. An upsert therefore
    writes only the deduplicated batch without reading the table, so its cost scales with the batch size, and
    keys updated by recent batches are deduplicated on read. To delete a key, upsert a tombstone row. The
    tombstone must be retained, or a late-arriving older row would restore the key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        order: Sequence[str],
        highest: bool = False,
        merge_after: int = 6,
    ):
        # Use a subfolder so that a plain Parquet read of the path fails instead of returning unmerged rows.
        super().__init__(spark, f"{path}/{MERGED_BATCHES}", merge_after)
        self.keys = list(keys)
        self.order = list(order)
        self.highest = highest

    def merge(self, df: DataFrame, label: str | None = None) -> None:
        """Upsert a batch atomically. Skip it if its label is already committed."""
        self.append(self._winners(df), label)

    def _winners(self, df: DataFrame, *tiebreakers: str) -> DataFrame:
        direction = desc if self.highest else asc
        return dedup_keep_first(
            df,
            self.keys,
            [*(direction(quoted(name)) for name in self.order), *tiebreakers],
        )

    def _combined(self, folders: list[str]) -> DataFrame:
        """Merge changes from newer folders into the oldest (base) folder, keeping the base row on ties."""
        base_df = self._read(folders[:1])
        if len(folders) == 1:
            return base_df
        changes_df = self._read(folders[1:])
        # Check the full file size, because Spark greatly underestimates the key columns' share of a wide table.
        if will_be_broadcast(changes_df):
            return self._with_few_changes(base_df, self._winners(changes_df))
        return self._with_many_changes(base_df, changes_df)

    def _with_many_changes(
        self, base_df: DataFrame, changes_df: DataFrame
    ) -> DataFrame:
        """Merge a large change set, shuffling only the rows whose key may appear in multiple folders."""
        df = base_df.selectExpr("*", "false AS _is_change").unionByName(
            changes_df.selectExpr("*", "true AS _is_change")
        )
        unique_df, possible_duplicates_df = split_unique(df, self.keys)
        return unique_df.unionByName(
            self._winners(possible_duplicates_df, "_is_change")
        ).drop("_is_change")

    def _with_few_changes(self, base_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        """Merge a small change set using broadcast joins, without shuffling the base.

        The base is scanned twice: once in full, and once for only its key and order columns.
        """
        key_expr, order_expr = (
            f"struct({', '.join(map(quoted, names))})"
            for names in (self.keys, self.order)
        )
        change_keys_df = changes_df.selectExpr(
            f"{key_expr} AS _key", f"{order_expr} AS _place"
        )
        is_superseded = f"_place {'>' if self.highest else '<'} {order_expr}"
        unchanged_df = base_df.join(
            change_keys_df, expr(f"{key_expr} = _key AND {is_superseded}"), "left_anti"
        )
        stale_keys_df = base_df.join(
            change_keys_df,
            expr(f"{key_expr} = _key AND NOT {is_superseded}"),
            "left_semi",
        ).select(*self.keys)
        return unchanged_df.unionByName(
            join_null_safe(changes_df, stale_keys_df, self.keys, "left_anti")
        )
