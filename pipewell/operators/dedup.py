"""Find and remove duplicates by key. Keys are compared as exact strings, and nulls are treated as equal."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import broadcast, collate, expr, row_number

from pipewell.functions.sql import quoted
from pipewell.operators.aggregates import summarize
from pipewell.operators.joins import join_null_safe
from pipewell.operators.ordering import with_preceding_aggregates

# A 4 MB Bloom filter, with a false positive rate of about 2% at three million duplicate keys.
_FILTER_WORDS = 1 << 19


def get_top_n_per_key(
    df: DataFrame, keys: Sequence[str | Column], order: Sequence[str | Column], n: int
) -> DataFrame:
    """Return the first ``n`` rows per key. Intended for small ``n``.

    Spark plans a filtered ``row_number`` as a window group limit that also runs before the shuffle, so
    each task emits at most ``n`` rows per key regardless of its input size.
    """
    ranked = df.withColumn(
        "_number", row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked.where(f"_number <= {n}").drop("_number")


def dedup_keep_first(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    collation: str | None = None,
) -> DataFrame:
    """Deduplicate by key, keeping the first row in ``order``; ``dropDuplicates`` would keep an arbitrary one.

    A collation such as 'UNICODE_CI_AI' makes key comparison case- and accent-insensitive.
    """
    partition_keys = [
        collate(quoted(key), collation) if collation else quoted(key) for key in keys
    ]
    return get_top_n_per_key(df, partition_keys, order, 1)


def split_unique(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Split into rows with a guaranteed unique key and candidate duplicates.

    Only key hashes are shuffled. Duplicate hashes populate a bounded-size Bloom filter, which is broadcast.
    The candidates include every row with a duplicate key, plus false positives that increase as the filter fills.
    """
    hashed = df.selectExpr("*", f"xxhash64({', '.join(map(quoted, keys))}) AS _hash")
    word_index = f"pmod(_hash, {_FILTER_WORDS})"
    mask = " | ".join(
        f"shiftleft(1L, int(shiftright(_hash, {shift}) & 63))" for shift in (40, 46, 52)
    )
    bloom = summarize(
        find_duplicate_keys(hashed, ["_hash"]),
        [f"{word_index} AS _word"],
        f"bit_or({mask}) AS _bits",
    )
    probed = hashed.join(broadcast(bloom), expr(f"{word_index} = _word"), "left")
    missing_bits = f"(({mask}) & ~coalesce(_bits, 0L))"
    unique, candidates = (
        probed.where(f"{missing_bits} {op} 0").drop("_hash", "_word", "_bits")
        for op in ("<>", "=")
    )
    return unique, candidates


def flag_first(
    df: DataFrame, keys: Sequence[str], position: str, name: str = "is_first"
) -> DataFrame:
    """Flag the first row for each key without dropping any rows.

    Only candidate duplicates are shuffled. The join key is the unique position, so there is no skew.
    """
    unique, candidates = split_unique(df, keys)
    first_positions = summarize(
        candidates, list(map(quoted, keys)), f"min({position}) AS {position}"
    )
    flagged = candidates.join(
        first_positions.selectExpr(position, f"true AS {name}").hint("merge"),
        position,
        "left",
    )
    return unique.selectExpr("*", f"{position} IS NOT NULL AS {name}").unionByName(
        flagged.selectExpr(*map(quoted, df.columns), f"{name} IS NOT NULL AS {name}")
    )


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that occur more than once, with their row count as ``count_dup``."""
    return summarize(df, list(map(quoted, keys)), "count(*) AS count_dup").where(
        "count_dup > 1"
    )


def add_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    name: str = "row_num",
) -> DataFrame:
    """Add a 1-based bigint row number per key, or across all rows if ``keys`` is empty."""
    with_counts = with_preceding_aggregates(df, keys, order, rows_before=("sum", "1"))
    return with_counts.selectExpr(
        "* EXCEPT (rows_before)", f"rows_before + 1 AS {name}"
    )


def find_duplicate_rows(df: DataFrame, keys: Sequence[str], position: str) -> DataFrame:
    """Return all but the first row per key, with ``row_num`` and the first row's position as ``kept_<position>``."""
    duplicates = join_null_safe(
        df, find_duplicate_keys(df, keys).drop("count_dup"), keys, "left_semi"
    )
    ranked = with_preceding_aggregates(
        duplicates, keys, [position], rows_before=("sum", "1"), kept=("min", position)
    )
    return ranked.where("rows_before > 0").selectExpr(
        "* EXCEPT (rows_before, kept)",
        "rows_before + 1 AS row_num",
        f"kept AS kept_{position}",
    )
