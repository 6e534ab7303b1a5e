"""Row numbering and running aggregates that never move a whole table or a large group to a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    desc_nulls_last,
    spark_partition_id,
)

from pipewell.functions.sql import quoted
from pipewell.operators.aggregates import summarize
from pipewell.operators.joins import join_null_safe
from pipewell.sources.scratch import stage

_BLOCK_BITS = 21
_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_COMBINE_TEMPLATES = {
    "sum": "coalesce({}, 0) + coalesce({}, 0)",
    "min": "least({}, {})",
    "max": "greatest({}, {})",
}


def sort_keys(columns: Sequence[str], ascending: bool = True) -> list[Column]:
    """Return the nulls-last sort expressions used by ``sort_rows``."""
    direction = asc_nulls_last if ascending else desc_nulls_last
    return [direction(quoted(name)) for name in columns]


def sort_rows(
    df: DataFrame, columns: Sequence[str], ascending: bool = True
) -> DataFrame:
    """Sort by the columns, with nulls last in either direction."""
    return df.orderBy(*sort_keys(columns, ascending))


def head(df: DataFrame, order: Sequence[str], n: int = 5) -> DataFrame:
    """Return the first ``n`` rows by the ``order`` columns, which must be non-null."""
    return sort_rows(df, order).limit(n)


def tail(df: DataFrame, order: Sequence[str], n: int = 5) -> DataFrame:
    """Return the last ``n`` rows, sorted ascending by the ``order`` columns, which must be non-null."""
    return sort_rows(sort_rows(df, order, ascending=False).limit(n), order)


def add_row_id(df: DataFrame, position: str, name: str = "row_id") -> DataFrame:
    """Add consecutive row IDs 1..n ordered by ``position``, a unique, non-null integer column.

    The position's high bits identify a block, and the block's high bits identify a region. A row's ID is
    the row count of preceding regions, plus that of preceding blocks in its region, plus its row number
    within its block. None of these three windows can exceed 2^22 rows, regardless of how positions are
    distributed. The counts read only the position column.
    """
    block_expr = f"shiftright(bigint({quoted(position)}), {_BLOCK_BITS}) AS _block"
    with_block = df.selectExpr("*", block_expr)
    blocks = summarize(
        with_block,
        ["_block"],
        f"shiftright(_block, {_BLOCK_BITS}) AS region",
        "count(*) AS n",
    )
    # Spark would infer this join filter for only one use of the counts. Applying it to both lets them share a scan.
    blocks = blocks.where("_block IS NOT NULL AND region IS NOT NULL")
    regions = summarize(blocks, ["region"], "sum(n) AS n").selectExpr(
        "region",
        f"coalesce(sum(n) OVER (ORDER BY region {_PRECEDING_ROWS_FRAME}), 0) AS before_region",
    )
    offset_in_region = f"coalesce(sum(n) OVER (PARTITION BY region ORDER BY _block {_PRECEDING_ROWS_FRAME}), 0)"
    offsets = blocks.join(regions, "region").selectExpr(
        "_block", f"before_region + {offset_in_region} AS _offset"
    )
    block_row_number = (
        f"row_number() OVER (PARTITION BY _block ORDER BY {quoted(position)})"
    )
    # The window already requires a shuffle by block, so the join shares that shuffle.
    return with_block.join(offsets.hint("shuffle_hash"), "_block").selectExpr(
        "* EXCEPT (_block, _offset)", f"_offset + {block_row_number} AS {quoted(name)}"
    )


def with_preceding_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    **measures: tuple[str, str],
) -> DataFrame:
    """Add running aggregates over the preceding rows in each group, such as ``before=("sum", "km")``.

    Each measure pairs 'sum', 'min' or 'max' with an expression; on a group's first row these return 0, null
    and null respectively. ``order`` must have no ties within a group. With no keys, the table is one group.

    Rows are evenly range-partitioned, so a large group spans many tasks. Each partition computes its own
    window and combines it with the group's aggregates carried over from preceding partitions.
    """
    partitioned = stage(
        df.repartitionByRange(*keys, *order).withColumn("_range", spark_partition_id())
    )

    def preceding_window(
        partition_by: Sequence[str], order_by: Sequence[str | Column]
    ) -> Window:
        return (
            Window.partitionBy(*partition_by)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, -1)
        )

    group_keys = [*keys, "_range"]
    carry_window = preceding_window(keys, ["_range"])
    local_window = preceding_window(group_keys, order)
    totals = []
    carry_cols = {}
    local_cols = {}
    combined = []
    for name, (agg_func, expr) in measures.items():
        totals.append(f"{agg_func}({expr}) AS _total_{name}")
        carry_cols[f"_carried_{name}"] = F.expr(f"{agg_func}(_total_{name})").over(
            carry_window
        )
        local_cols[f"_own_{name}"] = F.expr(f"{agg_func}({expr})").over(local_window)
        combined.append(
            _COMBINE_TEMPLATES[agg_func].format(f"_carried_{name}", f"_own_{name}")
            + f" AS {name}"
        )

    # Only a partition's first group can start in an earlier partition, so this has at most one row per partition.
    carryover = (
        summarize(partitioned, group_keys, *totals)
        .withColumns(carry_cols)
        .where(" OR ".join(f"{name} IS NOT NULL" for name in carry_cols))
        .select(*group_keys, *carry_cols)
    )
    joined = join_null_safe(
        partitioned.withColumns(local_cols), broadcast(carryover), group_keys, "left"
    )
    return joined.selectExpr(*map(quoted, df.columns), *combined)
