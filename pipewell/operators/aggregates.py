"""Grouped and global aggregations. Spark partially aggregates within each task before the shuffle."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from pipewell.functions.sql import explode_rows, literal, quoted
from pipewell.sources.scratch import stage


def summarize(df: DataFrame, keys: Sequence[str], *aggregates: str) -> DataFrame:
    """Apply ``groupBy`` and ``agg`` using SQL expression strings, in the style of ``selectExpr``."""
    return df.groupBy(*map(expr, keys)).agg(*map(expr, aggregates))


def group_summary(
    df: DataFrame, key: str, value_col: str, count_alias: str, mean_alias: str
) -> DataFrame:
    """Return the row count and the mean of the non-null values for each non-null key."""
    return summarize(
        df.where(f"{quoted(key)} IS NOT NULL"),
        [quoted(key)],
        f"count(*) AS {count_alias}",
        f"avg({quoted(value_col)}) AS {mean_alias}",
    )


def distinct_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the distinct combinations of values in the given columns."""
    return df.selectExpr(*map(quoted, columns)).distinct()


def with_totals(df: DataFrame, *aggregates: str) -> DataFrame:
    """Add global aggregates, such as ``sum(n) AS total``, to every row.

    Uses a scalar subquery because an unpartitioned window would move all rows to a single partition.
    """
    df = stage(df)
    totals = df.selectExpr(*aggregates).selectExpr("struct(*)")
    return df.withColumn("_totals", totals.scalar()).selectExpr(
        "* EXCEPT (_totals)", "_totals.*"
    )


def stack_labelled(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames with the same schema, prepending a column with each one's name."""
    labelled = (
        df.selectExpr(f"{literal(name)} AS {label_col}", "*")
        for name, df in dfs.items()
    )
    return reduce(DataFrame.unionByName, labelled)


def constant_rows(
    spark: SparkSession, rows: Iterable[Mapping[str, str | int | float | bool]]
) -> DataFrame:
    """Create a small DataFrame from literals, such as the groups a report lists even when they are empty."""
    sql_rows = ({name: literal(value) for name, value in row.items()} for row in rows)
    return spark.range(0, 1, 1, 1).selectExpr(explode_rows(sql_rows))
