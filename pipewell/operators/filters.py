"""Row filters with SQL DELETE semantics: rows are dropped where the condition is true, never where it is null."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from pipewell.functions.sql import any_of, literal, quoted
from pipewell.functions.text import is_blank, matches_fully


def delete_where(df: DataFrame, condition: str) -> DataFrame:
    """Keep the rows where the condition is false or null."""
    return df.where(f"({condition}) IS NOT TRUE")


def drop_missing(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows where any of the columns is null or an empty string."""
    return df.where(f"NOT {any_of(is_blank(quoted(name)) for name in columns)}")


def drop_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows where any of the columns is null."""
    return df.where(" AND ".join(f"{quoted(name)} IS NOT NULL" for name in columns))


def drop_like(df: DataFrame, column: str, pattern: str) -> DataFrame:
    """Drop rows whose value matches a LIKE pattern. Nulls are kept."""
    return delete_where(df, f"{quoted(column)} LIKE {literal(pattern)}")


def drop_not_matching(df: DataFrame, column: str, pattern: str) -> DataFrame:
    """Drop rows whose value does not fully match a regular expression. Nulls are kept."""
    return delete_where(df, f"NOT {matches_fully(quoted(column), pattern)}")
