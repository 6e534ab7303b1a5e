"""Helpers for safely embedding identifiers and Python values in Spark SQL."""

from collections.abc import Iterable


def quoted(name: str) -> str:
    """Quote a column name as an identifier so that dots, brackets and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: str | int | float | bool | None) -> str:
    """Format a Python value as a SQL literal. Floats become doubles, not decimals."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        # Escape ${name} because Spark applies variable substitution even inside quotes.
        return (
            "'"
            + value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
            + "'"
        )
    if isinstance(value, float):
        return f"{float(value)!r}D"
    return str(value)


def sql_literal_list(values: Iterable[str | int | float]) -> str:
    """Format values as comma-separated literals for ``IN (...)`` and ``array(...)``."""
    return ", ".join(map(literal, values))


def any_of(conditions: Iterable[str]) -> str:
    """Combine the conditions with OR."""
    return "(" + " OR ".join(conditions) + ")"


def explode_rows(rows: Iterable[dict[str, str]]) -> str:
    """Build a SQL generator that explodes each input row into one row per ``{column: expression}`` mapping."""
    structs = (
        ", ".join(f"{literal(name)}, {value}" for name, value in row.items())
        for row in rows
    )
    return (
        "inline(array("
        + ", ".join(f"named_struct({fields})" for fields in structs)
        + "))"
    )
