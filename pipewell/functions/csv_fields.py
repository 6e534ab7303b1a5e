"""CSV parsing for records with an unknown field count, which ``from_csv`` needs in advance."""

from pipewell.functions.sql import literal

_FIELD_PATTERN = literal(r'("(?:[^"]++|"")*+"|[^,]*+),')
_OUTER_WHITESPACE_PATTERN = literal(r"(?U)\A\s+|\s+\z")


def split_fields(record: str) -> str:
    """Split a record into an array of fields, preserving quotes."""
    return f"regexp_extract_all(concat({record}, ','), {_FIELD_PATTERN})"


def count_fields(record: str) -> str:
    """Count the fields in a record. A trailing comma adds an empty field."""
    return f"size({split_fields(record)})"


def unquote(field: str) -> str:
    """Strip a quoted field's enclosing quotes and unescape its doubled quotes."""
    return f"""CASE WHEN {field} LIKE '"%"'
        THEN replace(substring({field}, 2, length({field}) - 2), '""', '"')
        ELSE {field} END"""


def parse_header_names(record: str) -> str:
    """Parse a header into an array of trimmed, lowercase column names with spaces replaced by '_'."""
    normalized_name = f"replace(lower(regexp_replace({unquote('field')}, {_OUTER_WHITESPACE_PATTERN}, '')), ' ', '_')"
    return f"transform({split_fields(record)}, field -> {normalized_name})"
