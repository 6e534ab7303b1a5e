"""String predicates and normalization for source data."""

import string
from collections.abc import Sequence

from pipewell.functions.sql import literal, sql_literal_list

# Missing-value markers written by spreadsheets and export tools.
MISSING_TOKENS = (
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)


def is_blank(text: str) -> str:
    """Check whether the string is null or empty. Whitespace-only strings are not considered blank."""
    return f"({text} IS NULL OR {text} = '')"


def matches_fully(text: str, pattern: str) -> str:
    """Check whether the pattern matches the entire string. Unlike ``$``, this does not ignore a trailing newline."""
    anchored_pattern = rf"\A(?:{pattern})\z"
    return f"({text} RLIKE {literal(anchored_pattern)})"


def null_unless_matches(text: str, pattern: str) -> str:
    """Return the string if it fully matches the pattern, otherwise null."""
    return f"CASE WHEN {matches_fully(text, pattern)} THEN {text} END"


def replace_empty(text: str, replacement: str | None) -> str:
    """Replace empty strings with ``replacement``, preserving nulls."""
    return f"CASE WHEN {text} = '' THEN {literal(replacement)} ELSE {text} END"


def missing_to_null(text: str, tokens: Sequence[str] = MISSING_TOKENS) -> str:
    """Convert empty strings and exact matches of the missing-value tokens to null."""
    return (
        f"CASE WHEN {text} NOT IN ({sql_literal_list(['', *tokens])}) THEN {text} END"
    )


def first_token(text: str) -> str:
    """Return the substring before the first space, e.g. to strip a time component. A leading space yields ''."""
    return f"substring_index({text}, ' ', 1)"


def fold_label(text: str) -> str:
    """Trim and lowercase a category label, defaulting to 'unknown' if the result is null or empty."""
    return f"CASE WHEN trim({text}) <> '' THEN lower(trim({text})) ELSE 'unknown' END"


def fold_company(text: str) -> str:
    """Normalize a company name to lowercase letters and digits, or null if it has none."""
    non_alphanumeric_pattern = literal(r"[^\p{L}\p{Nd}]+")
    return f"nullif(regexp_replace(lower({text}), {non_alphanumeric_pattern}, ''), '')"


def fold_key(text: str) -> str:
    """Normalize a key by trimming spaces, stripping leading zeros and uppercasing ASCII letters."""
    trimmed_key = f"trim(LEADING '0' FROM trim({text}))"
    return f"translate({trimmed_key}, '{string.ascii_lowercase}', '{string.ascii_uppercase}')"


def value_shape(text: str) -> str:
    """Return a value's format mask, with '9' for each ASCII digit and 'A' for each ASCII letter."""
    mask_chars = "9" * len(string.digits) + "A" * len(string.ascii_letters)
    return f"translate({text}, '{string.digits}{string.ascii_letters}', '{mask_chars}')"
