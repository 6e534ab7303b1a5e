"""Numeric parsing. Conversions return null if the string is not a valid number of the target type."""

from pipewell.functions.text import matches_fully

# Number format patterns. Possessive quantifiers prevent backtracking on long digit sequences.
DIGITS = r"[0-9]++"
UNSIGNED = r"[0-9]++(?:\.[0-9]++)?"
SIGNED = "-?" + UNSIGNED
_MANTISSA = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"
_WITHOUT_EXPONENT = rf"\s*+{_MANTISSA}\s*+"
_NUMBER = rf"\s*+{_MANTISSA}(?:[eE][+-]?[0-9]++)?\s*+"


def is_number(text: str) -> str:
    """Check whether the string is a decimal number with an optional exponent, ignoring surrounding whitespace.

    Spark's built-in casts are more permissive: they also accept '12f', '0x1p3', 'inf' and 'NaN'.
    """
    return matches_fully(text, _NUMBER)


def coerce_numeric(text: str) -> str:
    """Cast the string to a finite double."""
    value = f"try_cast({text} AS double)"
    return (
        f"CASE WHEN {is_number(text)} AND abs({value}) < double('inf') THEN {value} END"
    )


def to_decimal(text: str, decimal_type: str) -> str:
    """Cast directly to decimal, rounding half away from zero, so '1.005' becomes 1.01. Overflow returns null."""
    # Spark treats '0e50' as an overflow and hangs on '1e-999999999', so replace such values with zero.
    numeric_text = f"""CASE
        WHEN {matches_fully(text, _WITHOUT_EXPONENT)} THEN {text}
        WHEN {is_number(text)} THEN if(abs(double({text})) < 1e-40D, '0', {text})
    END"""
    return f"try_cast({numeric_text} AS {decimal_type})"


def to_exact_number(text: str, data_type: str) -> str:
    """Cast the string to a decimal or integer type. Integer casts also round, so '2019.0' becomes 2019."""
    if data_type.lower().startswith("decimal"):
        return to_decimal(text, data_type)
    return f"try_cast({to_decimal(text, 'decimal(19,0)')} AS {data_type})"
