"""Date parsing. Unrecognized formats, invalid dates and years outside 1 to 9999 return null."""

from collections.abc import Callable, Sequence
from datetime import date

from pipewell.functions.numbers import DIGITS
from pipewell.functions.text import first_token, matches_fully

# Date format patterns, matching for example 3/7/2015, 5-Jan-85 and 2015-03-07.
MDY = r"[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}"
DMY = r"[0-9]{1,2}-[A-Za-z]{3}-[0-9]{2}"
ISO = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"

# Serial date epochs (day 0): the spreadsheet convention, valid after February 1900, and 1900-01-01 as day 1.
SPREADSHEET_EPOCH = date(1899, 12, 30)
CALENDAR_EPOCH = date(1899, 12, 31)

_MONTHS = "jan,feb,mar,apr,may,jun,jul,aug,sep,oct,nov,dec"


def parse_iso(text: str) -> str:
    """Parse a date in strict YYYY-MM-DD format."""
    is_parseable = f"{matches_fully(text, ISO)} AND NOT startswith({text}, '0000')"
    return f"CASE WHEN {is_parseable} THEN try_cast({text} AS date) END"


def parse_mdy(text: str) -> str:
    """Parse a month/day/year date with a four-digit year and optional zero padding."""
    is_parseable = f"{matches_fully(text, MDY)} AND NOT endswith({text}, '0000')"
    month_and_day = f"replace(substring_index({text}, '/', 2), '/', '-')"
    ymd_text = f"concat(substring({text}, -4), '-', {month_and_day})"
    return f"CASE WHEN {is_parseable} THEN try_cast({ymd_text} AS date) END"


def parse_dmy(text: str, pivot: int) -> str:
    """Parse dates like 5-Jan-85, ignoring case. Years at or above ``pivot`` map to 19yy, the rest to 20yy.

    Spark's ``yy`` pattern always means 20yy, so the century is added before the cast.
    """
    year = f"{1900 + pivot} + pmod(int(substring({text}, -2)) - {pivot}, 100)"
    month = f"find_in_set(lower(substring({text}, -6, 3)), '{_MONTHS}')"
    ymd_text = f"concat(string({year}), '-', string({month}), '-', substring_index({text}, '-', 1))"
    return f"CASE WHEN {matches_fully(text, DMY)} THEN try_cast({ymd_text} AS date) END"


def serial_to_date(text: str, epoch: date = CALENDAR_EPOCH) -> str:
    """Parse a digits-only serial date as the number of days since ``epoch``."""
    days = f"try_cast({text} AS int)"
    is_parseable = (
        f"{matches_fully(text, DIGITS)} AND {days} <= {(date.max - epoch).days}"
    )
    return f"CASE WHEN {is_parseable} THEN date_add(DATE '{epoch}', {days}) END"


def parse_date_any(
    text: str, parsers: Sequence[Callable[[str], str]] = (parse_mdy, parse_iso)
) -> str:
    """Strip any time component and return the first non-null result from ``parsers``."""
    return "coalesce(" + ", ".join(parse(first_token(text)) for parse in parsers) + ")"


def period_start(date_expr: str, years: int = 10) -> str:
    """Return the date's year, rounded down to a multiple of ``years``."""
    return f"(year({date_expr}) - pmod(year({date_expr}), {years}))"
