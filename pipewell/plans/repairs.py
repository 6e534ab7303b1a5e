"""Optional date repairs on top of strict cleaning."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame

from pipewell.functions import dates
from pipewell.functions.numbers import DIGITS
from pipewell.functions.text import first_token, matches_fully
from pipewell.plans import strict

_PERMIT_DATE_FORMATS = {
    "mdy": (dates.MDY, dates.parse_mdy),
    "iso": (dates.ISO, dates.parse_iso),
    "serial": (DIGITS, partial(dates.serial_to_date, epoch=dates.SPREADSHEET_EPOCH)),
}

_MULTI_FORMAT_SEGMENT_PROFILE = replace(
    strict.SEGMENTS,
    date_shape="(?:"
    + "|".join(pattern for pattern, _ in _PERMIT_DATE_FORMATS.values())
    + ")(?s: .*)?",
    parse_date=partial(
        dates.parse_date_any,
        parsers=[parser for _, parser in _PERMIT_DATE_FORMATS.values()],
    ),
)


def assess_with_date_fallbacks(raw: DataFrame) -> DataFrame:
    """Run ``strict.assess_with_row_id`` on segments, also accepting serial, ISO and timestamped permit dates.

    ``date_form`` records the detected date format.
    """
    date_token = first_token("permit_approval_date")
    when_clauses = " ".join(
        f"WHEN {matches_fully(date_token, pattern)} THEN '{name}'"
        for name, (pattern, _) in _PERMIT_DATE_FORMATS.items()
    )
    with_date_format = strict.normalise_and_validate_columns(
        raw, strict.SEGMENTS
    ).selectExpr("*", f"CASE {when_clauses} END AS date_form")
    return strict.assess_with_row_id(
        with_date_format, _MULTI_FORMAT_SEGMENT_PROFILE
    ).selectExpr("* EXCEPT (date_form)", "date_form")


def repair_century(wells: DataFrame) -> DataFrame:
    """Subtract 100 years from each date that is later than its row's ``loaded_at`` date.

    Reports cannot contain future dates, so a drill date parsed as 2055 must be 1955.
    """
    future_date_conditions = {
        name: f"{name} > CAST(loaded_at AS date)" for name in strict.WELLS.date_columns
    }
    return wells.selectExpr(
        "licence_number",
        *(
            f"if({condition}, add_months({name}, -1200), {name}) AS {name}"
            for name, condition in future_date_conditions.items()
        ),
        " + ".join(f"int({condition})" for condition in future_date_conditions.values())
        + " AS dates_moved",
    ).selectExpr("*", "datediff(detection_date, final_drill_date) AS age_days")
