"""Test scalar SQL expressions against hand-computed cases and Python's standard library parsers."""

import math
import re
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal
from functools import partial
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pipewell.functions import csv_fields, dates, geo, numbers, text
from pipewell.functions.sql import literal, quoted
from tests.rows import csv_record, create_df

hypothesis_settings = settings(
    max_examples=4, deadline=None, database=None, derandomize=True
)


def evaluate_rule(spark, rule, values: list) -> list:
    df = create_df(spark, "position int, value string", enumerate(values)).selectExpr(
        "position", rule("value")
    )
    return [result for _, result in sorted(df.collect(), key=lambda row: row[0])]


def assert_cases(spark, rule, cases: dict) -> None:
    assert dict(zip(cases, evaluate_rule(spark, rule, list(cases)))) == cases


@pytest.fixture(params=["true", "false"])
def either_ansi_mode(request, configure):
    configure("spark.sql.ansi.enabled", request.param)


def test_parses_doubles(spark, either_ansi_mode):
    valid = {
        ".5": 0.5,
        "4.": 4.0,
        "+3.2": 3.2,
        "9.93E+03": 9930.0,
        " \t1\r\n": 1.0,
        "1e-999": 0.0,
    }
    invalid = [
        None,
        "",
        ".",
        "12f",
        "1d",
        "0x1p3",
        "inf",
        "NaN",
        "1e999",
        "4,960",
        "1_000",
        "1 2",
        "١٢",
        "1\x00",
        "1\xa0",
    ]
    assert_cases(spark, numbers.coerce_numeric, valid | dict.fromkeys(invalid))


def test_decimals_round_half_up_without_float_error(spark, either_ansi_mode):
    valid = {
        "1.005": "1.01",
        "-1.005": "-1.01",
        "9999.994": "9999.99",
        "1005e-3": "1.01",
        "0" * 60 + "7": "7",
    }
    valid |= {
        "0e50": "0",
        "1e-999999999": "0",
        "1e-99999999999": "0",
        "1.004" + "9" * 60: "1",
    }
    cases = {raw_value: Decimal(value) for raw_value, value in valid.items()}
    invalid = dict.fromkeys(
        ["9999.995", "1e999999999", "1e99999999999", "", "12f", "9" * 5000 + "x"]
    )
    assert_cases(
        spark, partial(numbers.to_decimal, decimal_type="decimal(6,2)"), cases | invalid
    )


def test_parses_integers(spark, either_ansi_mode):
    cases = {
        "2019.0": 2019,
        "2016.5": 2017,
        "2147483647.4": 2147483647,
        "2147483647.5": None,
    }
    assert_cases(spark, partial(numbers.to_exact_number, data_type="int"), cases)


@hypothesis_settings
@given(
    st.lists(
        st.from_regex(r"[+-]?[0-9]{0,5}\.?[0-9]{0,4}([eE]-?[0-9])?", fullmatch=True),
        min_size=60,
        max_size=60,
    )
)
def test_decimal_parsing_matches_python(spark, raw_values):
    def parse_with_python(raw_value: str) -> Decimal | None:
        if not re.match(r"[+-]?\.?[0-9]", raw_value):
            return None
        value = Decimal(raw_value).quantize(Decimal("0.01"), ROUND_HALF_UP)
        return value if abs(value) < 10_000 else None

    actual = evaluate_rule(
        spark, partial(numbers.to_decimal, decimal_type="decimal(6,2)"), raw_values
    )
    assert actual == list(map(parse_with_python, raw_values))


def test_parses_month_first_dates(spark, either_ansi_mode):
    valid = {
        "3/7/2015": date(2015, 3, 7),
        "03/07/2015": date(2015, 3, 7),
        "1/1/0001": date(1, 1, 1),
    }
    invalid = [
        None,
        "",
        "2/30/2015",
        "13/1/2015",
        "1/1/0000",
        "3/7/15",
        "3/7/2015 0:00",
        "3/7/2015\n",
    ]
    assert_cases(spark, dates.parse_mdy, valid | dict.fromkeys(invalid))


def test_parses_dates_in_any_supported_format(spark):
    valid = dict.fromkeys(
        ["3/7/2015 0:00", "2015-03-07", "2015-03-07 12:00:00"], date(2015, 3, 7)
    )
    assert_cases(
        spark,
        dates.parse_date_any,
        valid | dict.fromkeys([" 3/7/2015", "2015-3-7", "2015", "42070"]),
    )


def test_two_digit_year_parsing_matches_python(spark):
    combinations = product((0, 1, 29, 31), ("FEB", "dec", "anf"), range(100))
    raw_values = [f"{day}-{month}-{year:02}" for day, month, year in combinations]

    def parse_with_python(raw_value: str) -> date | None:
        try:
            return datetime.strptime(raw_value, "%d-%b-%y").date()
        except ValueError:
            return None

    assert evaluate_rule(spark, partial(dates.parse_dmy, pivot=69), raw_values) == list(
        map(parse_with_python, raw_values)
    )


def test_pivot_year_determines_century(spark, either_ansi_mode):
    cases = {
        "1-Jan-69": date(2069, 1, 1),
        "1-Jan-70": date(1970, 1, 1),
        "5-Jan-1985": None,
        "unknown": None,
    }
    assert_cases(spark, partial(dates.parse_dmy, pivot=70), cases)


def test_parses_serial_dates(spark, either_ansi_mode):
    cases = {
        "42070": date(2015, 3, 8),
        "1": date(1900, 1, 1),
        "2958464": date.max,
        "2958465": None,
        "9" * 30: None,
    }
    assert_cases(spark, dates.serial_to_date, cases | {"-1": None})
    assert_cases(
        spark,
        partial(dates.serial_to_date, epoch=dates.SPREADSHEET_EPOCH),
        {"42070": date(2015, 3, 7)},
    )


def test_text_normalization(spark):
    assert_cases(
        spark,
        text.fold_label,
        {" STEEL ": "steel", "Steel\t": "steel\t", " ": "unknown", None: "unknown"},
    )
    assert_cases(
        spark,
        text.fold_company,
        {"A.C.M.E. 2": "acme2", "LTÉE": "ltée", "Ltée": "ltee", "--": None},
    )
    assert_cases(
        spark, text.fold_key, {" 00b10 ": "B10", "0 7": " 7", "é": "é", "000": ""}
    )
    assert_cases(
        spark,
        text.value_shape,
        {"5-Jan-85": "9-AAA-99", "é٣ ": "é٣ ", "": "", None: None},
    )
    assert_cases(
        spark, text.missing_to_null, {"": None, "#N/A": None, "na": "na", " NA": " NA"}
    )


def test_grid_cells_include_lower_boundary(spark):
    assert_cases(
        spark,
        lambda value: geo.grid_index(f"double({value})", 0.1),
        {"0.3": 3, "-0.3": -3, "-0.31": -4},
    )


def test_great_circle_distance(spark):
    def distance_from_origin(lon: str) -> str:
        return geo.great_circle_km(
            geo.unit_vector("0", "0"), geo.unit_vector("0", f"double({lon})")
        )

    actual = evaluate_rule(spark, distance_from_origin, ["0", "0.01", "90", "180"])
    assert actual[0] == 0
    assert actual == pytest.approx(
        [math.radians(lon) * geo.EARTH_RADIUS_KM for lon in (0, 0.01, 90, 180)],
        rel=1e-12,
    )


@hypothesis_settings
@given(
    st.lists(
        st.lists(st.text('a ,"\\\n\r𝒜', max_size=5), min_size=1, max_size=4),
        min_size=60,
        max_size=60,
    )
)
def test_csv_fields_round_trip_with_python_writer(spark, rows):
    def parse_record(record: str) -> str:
        fields = f"transform({csv_fields.split_fields(record)}, field -> {csv_fields.unquote('field')})"
        return f"struct({fields} AS fields, {csv_fields.count_fields(record)} AS n)"

    assert [
        tuple(parsed)
        for parsed in evaluate_rule(spark, parse_record, list(map(csv_record, rows)))
    ] == [(r, len(r)) for r in rows]


def test_count_fields_handles_long_field_with_escaped_quotes(spark):
    assert_cases(
        spark, csv_fields.count_fields, {csv_record(["a", '",x' * 100_000, ""]): 3}
    )


def test_sql_quoting_preserves_identifiers_and_literals(spark):
    values = [
        "it's",
        "back\\slash\\",
        "${spark.app.name}",
        "%_",
        1e-7,
        -2.5,
        2**40,
        True,
        None,
    ]
    name = "01.odd `name` (m)"
    row = (
        spark.range(1)
        .selectExpr(*map(literal, values), f"id AS {quoted(name)}")
        .first()
    )
    assert list(row)[:-1] == values
    assert row[name] == 0
