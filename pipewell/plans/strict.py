"""Strict cleaning: keep the first raw row per key, provided it is complete and every value converts to its type.

Deduplication precedes filtering, so a key whose first row is invalid is dropped even if a later row is valid.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame

from pipewell.functions import dates
from pipewell.functions.numbers import UNSIGNED, to_exact_number
from pipewell.functions.sql import any_of, literal, quoted
from pipewell.functions.text import (
    is_blank,
    null_unless_matches,
    replace_empty,
    matches_fully,
)
from pipewell.operators.aggregates import summarize
from pipewell.operators.columns import (
    normalize_headers,
    require_columns,
    require_distinct,
)
from pipewell.operators.dedup import dedup_keep_first
from pipewell.operators.ordering import add_row_id
from pipewell.schemas import (
    DEPTH_COLUMNS,
    SEGMENT_COLUMNS,
    SEGMENT_KEY,
    WELL_COLUMNS,
    WELL_KEY,
)

# Collation for case- and accent-insensitive key comparison.
CASE_INSENSITIVE_COLLATION = "UNICODE_CI_AI"


@dataclass(frozen=True)
class StrictProfile:
    """Row-level cleaning rules for one dataset. Columns are referenced by their raw names."""

    dataset: str
    key: str
    raw_columns: tuple[str, ...]
    number_types: Mapping[str, str]
    date_columns: tuple[str, ...]
    date_shape: str
    parse_date: Callable[[str], str]
    renamed: Mapping[str, str]
    dropped: tuple[str, ...]
    depth_columns: tuple[str, ...] = ()
    zero_if_empty: tuple[str, ...] = ()
    null_unless_unsigned: tuple[str, ...] = ()
    key_collation: str | None = None

    @property
    def compared_key(self) -> str:
        """The SQL expression used to compare keys, with the collation applied if one is set."""
        return (
            f"collate({self.key}, {literal(self.key_collation)})"
            if self.key_collation
            else self.key
        )

    @property
    def converted_columns(self) -> tuple[str, ...]:
        """The columns converted to numeric or date types."""
        return (*self.number_types, *self.date_columns)

    def keeping(self, *columns: str) -> "StrictProfile":
        """Return a copy of this profile that retains ``columns`` instead of dropping them."""
        return replace(
            self, dropped=tuple(name for name in self.dropped if name not in columns)
        )

    def repaired_text(self, column: str) -> str:
        """Return the SQL expression for the column's text after repairs and before type conversion."""
        if column in self.zero_if_empty:
            return replace_empty(column, "0")
        if column in self.null_unless_unsigned:
            return null_unless_matches(column, UNSIGNED)
        return column

    def typed_value(self, column: str) -> str:
        """Return the type conversion expression, which yields null if the repaired text is null or unconvertible."""
        if column in self.date_columns:
            return self.parse_date(column)
        return to_exact_number(self.repaired_text(column), self.number_types[column])

    def deletion_rules(self) -> dict[str, str]:
        """Return the conditions that reject a row before conversion, keyed by reason in order of precedence."""
        rules = {"no_licence": is_blank("licence_number")}
        if self.depth_columns:
            rules["no_depth"] = any_of(map(is_blank, self.depth_columns))
        rules["no_date"] = any_of(map(is_blank, self.date_columns))
        rules["date_shape"] = any_of(
            f"NOT {matches_fully(column, self.date_shape)}"
            for column in self.date_columns
        )
        return rules


SEGMENTS = StrictProfile(
    dataset="segments",
    key=SEGMENT_KEY,
    raw_columns=SEGMENT_COLUMNS,
    # Numeric column types in the clean segment table.
    number_types={
        "segment_length": "decimal(9,2)",
        "h2s_content": "decimal(8,2)",
        "pipe_outside_diameter": "decimal(8,2)",
        "pipe_wall_thickness": "decimal(8,2)",
        "pipe_max_operating_pressure": "decimal(10,2)",
        "pipe_stress_level": "decimal(6,2)",
        "last_occurrence_year": "int",
        "shape_length": "decimal(14,2)",
        "approx_lat": "decimal(9,2)",
        "approx_lon": "decimal(9,2)",
    },
    date_columns=("permit_approval_date",),
    date_shape=dates.MDY,
    parse_date=dates.parse_mdy,
    zero_if_empty=("h2s_content", "pipe_wall_thickness", "pipe_stress_level"),
    null_unless_unsigned=("last_occurrence_year", "shape_length"),
    # Measurement columns have a unit suffix in the clean table.
    renamed={
        "segment_length": "segment_length_km",
        "h2s_content": "h2s_content_mol_percentage",
        "pipe_outside_diameter": "pipe_outside_diameter_mm",
        "pipe_wall_thickness": "pipe_wall_thickness_mm",
        "pipe_max_operating_pressure": "pipe_max_operating_pressure_kpa",
        "pipe_stress_level": "pipe_stress_level_yield_strength",
        "shape_length": "shape_length_meters",
        "approx_lat": "approx_lat_degrees",
        "approx_lon": "approx_lon_degrees",
    },
    # The licence number and the 26 registry columns that no analysis uses, in raw schema order.
    dropped=(
        "licence_number",
        "segment_line_number",
        "licence_line_number",
        "ba_code",
        "neb_pipeline_indicator",
        "pipeline_specification_id",
        "segment_from_facility",
        "substance_2",
        "substance_3",
        "h2s_release_volume",
        "h2s_release_level",
        "pipe_technical_standard",
        "pipe_internal_protection",
        "pipeline_external_protection",
        "pipeline_class_location",
        "bidirectional_pipeline_ind",
        "hdd_bored_ind",
        "liner_type",
        "liner_grade",
        "original_licence_number",
        "original_pipe_specification_id",
        "original_segment_line_number",
        "original_licence_issue_date",
        "licence_approval_date",
        "permit_expiry_date",
        "mapped_unmapped",
        "geometry_source",
    ),
)

WELLS = StrictProfile(
    dataset="wells",
    key=WELL_KEY,
    raw_columns=WELL_COLUMNS,
    # Numeric column types in the clean failure table.
    number_types={
        "failure_top_depth_mkb": "decimal(10,2)",
        "failure_bottom_depth_mkb": "decimal(10,2)",
        "approx_lat": "decimal(9,2)",
        "approx_lon": "decimal(9,2)",
    },
    date_columns=("detection_date", "report_date", "final_drill_date"),
    date_shape=dates.DMY,
    parse_date=partial(dates.parse_dmy, pivot=70),
    depth_columns=DEPTH_COLUMNS,
    renamed={
        "licensee_name": "company_name",
        "approx_lat": "approx_lat_degrees",
        "approx_lon": "approx_lon_degrees",
    },
    dropped=("orig_ba_code", "steam_scheme_type"),
)


def normalise_and_validate_columns(
    raw: DataFrame, profile: StrictProfile, *extra_columns: str
) -> DataFrame:
    """Normalise column names, and validate that all required columns exist and that output names are unique."""
    raw = normalize_headers(raw)
    required_columns = [
        *extra_columns,
        profile.key,
        "licence_number",
        *profile.converted_columns,
        *profile.renamed,
    ]
    require_columns(raw.columns, required_columns, f"The raw {profile.dataset} table")
    require_distinct(profile.renamed.get(name, name) for name in raw.columns)
    return raw


def checked_for_analysis(raw: DataFrame, profile: StrictProfile) -> DataFrame:
    """Run ``normalise_and_validate_columns``, also requiring the pass-through columns that the analyses use."""
    return normalise_and_validate_columns(
        raw,
        profile,
        "load_seq",
        *(name for name in profile.raw_columns if name not in profile.dropped),
    )


def with_reject_reason(raw: DataFrame, profile: StrictProfile) -> DataFrame:
    """Add ``reject_reason``: the first row-level rule that each row fails, or null if the row is valid.

    Expects the output of ``normalise_and_validate_columns``.
    """
    is_unconvertible = any_of(
        f"({_typed_column_name(name)} IS NULL AND {profile.repaired_text(name)} IS NOT NULL)"
        for name in profile.converted_columns
    )
    rules = profile.deletion_rules() | {"unconvertible": is_unconvertible}
    reason_expr = (
        "CASE "
        + " ".join(f"WHEN {rule} THEN '{name}'" for name, rule in rules.items())
        + " END"
    )
    typed_exprs = (
        f"{profile.typed_value(name)} AS {_typed_column_name(name)}"
        for name in profile.converted_columns
    )
    # The explode generator blocks predicate pushdown. Without it, a filter on reject_reason would re-evaluate every rule.
    return raw.selectExpr("*", *typed_exprs).selectExpr(
        "*", f"explode(array({reason_expr})) AS reject_reason"
    )


def _typed_column_name(column: str) -> str:
    return f"_typed_{column}"


def assess(raw: DataFrame, profile: StrictProfile) -> DataFrame:
    """Validate and convert each row independently, without a shuffle.

    The result has the clean columns, any extra input columns, and ``reject_reason``, which is
    null for valid rows. ``raw_values`` is populated only for unconvertible rows.
    """
    raw = normalise_and_validate_columns(raw, profile)
    retained_columns = [
        name
        for name in raw.columns
        if name not in (*profile.dropped, *profile.depth_columns)
    ]

    def build_output_expr(name: str) -> str:
        source = _typed_column_name(name) if name in profile.converted_columns else name
        target = profile.renamed.get(name, name)
        return (
            quoted(source)
            if source == target
            else f"{quoted(source)} AS {quoted(target)}"
        )

    raw_values = f"struct({', '.join(map(quoted, raw.columns))})"
    return with_reject_reason(raw, profile).selectExpr(
        *map(build_output_expr, (*retained_columns, *profile.depth_columns)),
        "reject_reason",
        f"CASE WHEN reject_reason = 'unconvertible' THEN {raw_values} END AS raw_values",
    )


def assess_first_rows(raw: DataFrame, profile: StrictProfile) -> DataFrame:
    """Run ``assess`` and keep the first row per key. Converting first means numbers are shuffled instead of strings."""
    assessed = assess(normalise_and_validate_columns(raw, profile, "load_seq"), profile)
    return dedup_keep_first(
        assessed, [profile.key], ["load_seq"], profile.key_collation
    )


def accepted(assessed: DataFrame) -> DataFrame:
    """Return the assessed rows that pass every rule."""
    return assessed.where("reject_reason IS NULL").drop("reject_reason", "raw_values")


def quarantined(assessed: DataFrame) -> DataFrame:
    """Return the raw values of assessed rows that are complete but fail type conversion."""
    return assessed.where("reject_reason = 'unconvertible'").select("raw_values.*")


def valid_rows(raw: DataFrame, profile: StrictProfile) -> DataFrame:
    """Return all rows that pass the row-level rules, without deduplicating."""
    return accepted(assess(raw, profile))


def clean(raw: DataFrame, profile: StrictProfile) -> DataFrame:
    """Return the deduplicated, valid rows with ``load_seq`` and ``loaded_at``. Requires one scan and one shuffle."""
    return accepted(assess_first_rows(raw, profile))


def assess_with_load_seq(raw: DataFrame, profile: StrictProfile) -> DataFrame:
    """Run ``assess`` and return rows in the typed table schema, with ``load_seq`` in place of ``row_id``."""
    reordered = normalise_and_validate_columns(raw, profile, "load_seq").selectExpr(
        "* EXCEPT (load_seq)", "load_seq"
    )
    return assess(reordered, profile).drop("loaded_at")


def assess_with_row_id(raw: DataFrame, profile: StrictProfile) -> DataFrame:
    """Return the ``assess_first_rows`` result in the typed table schema. ``row_id`` numbers all raw rows from 1.

    Row numbering and deduplication read only two columns, so full rows are shuffled at most once.
    """
    raw = normalise_and_validate_columns(raw, profile, "load_seq")
    assessed = assess_with_load_seq(raw, profile)
    numbered = add_row_id(raw.select(profile.key, "load_seq"), "load_seq")
    first_row_ids = summarize(
        numbered,
        [profile.compared_key],
        "min(load_seq) AS load_seq",
        "min(row_id) AS row_id",
    )
    first_rows = assessed.join(first_row_ids.select("load_seq", "row_id"), "load_seq")
    return first_rows.selectExpr(
        *("row_id" if name == "load_seq" else quoted(name) for name in assessed.columns)
    )
