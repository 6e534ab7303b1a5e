"""Lenient cleaning: deduplicate to one typed row per key, coercing invalid values to null so that no key is dropped."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from pipewell.functions.dates import parse_date_any, parse_dmy
from pipewell.functions.numbers import coerce_numeric
from pipewell.functions.sql import quoted
from pipewell.functions.text import missing_to_null
from pipewell.operators.aggregates import group_summary
from pipewell.operators.columns import map_columns
from pipewell.operators.dedup import dedup_keep_first
from pipewell.sources.csv_dataset import FILE_ORDER, CsvDataset
from pipewell.sources.scratch import stage


@dataclass(frozen=True)
class LenientProfile:
    """Cleaning configuration for a CSV dataset, mapping each output column to its source header and converter."""

    dataset: str
    key: str
    multiline: bool
    columns: Mapping[str, tuple[str, Callable[[str], str]]]

    @property
    def headers(self) -> list[str]:
        """The normalised header names that a delivery must have."""
        return [header for header, _ in self.columns.values()]


def _as_text(text: str) -> str:
    return text


parse_well_date = partial(parse_dmy, pivot=69)

SEGMENTS = LenientProfile(
    dataset="segments",
    key="pipeline_id",
    multiline=False,
    columns={
        "pipeline_id": ("pipeline_licence_segment_id", _as_text),
        "segment_length_km": ("segment_length", coerce_numeric),
        "pipe_outside_diameter_mm": ("pipe_outside_diameter", coerce_numeric),
        "pipe_wall_thickness_mm": ("pipe_wall_thickness", coerce_numeric),
        "pipe_max_operating_pressure_kpa": (
            "pipe_max_operating_pressure",
            coerce_numeric,
        ),
        "pipe_stress_level_yield_strength": ("pipe_stress_level", coerce_numeric),
        "h2s_content_mol_percentage": ("h2s_content", coerce_numeric),
        "lat": ("approx_lat", coerce_numeric),
        "lon": ("approx_lon", coerce_numeric),
        "permit_approval_date": ("permit_approval_date", parse_date_any),
    },
)

WELLS = LenientProfile(
    dataset="wells",
    key="licence_number",
    multiline=True,
    columns={
        "licence_number": ("01.licence_number", _as_text),
        "company_name": ("03.licensee_name", _as_text),
        "failure_top_depth_mkb": ("10.failure_top_depth_(mkb)", coerce_numeric),
        "failure_bottom_depth_mkb": ("11.failure_depth_bottom_(mkb)", coerce_numeric),
        "lat": ("approx_lat", coerce_numeric),
        "lon": ("approx_lon", coerce_numeric),
        "detection_date": ("06.detection_date", parse_well_date),
        "report_date": ("07.report_date", parse_well_date),
        "final_drill_date": ("16.final_drill_date", parse_well_date),
    },
)


def convert_columns(
    df: DataFrame, profile: LenientProfile, passthrough_columns: Sequence[str]
) -> DataFrame:
    """Rename and cast the string columns defined by the profile, then append ``passthrough_columns``."""
    cast_exprs = (
        f"{converter(quoted(header))} AS {name}"
        for name, (header, converter) in profile.columns.items()
    )
    return df.selectExpr(*cast_exprs, *passthrough_columns)


def split_typed_and_overlong_records(
    dataset: CsvDataset, profile: LenientProfile
) -> tuple[DataFrame, DataFrame]:
    """Split the dataset into typed readable records and records with too many fields.

    Both outputs keep their file name and position. Each record is parsed only once.
    """
    overlong_text_expr = (
        f"if(field_count > {len(dataset.columns)}, csv_text, NULL) AS csv_text"
    )
    value_exprs = dataset.values(profile.headers)
    parsed_records = dataset.parse(dataset.body).selectExpr(
        *FILE_ORDER, overlong_text_expr, "field_count", *value_exprs
    )
    metadata_columns = (*FILE_ORDER, "csv_text", "field_count")
    records = stage(convert_columns(parsed_records, profile, metadata_columns))
    typed_records = records.where("csv_text IS NULL").select(
        *profile.columns, *FILE_ORDER
    )
    return typed_records, records.where("csv_text IS NOT NULL").select(
        *metadata_columns
    )


def deduplicate_records(typed_records: DataFrame, profile: LenientProfile) -> DataFrame:
    """Keep the first typed record per key, ordered by file name and then by position in the file."""
    return dedup_keep_first(typed_records, [profile.key], FILE_ORDER).drop(*FILE_ORDER)


def clean(dataset: CsvDataset, profile: LenientProfile) -> DataFrame:
    """Cast the readable records and deduplicate them, keeping the first record per key."""
    return deduplicate_records(
        convert_columns(dataset.rows(profile.headers), profile, FILE_ORDER), profile
    )


def clean_table(raw_df: DataFrame, profile: LenientProfile) -> DataFrame:
    """Leniently clean a raw table that has the profile's header names, keeping each key's first row by ``load_seq``."""
    typed_records = convert_columns(
        map_columns(raw_df, profile.headers, missing_to_null), profile, ["load_seq"]
    )
    return dedup_keep_first(typed_records, [profile.key], ["load_seq"]).drop("load_seq")


def failures_by_company(wells: DataFrame) -> DataFrame:
    """Return the count of failed wells (not failure events) and their mean top depth for each named company."""
    return group_summary(
        wells, "company_name", "failure_top_depth_mkb", "failure_count", "avg_top_depth"
    )
