"""Analysis views over the clean tables, with normalised labels and validated coordinates.

Spark prunes any derived columns that an analysis does not use.
"""

from pyspark.sql import DataFrame

from pipewell.functions.dates import period_start
from pipewell.functions.geo import is_valid_coordinate
from pipewell.functions.text import fold_company, fold_label
from pipewell.schemas import SEGMENT_KEY

SEGMENT_MEASURES = (
    "segment_length_km",
    "pipe_outside_diameter_mm",
    "pipe_wall_thickness_mm",
    "pipe_max_operating_pressure_kpa",
    "pipe_stress_level_yield_strength",
    "h2s_content_mol_percentage",
)

_IS_LOCATED_EXPR = is_valid_coordinate("approx_lat_degrees", "approx_lon_degrees")
_COMMON_FACT_EXPRS = (
    f"{fold_company('company_name')} AS company_key",
    f"{_IS_LOCATED_EXPR} AS located",
    f"CASE WHEN {_IS_LOCATED_EXPR} THEN double(approx_lat_degrees) END AS lat",
    f"CASE WHEN {_IS_LOCATED_EXPR} THEN double(approx_lon_degrees) END AS lon",
)


def segment_facts(clean_segments: DataFrame) -> DataFrame:
    """Add ``segment_id``, normalised labels, ``company_key`` and site coordinates (null unless ``located``)."""
    return clean_segments.selectExpr(
        "*",
        f"{SEGMENT_KEY} AS segment_id",
        f"{fold_label('pipe_material')} AS material",
        f"{fold_label('operating_environment')} AS environment",
        f"{fold_label('substance_1')} AS substance",
        f"{fold_label('segment_status')} AS status",
        f"{period_start('permit_approval_date')} AS permit_decade",
        *_COMMON_FACT_EXPRS,
    )


def failure_facts(clean_wells: DataFrame) -> DataFrame:
    """Add normalised ``cause`` and ``kind``, ``company_key`` and site coordinates (null unless ``located``)."""
    return clean_wells.selectExpr(
        "*",
        f"{fold_label('failure_cause')} AS cause",
        f"{fold_label('failure_type')} AS kind",
        *_COMMON_FACT_EXPRS,
    )
