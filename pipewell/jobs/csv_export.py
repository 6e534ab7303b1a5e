"""CSV export job: clean directories of source files and export the results as CSV."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from pipewell.operators.aggregates import stack_labelled
from pipewell.operators.columns import require_columns
from pipewell.operators.profiling import fingerprint, count_nulls
from pipewell.plans import exposure, lenient
from pipewell.plans.lenient import LenientProfile
from pipewell.schemas import DATASETS
from pipewell.session import map_concurrently
from pipewell.sources.csv_dataset import CsvDataset, read_csv
from pipewell.sources.scratch import stage
from pipewell.sources.tables import CsvExport, StoredTable

_PROFILES = (lenient.SEGMENTS, lenient.WELLS)


def open_delivery(
    spark: SparkSession, folder: str, profile: LenientProfile
) -> CsvDataset:
    """Read a directory of CSV files and validate that the header has the profile's required columns."""
    dataset = read_csv(spark, folder, profile.multiline)
    require_columns(dataset.columns, profile.headers, f"The CSV header in {folder}")
    return dataset


def export_clean(
    dataset: CsvDataset, profile: LenientProfile, output_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Overwrite the ``<dataset>_clean`` export and its quarantine table, and return both as read from storage."""
    spark = dataset.body.sparkSession
    target_path = f"{output_dir}/{profile.dataset}_clean"
    typed_df, overlong_df = lenient.split_typed_and_overlong_records(dataset, profile)
    tables = CsvExport(spark, target_path), StoredTable(
        spark, f"{target_path}_quarantine"
    )
    return tuple(
        map_concurrently(
            spark,
            StoredTable.replace,
            tables,
            (lenient.deduplicate_records(typed_df, profile), overlong_df),
        )
    )


def run_csv_export(
    spark: SparkSession, segments_dir: str, wells_dir: str, output_dir: str
) -> DataFrame:
    """Profile and clean both datasets, and export them with the company summary.

    Returns one row of metrics per export, computed from the written output. Input sizes and null counts
    are written to the ``input_profile`` table.
    """
    csv_datasets = map_concurrently(
        spark, partial(open_delivery, spark), (segments_dir, wells_dir), _PROFILES
    )
    null_counts = {
        name: count_nulls(dataset.rows(keep=()))
        for name, dataset in zip(DATASETS, csv_datasets)
    }
    profile_df = StoredTable(spark, f"{output_dir}/input_profile").replace(
        stack_labelled("dataset", null_counts)
    )
    row_counts = dict(
        profile_df.where("column_no = 1").select("dataset", "row_count").collect()
    )

    exports = map_concurrently(
        spark, partial(export_clean, output_dir=output_dir), csv_datasets, _PROFILES
    )
    metrics = {
        f"{name}_clean": _compute_export_metrics(
            export_df, row_counts[name], quarantine_df.count()
        )
        for name, (export_df, quarantine_df) in zip(DATASETS, exports)
    }
    wells, _ = exports[-1]
    company_summary_df = lenient.failures_by_company(wells).orderBy("company_name")
    company_export_df = CsvExport(spark, f"{output_dir}/failures_by_company").replace(
        company_summary_df
    )
    return stack_labelled(
        "export_name",
        metrics
        | {
            "failures_by_company": _compute_export_metrics(
                company_export_df, wells.count(), 0
            )
        },
    )


def run_csv_link(
    spark: SparkSession,
    segments_dir: str,
    wells_dir: str,
    output_dir: str,
    near_km: float = 1.0,
    far_km: float = 5.0,
) -> DataFrame:
    """Export both cleaned datasets, plus ``segments_linked``: each segment with the failures within each radius.

    Lenient cleaning preserves the source coordinate precision, so distances well under a kilometre can be resolved.
    """
    if not 0 < near_km < far_km:
        raise ValueError("The near radius must lie between 0 and the far one")
    csv_datasets = map_concurrently(
        spark, partial(open_delivery, spark), (segments_dir, wells_dir), _PROFILES
    )
    (segments, _), (wells, _) = map_concurrently(
        spark, partial(export_clean, output_dir=output_dir), csv_datasets, _PROFILES
    )
    linked = stage(exposure.link_lenient(segments, wells, near_km, far_km))
    if fingerprint(linked, "pipeline_id") != fingerprint(segments, "pipeline_id"):
        raise RuntimeError("The linked rows are not one for each clean segment")
    return CsvExport(spark, f"{output_dir}/segments_linked").replace(linked)


def _compute_export_metrics(
    export_df: DataFrame, rows_in: int, rows_quarantined: int
) -> DataFrame:
    return export_df.selectExpr(
        f"{rows_in}L AS rows_in",
        f"{rows_quarantined}L AS rows_quarantined",
        "count(*) AS rows_out",
        f"{len(export_df.columns)} AS column_count",
        " + ".join(f"count_if({column} IS NULL)" for column in export_df.columns)
        + " AS null_cells",
    )
