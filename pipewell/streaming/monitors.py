"""Streaming aggregations and alerts over incoming raw rows."""

from pyspark.sql import DataFrame, SparkSession

from pipewell.functions.numbers import coerce_numeric
from pipewell.functions.text import is_blank, missing_to_null
from pipewell.operators.aggregates import summarize
from pipewell.operators.dedup import dedup_keep_first
from pipewell.operators.joins import join_null_safe
from pipewell.operators.proximity import SITE_COLUMNS
from pipewell.plans import exposure, strict
from pipewell.plans.facts import failure_facts
from pipewell.schemas import SEGMENT_KEY, WELL_KEY
from pipewell.sources.batch_table import BatchTable
from pipewell.sources.keyed_table import KeyedTable
from pipewell.sources.scratch import stage
from pipewell.streaming.feeds import for_each_batch, start_stream, state_on_disk

# Each task pre-aggregates to daily counts before the shuffle, so a few partitions suffice at any scale.
_DAY_PARTITIONS = 4
_WELL_TOTALS_EXPRS = (
    "company_name",
    "1L AS wells",
    "bigint(depth IS NOT NULL) AS depths",
    "depth AS depth_sum",
)


def summarize_companies(
    reports: DataFrame, output_dir: str, every: str | None = None
) -> DataFrame:
    """Incrementally maintain each company's failed well count and mean top depth.

    Each micro-batch adds its new wells to the totals and writes only the affected companies. A late report can
    reassign a well to another company. Subtracting an extreme depth would lose floating-point precision, so the
    previous company's totals are recomputed from a four-column table of each well's first report.
    """
    spark = reports.sparkSession
    wells_table = KeyedTable(
        spark, f"{output_dir}/first_reports", [WELL_KEY], ["load_seq"]
    )
    totals_table = _open_company_totals(spark, output_dir)
    typed_reports = reports.selectExpr(
        "load_seq",
        f"{missing_to_null(WELL_KEY)} AS {WELL_KEY}",
        f"{missing_to_null('licensee_name')} AS company_name",
        f"{coerce_numeric('failure_top_depth_mkb')} AS depth",
    )

    def process_batch(batch_df: DataFrame, batch_label: str) -> None:
        first_reports = stage(dedup_keep_first(batch_df, [WELL_KEY], ["load_seq"]))
        partial_totals = (
            _get_affected_company_totals(first_reports, wells_table, totals_table)
            if wells_table.exists()
            else first_reports.selectExpr(*_WELL_TOTALS_EXPRS)
        )
        sum_exprs = (f"sum({name}) AS {name}" for name in partial_totals.columns[1:])
        # Write totals first: they depend on the pre-batch wells table, including when a batch is retried.
        totals_table.append(
            summarize(
                partial_totals,
                ["company_name"],
                *sum_exprs,
                f"{totals_table.next_number()}L AS batch",
            ),
            batch_label,
        )
        wells_table.append(first_reports, batch_label)

    start_stream(
        for_each_batch(typed_reports, process_batch), output_dir, every
    ).awaitTermination()
    return read_company_summary(spark, output_dir)


def read_company_summary(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the summary maintained by ``summarize_companies``. Can be called while the stream is running."""
    current_totals = (
        _open_company_totals(spark, output_dir)
        .read()
        .where("company_name IS NOT NULL AND wells > 0")
    )
    avg_depth_expr = "try_divide(depth_sum, depths)"
    return current_totals.selectExpr(
        "company_name", "wells AS failure_count", f"{avg_depth_expr} AS avg_top_depth"
    )


def _open_company_totals(spark: SparkSession, output_dir: str) -> KeyedTable:
    return KeyedTable(
        spark, f"{output_dir}/summary", ["company_name"], ["batch"], highest=True
    )


def _get_affected_company_totals(
    first_reports: DataFrame, wells_table: KeyedTable, totals_table: KeyedTable
) -> DataFrame:
    """Return partial aggregates that sum to the new totals of every company that gains or loses a well."""
    stored_wells = wells_table.read()
    existing_reports = join_null_safe(
        stored_wells, first_reports.select(WELL_KEY), [WELL_KEY], "left_semi"
    )
    existing_reports = existing_reports.selectExpr(
        WELL_KEY, "load_seq AS rival_seq", "company_name AS loser"
    )
    joined_reports = join_null_safe(first_reports, existing_reports, [WELL_KEY], "left")
    upserts = stage(joined_reports.where("rival_seq IS NULL OR load_seq < rival_seq"))
    companies_to_recompute = (
        upserts.where("loser IS NOT NULL")
        .selectExpr("loser AS company_name")
        .distinct()
    )
    previous_totals = (
        totals_table.read().drop("batch").join(upserts, "company_name", "left_semi")
    )
    increments = upserts.selectExpr(*_WELL_TOTALS_EXPRS)
    if companies_to_recompute.isEmpty():
        return increments.union(previous_totals)
    remaining_wells = join_null_safe(
        stored_wells.join(companies_to_recompute, "company_name", "left_semi"),
        upserts.select(WELL_KEY),
        [WELL_KEY],
        "anti",
    )
    recomputed_partials = remaining_wells.selectExpr(*_WELL_TOTALS_EXPRS).union(
        companies_to_recompute.selectExpr("company_name", "0L", "0L", "0D")
    )
    return increments.union(
        previous_totals.join(companies_to_recompute, "company_name", "left_anti")
    ).union(recomputed_partials)


def monitor_load_quality(
    raw_segments: DataFrame, output_dir: str, every: str | None = None
) -> DataFrame:
    """Maintain daily counts of incoming registry rows and data quality violations. State is one row per day."""
    rules = strict.SEGMENTS.deletion_rules()
    daily_counts = summarize(
        raw_segments,
        ["CAST(loaded_at AS date) AS load_date"],
        "count(*) AS rows_loaded",
        f"count_if({is_blank(SEGMENT_KEY)}) AS no_id",
        f"count_if({rules['no_licence']}) AS no_licence",
        f"count_if({rules['no_date']}) AS no_date",
        f"count_if(NOT {rules['no_date']} AND {rules['date_shape']}) AS bad_date_shape",
    )
    quality_table = BatchTable(raw_segments.sparkSession, f"{output_dir}/daily_quality")
    with state_on_disk(raw_segments.sparkSession, _DAY_PARTITIONS):
        query = start_stream(
            for_each_batch(daily_counts, quality_table.replace).outputMode("complete"),
            output_dir,
            every,
        )
    query.awaitTermination()
    return quality_table.read()


def alert_nearby_companies(
    segments: DataFrame,
    reports: DataFrame,
    output_dir: str,
    radius_km: float = exposure.RADIUS_KM,
    every: str | None = None,
) -> DataFrame:
    """Append one alert per valid report and company with pipe in range. ``segments`` is a static fact table."""
    company_sites = stage(exposure.build_company_sites(segments))
    alerts_table = BatchTable(reports.sparkSession, f"{output_dir}/alerts")

    def process_batch(batch_df: DataFrame, batch_label: str) -> None:
        alerts_table.append(
            exposure.build_proximity_alerts(batch_df, company_sites, radius_km),
            batch_label,
        )

    valid_reports = failure_facts(strict.valid_rows(reports, strict.WELLS)).select(
        "load_seq", WELL_KEY, "located", *SITE_COLUMNS
    )
    start_stream(
        for_each_batch(valid_reports, process_batch), output_dir, every
    ).awaitTermination()
    return alerts_table.read()
