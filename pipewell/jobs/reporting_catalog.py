"""Reporting job: publish the typed tables and their shared lookups as catalog tables for reporting tools to join."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from pipewell.functions.dates import period_start
from pipewell.functions.sql import literal, quoted
from pipewell.jobs.strict_tables import assess_table
from pipewell.operators.aggregates import stack_labelled, summarize
from pipewell.operators.dedup import find_duplicate_keys
from pipewell.plans import strict
from pipewell.plans.facts import failure_facts, segment_facts
from pipewell.plans.geography import CELL_COLUMNS, CELL_DEG, grid_cell_exprs
from pipewell.session import map_concurrently
from pipewell.sources.filesystem import Folder
from pipewell.sources.scratch import stage_all
from pipewell.sources.tables import CatalogTable, StoredTable

# The calendar join key of each typed table, and the primary key of each lookup table.
TYPED_TABLES = {
    "pipelines_mod": "permit_approval_date",
    "well_failures_mod": "detection_date",
}
LOOKUP_KEYS = {
    "companies": ["company_key"],
    "cells": list(CELL_COLUMNS),
    "calendar": ["calendar_date"],
}


def publish_catalog(
    raw_segments: DataFrame, raw_wells: DataFrame, namespace: str, storage_dir: str
) -> DataFrame:
    """Create or replace the five tables in a namespace, each at ``<storage_dir>/<name>``.

    Returns one row of metrics per table, computed by reading it back from the catalog. Rows that fail type
    conversion go to ``<storage_dir>/<name>_quarantine``.
    """
    spark = raw_segments.sparkSession
    profiles = (strict.SEGMENTS, strict.WELLS)
    raw_dfs = list(
        map(strict.checked_for_analysis, (raw_segments, raw_wells), profiles)
    )
    assessed_dfs = map_concurrently(
        spark, partial(assess_table, on_unconvertible="quarantine"), raw_dfs, profiles
    )
    fact_tables = {
        name: build_facts(df).selectExpr(
            *map(quoted, df.columns), "company_key", *grid_cell_exprs()
        )
        for name, build_facts, df in zip(
            TYPED_TABLES,
            (segment_facts, failure_facts),
            map(strict.accepted, assessed_dfs),
        )
    }
    keys = _extract_foreign_keys(fact_tables)
    lookups = dict(
        zip(
            LOOKUP_KEYS,
            stage_all(
                _build_company_lookup(keys),
                _build_cell_lookup(keys),
                _build_calendar_lookup(keys),
            ),
        )
    )
    map_concurrently(spark, partial(_validate_lookup, keys), lookups, lookups.values())

    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {namespace} LOCATION {literal(Folder(spark, storage_dir).absolute())}"
    )
    for name, df in zip(TYPED_TABLES, assessed_dfs):
        StoredTable(spark, f"{storage_dir}/{name}_quarantine").replace(
            strict.quarantined(df)
        )

    def publish_table(name: str, df: DataFrame) -> DataFrame:
        return CatalogTable(
            spark, f"{namespace}.{name}", f"{storage_dir}/{name}"
        ).replace(df)

    tables = fact_tables | lookups
    published_tables = dict(
        zip(tables, map_concurrently(spark, publish_table, tables, tables.values()))
    )
    return stack_labelled(
        "table_name",
        {
            name: _compute_table_metrics(name, published_tables)
            for name in published_tables
        },
    )


def _extract_foreign_keys(tables: dict[str, DataFrame]) -> DataFrame:
    keys_by_table = {
        name: tables[name].selectExpr(
            "company_name",
            "company_key",
            *CELL_COLUMNS,
            f"{date_column} AS calendar_date",
        )
        for name, date_column in TYPED_TABLES.items()
    }
    return stack_labelled("typed_table", keys_by_table)


def _build_company_lookup(keys: DataFrame) -> DataFrame:
    name_counts_df = summarize(
        keys.where("company_key IS NOT NULL"),
        ["company_key", "company_name"],
        "count(*) AS n",
    )
    return summarize(
        name_counts_df,
        ["company_key"],
        "min(struct(-n, company_name)).company_name AS company_name",
    )


def _build_cell_lookup(keys: DataFrame) -> DataFrame:
    centre_exprs = (
        f"({index} + 0.5D) * {literal(CELL_DEG)} AS centre_{axis}"
        for index, axis in zip(CELL_COLUMNS, ("lat", "lon"))
    )
    return keys.select(*CELL_COLUMNS).dropna().distinct().selectExpr("*", *centre_exprs)


def _build_calendar_lookup(keys: DataFrame) -> DataFrame:
    date_range_df = summarize(
        keys, [], "sequence(min(calendar_date), max(calendar_date)) AS days"
    )
    return date_range_df.selectExpr("explode(days) AS day").selectExpr(
        "day AS calendar_date",
        "year(day) AS year",
        "month(day) AS month",
        f"{period_start('day')} AS decade",
    )


def _validate_lookup(keys: DataFrame, name: str, lookup: DataFrame) -> None:
    key_columns = LOOKUP_KEYS[name]
    unmatched_df = (
        keys.select(key_columns)
        .dropna()
        .distinct()
        .join(lookup, key_columns, "left_anti")
    )
    if invalid_key := unmatched_df.union(
        find_duplicate_keys(lookup, key_columns).select(key_columns)
    ).first():
        raise RuntimeError(
            f"The lookup {name} does not have exactly one row for {invalid_key.asDict()}"
        )


def _compute_table_metrics(
    name: str, published_tables: dict[str, DataFrame]
) -> DataFrame:
    df = published_tables[name]
    null_count_expr = " + ".join(
        f"count_if({quoted(column)} IS NULL)" for column in df.columns
    )
    metrics_df = df.selectExpr(
        "count(*) AS row_count",
        f"{len(df.columns)} AS column_count",
        f"{null_count_expr} AS null_cells",
    )
    match_counts = expr("CAST(NULL AS array<bigint>)")
    if key_columns := LOOKUP_KEYS.get(name):
        key_counts_df = summarize(
            _extract_foreign_keys(published_tables),
            ["typed_table", *key_columns],
            "count(*) AS n",
        )
        count_exprs = (
            f"coalesce(sum(n) FILTER (WHERE typed_table = '{table_name}'), 0)"
            for table_name in TYPED_TABLES
        )
        match_counts = (
            key_counts_df.join(df, key_columns, "left_semi")
            .selectExpr(f"array({', '.join(count_exprs)})")
            .scalar()
        )
    return metrics_df.withColumn("matched", match_counts).selectExpr(
        "* EXCEPT (matched)",
        "matched[0] AS segments_matched",
        "matched[1] AS failures_matched",
    )
