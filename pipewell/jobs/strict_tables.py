"""Job that rebuilds the typed tables from the raw tables. A target is a directory path or ``table:<name>``."""

from collections.abc import Iterable
from dataclasses import replace
from functools import partial
from typing import Literal

from pyspark.sql import DataFrame

from pipewell.errors import UnconvertibleValueError
from pipewell.operators.aggregates import stack_labelled
from pipewell.operators.profiling import describe_schema
from pipewell.plans import cleaning_audits, strict
from pipewell.plans.strict import StrictProfile
from pipewell.schemas import DATASETS
from pipewell.session import map_concurrently
from pipewell.sources.scratch import stage
from pipewell.sources.tables import StoredTable, open_table

OnUnconvertible = Literal["quarantine", "stop"]


def assess_table(
    raw: DataFrame, profile: StrictProfile, on_unconvertible: OnUnconvertible
) -> DataFrame:
    """Validate the first row per key and stage the result for reuse. In 'stop' mode, raise on unconvertible values."""
    if on_unconvertible not in ("quarantine", "stop"):
        raise ValueError(
            f"on_unconvertible must be 'quarantine' or 'stop', not {on_unconvertible!r}"
        )
    assessed = stage(strict.assess_with_row_id(raw, profile))
    if on_unconvertible == "stop":
        violations = cleaning_audits.cast_violations(
            strict.quarantined(assessed), profile
        )
        if violation := violations.orderBy("load_seq", "column_name").first():
            raise UnconvertibleValueError(
                f"{profile.dataset}: {violation.column_name} = {violation.raw_value!r} "
                f"at load_seq {violation.load_seq} ({violation.problem})"
            )
    return assessed


def publish(assessed: DataFrame, target: str) -> DataFrame:
    """Overwrite ``<target>_quarantine``, then the typed table, and return the typed table."""
    spark = assessed.sparkSession
    open_table(spark, f"{target}_quarantine").replace(strict.quarantined(assessed))
    return open_table(spark, target).replace(strict.accepted(assessed))


def rebuild_table(
    raw: DataFrame,
    profile: StrictProfile,
    target: str,
    on_unconvertible: OnUnconvertible = "quarantine",
) -> DataFrame:
    """Rebuild one typed table and return it."""
    return publish(assess_table(raw, profile, on_unconvertible), target)


def run_strict_rebuild(
    raw_segments: DataFrame,
    raw_wells: DataFrame,
    segments_target: str,
    wells_target: str,
    report_dir: str,
    on_unconvertible: OnUnconvertible = "quarantine",
    key_collation: str | None = None,
) -> DataFrame:
    """Rebuild both typed tables and return the number of rows dropped at each stage.

    Both inputs pass through schema and row validation before anything is published. The ``repeated_keys``,
    ``schemas`` and ``row_accounting`` reports are written to ``report_dir``. Keys are compared exactly unless
    ``key_collation`` is set, e.g. to ``strict.CASE_INSENSITIVE_COLLATION``.
    """
    spark = raw_segments.sparkSession
    profiles = [
        replace(profile, key_collation=key_collation)
        for profile in (strict.SEGMENTS, strict.WELLS)
    ]
    raw_dfs = [
        strict.normalise_and_validate_columns(df, profile, "load_seq")
        for df, profile in zip((raw_segments, raw_wells), profiles)
    ]
    assessed_dfs = map_concurrently(
        spark,
        partial(assess_table, on_unconvertible=on_unconvertible),
        raw_dfs,
        profiles,
    )
    typed_dfs = map_concurrently(
        spark, publish, assessed_dfs, (segments_target, wells_target)
    )

    def write_report(name: str, dfs: Iterable[DataFrame]) -> DataFrame:
        report_df = stack_labelled("dataset", dict(zip(DATASETS, dfs)))
        return StoredTable(spark, f"{report_dir}/{name}").replace(report_df)

    write_report("repeated_keys", map(cleaning_audits.repeated_keys, raw_dfs, profiles))
    write_report("schemas", map(describe_schema, typed_dfs))
    return write_report(
        "row_accounting", map(cleaning_audits.row_accounting, raw_dfs, assessed_dfs)
    )


def store_rejects(raw: DataFrame, profile: StrictProfile, target: str) -> DataFrame:
    """Write every rejected raw row in full, with its rejection reason, and return the written rows."""
    return open_table(raw.sparkSession, target).replace(
        cleaning_audits.get_rejected_rows(raw, profile)
    )
