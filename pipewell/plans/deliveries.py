"""Profile CSV deliveries, convert them to raw rows and diff a new release against the stored one."""

from pyspark.sql import DataFrame

from pipewell.errors import SchemaError
from pipewell.functions.csv_fields import count_fields, parse_header_names
from pipewell.functions.dates import parse_date_any
from pipewell.functions.numbers import coerce_numeric
from pipewell.functions.sql import literal, sql_literal_list, quoted
from pipewell.functions.text import missing_to_null
from pipewell.operators.aggregates import stack_labelled, summarize
from pipewell.operators.dedup import dedup_keep_first, add_row_number
from pipewell.operators.joins import join_spread
from pipewell.operators.ordering import head, tail
from pipewell.plans.lenient import parse_well_date
from pipewell.schemas import WELL_COLUMNS, WELL_CSV_HEADERS, WELL_KEY
from pipewell.sources.csv_dataset import FILE_ORDER, CsvDataset


def audit_files(records: DataFrame) -> DataFrame:
    """Return each file's header and its counts of empty, short, good and long records."""
    headers = records.where("is_header").selectExpr(
        "file_name",
        f"{count_fields('csv_text')} AS column_count",
        f"array_join({parse_header_names('csv_text')}, ',') AS column_names",
    )
    field_counts = summarize(
        records,
        ["file_name", f"if(csv_text = '', 0, {count_fields('csv_text')}) AS fields"],
        "count_if(NOT is_header) AS n",
    )
    return summarize(
        field_counts.join(headers, "file_name"),
        headers.columns,
        "sum(if(fields = 0, n, 0)) AS empty_records",
        "sum(if(fields > 0 AND fields < column_count, n, 0)) AS short_records",
        "sum(if(fields = column_count, n, 0)) AS good_records",
        "sum(if(fields > column_count, n, 0)) AS long_records",
    )


def preview(dataset: CsvDataset, n: int = 5) -> DataFrame:
    """Return the first and last ``n`` readable records with row numbers, without numbering the full dataset."""
    records = dataset.readable_records()
    row_number_asc = "row_number() OVER (ORDER BY file_name, record_seq)"
    row_number_desc = "row_number() OVER (ORDER BY file_name DESC, record_seq DESC)"
    head_df = head(records, FILE_ORDER, n).selectExpr(
        f"bigint({row_number_asc}) AS row_no", "file_name", "csv_text"
    )
    tail_df = (
        tail(records, FILE_ORDER, n)
        .withColumn("total", records.selectExpr("count(*)").scalar())
        .selectExpr(f"total - {row_number_desc} + 1 AS row_no", "file_name", "csv_text")
    )
    return stack_labelled("side", {"head": head_df, "tail": tail_df})


def classify_values(df: DataFrame) -> DataFrame:
    """Return each distinct ``value`` per text column with its count ``n`` and ``kind``: number, date, text or null."""
    unpivoted = df.selectExpr(
        f"posexplode(array({', '.join(map(quoted, df.columns))})) AS (place, value)"
    )
    kind_expr = f"""CASE
        WHEN {coerce_numeric("value")} IS NOT NULL THEN 'number'
        WHEN coalesce({parse_date_any("value")}, {parse_well_date("value")}) IS NOT NULL THEN 'date'
        WHEN value IS NOT NULL THEN 'text' END"""
    # Add a null placeholder per column so that every column appears even when the delivery is empty.
    placeholders = df.sparkSession.range(0, len(df.columns), 1, 1).selectExpr(
        "int(id)", "NULL", "0L"
    )
    value_counts = summarize(unpivoted, ["place", "value"], "count(*) AS n").union(
        placeholders
    )
    return value_counts.selectExpr(
        f"array({sql_literal_list(df.columns)})[place] AS column_name",
        "value",
        "n",
        f"{kind_expr} AS kind",
    )


def infer_column_types(values: DataFrame) -> DataFrame:
    """Infer each column's type from the output of ``classify_values`` and summarize the mismatched values.

    The most frequent kind is chosen. Ties resolve to text, then number.
    """
    count_exprs = (
        f"sum(if(kind = '{kind}', n, 0)) AS {kind}_values"
        for kind in ("number", "date", "text")
    )
    mismatch_aggs = (
        f"""struct(count_if(kind <> '{kind}') AS distinct_misfits,
            min_by(value, struct(-n, value)) FILTER (WHERE kind <> '{kind}') AS commonest_misfit) AS not_{kind}"""
        for kind in ("number", "date")
    )
    suggested_type_expr = """CASE WHEN text_values >= greatest(number_values, date_values) THEN 'text'
        WHEN number_values >= date_values THEN 'number' ELSE 'date' END"""
    mismatch_expr = "(CASE suggested_type WHEN 'number' THEN not_number WHEN 'date' THEN not_date END)"
    return summarize(values, ["column_name"], *count_exprs, *mismatch_aggs).selectExpr(
        "* EXCEPT (not_number, not_date)",
        f"{suggested_type_expr} AS suggested_type",
        f"coalesce({mismatch_expr}.distinct_misfits, 0) AS distinct_misfits",
        f"{mismatch_expr}.commonest_misfit AS commonest_misfit",
    )


def find_type_mismatches(values: DataFrame, column_types: DataFrame) -> DataFrame:
    """Return each distinct value that cannot be converted to its column's suggested type, with its count."""
    non_text_columns = column_types.where("suggested_type <> 'text'").select(
        "column_name", "suggested_type"
    )
    mismatches = join_spread(values, non_text_columns, ["column_name"]).where(
        "kind <> suggested_type"
    )
    return mismatches.selectExpr(
        "column_name", "suggested_type", "value", "n AS records"
    )


def validate_well_columns(dataset: CsvDataset) -> None:
    """Raise ``SchemaError`` unless the columns exactly match the failure schema, since fields are read by position."""
    expected = list(WELL_CSV_HEADERS.values())
    if dataset.columns != expected:
        raise SchemaError(
            f"The failure files have the columns {dataset.columns}, not {expected}"
        )


def number_records(records: DataFrame) -> DataFrame:
    """Add ``record_no``, a 1-based row number over each file's non-empty records."""
    return add_row_number(records, ["file_name"], ["record_seq"], "record_no")


def with_load_columns(records: DataFrame, after: int) -> DataFrame:
    """Add ``loaded_at`` and a file-ordered ``load_seq`` to numbered records.

    The unpartitioned window processes only one row per file.
    """
    file_offsets = summarize(records, ["file_name"], "max(record_no) AS n").selectExpr(
        "file_name", f"{after} + sum(n) OVER (ORDER BY file_name) - n AS _before"
    )
    return join_spread(records, file_offsets, ["file_name"]).selectExpr(
        "* EXCEPT (_before)",
        "_before + record_no AS load_seq",
        "localtimestamp() AS loaded_at",
    )


def to_raw_well_rows(
    dataset: CsvDataset, records: DataFrame, passthrough_columns: tuple[str, ...]
) -> DataFrame:
    """Convert records whose field count matches the header to raw failure rows. Empty fields stay empty strings."""
    validate_well_columns(dataset)
    value_exprs = (
        f"coalesce({field}, '') AS {name}"
        for field, name in zip(dataset.fields(dataset.columns), WELL_COLUMNS)
    )
    return (
        dataset.parse(records)
        .where(f"field_count = {len(WELL_COLUMNS)}")
        .selectExpr(*passthrough_columns, *value_exprs)
    )


def diff_release(stored_raw: DataFrame, release: CsvDataset) -> DataFrame:
    """Return the wells that a release adds, removes or changes, comparing each side's first row per licence."""
    compare_columns = sorted(set(WELL_COLUMNS) - {WELL_KEY})

    def build_snapshot(
        df: DataFrame, order_by: tuple[str, ...], alias: str
    ) -> DataFrame:
        struct_fields = ", ".join(
            f"{missing_to_null(name)} AS {name}" for name in compare_columns
        )
        keyed_rows = df.where(f"{missing_to_null(WELL_KEY)} IS NOT NULL")
        struct_rows = keyed_rows.selectExpr(
            WELL_KEY, *order_by, f"struct({struct_fields}) AS {alias}"
        )
        return dedup_keep_first(struct_rows, [WELL_KEY], order_by).drop(*order_by)

    old_df = build_snapshot(stored_raw, ("load_seq",), "old")
    new_df = build_snapshot(
        to_raw_well_rows(release, release.body, FILE_ORDER), FILE_ORDER, "new"
    )
    changed_columns_sql = ", ".join(
        f"if(old.{name} <=> new.{name}, NULL, {literal(name)})"
        for name in compare_columns
    )
    return (
        old_df.join(new_df, WELL_KEY, "full")
        .where("NOT (old <=> new)")
        .selectExpr(
            WELL_KEY,
            "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END AS change_kind",
            f"if(old IS NULL OR new IS NULL, NULL, concat_ws(',', {changed_columns_sql})) AS changed_columns",
        )
    )
