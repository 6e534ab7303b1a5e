"""Read CSV input as ordered records: ``file_name``, ``record_seq``, ``csv_text`` and ``is_header``.

Cleaning deduplicates to the first record per key and must account for malformed records, so it needs each
record's position and raw text. Spark's CSV source provides neither, and reads a file with quoted line
breaks in a single task. Files are therefore read with the text source, which is splittable.

The input is a folder of files, or an archive table with one row per record. In a folder, a very large
file may be stored as numbered part files in a subfolder named ``file_name=<name>``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id
from pyspark.sql.readwriter import DataFrameReader
from pyspark.sql.streaming import DataStreamReader

from pipewell.functions.sql import literal
from pipewell.operators.aggregates import summarize
from pipewell.sources.filesystem import Folder
from pipewell.sources.scratch import stage

_SPLIT_KEY = ["file_path", "split_start"]
_PRECEDING_SPLITS_WINDOW = """OVER (
    PARTITION BY file_name ORDER BY length(file_path), file_path, split_start
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
# Matches complete fields followed by an unclosed quoted field. A quote opens a field only as its first character.
_ENDS_IN_QUOTES_PATTERN = literal(
    r'\A(?:(?:"(?:[^"]++|"")*+"|(?!"))[^,]*+,)*+"(?:[^"]++|"")*+\z'
)


def read_archived_records(archive_df: DataFrame) -> DataFrame:
    """Return the records of an archive table, flagging each file's lowest ``record_seq`` as its header."""
    headers_df = summarize(
        archive_df, ["file_name"], "min(record_seq) AS record_seq", "true AS is_header"
    )
    return archive_df.join(
        stage(headers_df), ["file_name", "record_seq"], "left"
    ).fillna({"is_header": False})


def restore_files(archive_df: DataFrame, output_dir: str) -> str:
    """Export an archive table as CSV files, splitting large ones into part files. Return ``output_dir``."""
    sort_columns = ["file_name", "record_seq"]
    sorted_df = archive_df.repartitionByRange(*sort_columns).sortWithinPartitions(
        *sort_columns
    )
    sorted_df.select("file_name", "csv_text").write.mode("append").partitionBy(
        "file_name"
    ).text(output_dir)
    return output_dir


def read_records(
    spark: SparkSession, folder: str, multiline: bool = False
) -> DataFrame:
    """Read the records of every file in a folder. With ``multiline``, quoted fields may contain line breaks."""
    return assemble_records(scan_lines(spark.read, folder), folder, multiline)


def scan_lines(reader: DataFrameReader | DataStreamReader, folder: str) -> DataFrame:
    """Read a folder's lines in batch or streaming mode, tagging each with its file path and split offset."""
    lines_df = reader.schema("line string").text(
        folder, lineSep="\n", recursiveFileLookup=True
    )
    return lines_df.selectExpr(
        "_metadata.file_path", "_metadata.file_block_start AS split_start", "line"
    )


def assemble_records(
    lines_df: DataFrame, folder: str, multiline: bool = False
) -> DataFrame:
    """Assemble the output of ``scan_lines`` into records, numbered from 1 within each file.

    Each task numbers the lines of its own split. Only one summary row per split is then sorted,
    which avoids processing an entire file in a single task.
    """
    lines_df = lines_df.withColumn("line_id", monotonically_increasing_id())
    name_expr = _file_name_expr(Folder(lines_df.sparkSession, folder).depth())
    records_df = (
        _assemble_multiline_records(lines_df, name_expr)
        if multiline
        else _assemble_single_line_records(lines_df, name_expr)
    )
    return records_df.selectExpr(
        "file_name",
        "record_seq",
        r"if(endswith(text, '\r'), substring(text, 1, length(text) - 1), text) AS csv_text",
        "record_seq = 1 AND may_be_header AS is_header",
    )


def _file_name_expr(folder_depth: int) -> str:
    """Build a SQL expression that extracts a file's folder-relative path from its URI.

    Names of multipart files are decoded twice because Spark also escapes partition values.
    """

    def decode(expr: str) -> str:
        return f"url_decode(replace({expr}, '+', '%2B'))"

    path = decode(
        f"regexp_extract(file_path, '^[^/]*(?://[^/]*)?(?:/[^/]+){{0,{folder_depth}}}/(.+)')"
    )
    partition_value = decode(f"regexp_extract({path}, '^file_name=([^/]+)/[^/]+$')")
    return f"coalesce(nullif({partition_value}, ''), {path})"


def _assemble_single_line_records(lines_df: DataFrame, name_expr: str) -> DataFrame:
    lines_df = stage(lines_df)
    splits_df = summarize(
        lines_df,
        _SPLIT_KEY,
        f"{name_expr} AS file_name",
        "min(line_id) AS first_id",
        "count(*) AS lines",
    ).selectExpr(
        *_SPLIT_KEY,
        "file_name",
        f"coalesce(sum(lines) {_PRECEDING_SPLITS_WINDOW}, 0) - first_id AS shift",
    )
    return lines_df.join(stage(splits_df), _SPLIT_KEY).selectExpr(
        "file_name",
        "line_id + shift + 1 AS record_seq",
        "line AS text",
        "split_start = 0 AS may_be_header",
    )


def _with_start_quote_state(
    transitions_df: DataFrame, preceding_window: str
) -> DataFrame:
    """Add columns flagging whether each line or split starts inside quotes, for both possible initial states.

    ``from_outside`` and ``from_inside`` indicate whether a row ends inside quotes, given its start state. Each
    transition therefore preserves, toggles or sets the state, so a row's start state is the last value set,
    inverted once for each toggle since.
    """
    flipped_expr = (
        f"count_if(from_outside AND NOT from_inside) {preceding_window} % 2 = 1"
    )
    last_set_expr = f"last(if(from_outside = from_inside, from_outside <> flipped, NULL)) IGNORE NULLS {preceding_window}"
    return (
        transitions_df.selectExpr("*", f"{flipped_expr} AS flipped")
        .selectExpr("*", f"{last_set_expr} AS last_set")
        .selectExpr(
            "* EXCEPT (flipped, last_set)",
            "coalesce(last_set, false) <> flipped AS quoted_if_outside",
            "coalesce(last_set, true) <> flipped AS quoted_if_inside",
        )
    )


def _assemble_multiline_records(lines_df: DataFrame, name_expr: str) -> DataFrame:
    """Group lines into records. A line starts a new record unless it begins inside a quoted field.

    A split's initial quote state is not known up front, so its lines are evaluated for both states. The summaries
    of the preceding splits then determine which one applies.
    """
    window_template = "OVER (PARTITION BY file_path, split_start ORDER BY line_id ROWS BETWEEN UNBOUNDED PRECEDING AND {})"
    running_window = window_template.format("CURRENT ROW")
    transitions_df = lines_df.selectExpr(
        "*",
        f"""contains(line, '"') AND line RLIKE {_ENDS_IN_QUOTES_PATTERN} AS from_outside""",
        f"""NOT contains(line, '"') OR concat('"', line) RLIKE {_ENDS_IN_QUOTES_PATTERN} AS from_inside""",
    )
    lines_df = stage(
        _with_start_quote_state(
            transitions_df, window_template.format("1 PRECEDING")
        ).selectExpr(
            "*",
            f"count(*) {running_window} AS line_no",
            f"count_if(NOT quoted_if_outside) {running_window} AS starts_if_outside",
            f"count_if(NOT quoted_if_inside) {running_window} AS starts_if_inside",
        )
    )
    splits_df = summarize(
        lines_df,
        _SPLIT_KEY,
        f"{name_expr} AS file_name",
        "max(starts_if_outside) AS starts_if_outside",
        "max(starts_if_inside) AS starts_if_inside",
        "max_by(if(quoted_if_outside, from_inside, from_outside), line_no) AS ends_if_outside",
        "max_by(if(quoted_if_inside, from_inside, from_outside), line_no) AS ends_if_inside",
    ).withColumnsRenamed(
        {"ends_if_outside": "from_outside", "ends_if_inside": "from_inside"}
    )
    record_count_expr = "if(in_quotes, starts_if_inside, starts_if_outside)"
    unclosed_quote_error = (
        "raise_error(concat('A quoted field is never closed in ', file_name))"
    )
    splits_df = (
        _with_start_quote_state(splits_df, _PRECEDING_SPLITS_WINDOW)
        .selectExpr(
            "*",
            f"count(*) {_PRECEDING_SPLITS_WINDOW} AS split_no",
            "count(*) OVER (PARTITION BY file_name) AS splits",
        )
        .selectExpr(
            "*",
            f"""if(split_no = splits - 1 AND if(quoted_if_outside, from_inside, from_outside), {unclosed_quote_error},
                quoted_if_outside) AS in_quotes""",
        )
        .selectExpr(
            *_SPLIT_KEY,
            "file_name",
            "in_quotes",
            "split_no",
            f"coalesce(sum({record_count_expr}) {_PRECEDING_SPLITS_WINDOW}, 0) AS records_before",
        )
    )
    numbered_df = lines_df.join(stage(splits_df), _SPLIT_KEY).selectExpr(
        "*",
        f"records_before + {record_count_expr} AS record_seq",
        "NOT (if(in_quotes, quoted_if_inside, quoted_if_outside) OR from_outside) AS is_whole",
    )
    single_line_df = numbered_df.where("is_whole").selectExpr(
        "file_name", "record_seq", "line AS text", "split_start = 0 AS may_be_header"
    )
    sorted_lines_expr = "sort_array(collect_list(struct(split_no, line_no, line)))"
    multiline_df = summarize(
        numbered_df.where("NOT is_whole"),
        ["file_name", "record_seq"],
        rf"array_join({sorted_lines_expr}.line, '\n') AS text",
        "true AS may_be_header",
    )
    return single_line_df.unionByName(multiline_df)
