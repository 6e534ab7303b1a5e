"""Read CSV files with a common header as a table of string columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from pipewell.errors import SchemaError
from pipewell.functions.csv_fields import count_fields, parse_header_names
from pipewell.functions.sql import quoted
from pipewell.functions.text import MISSING_TOKENS, missing_to_null
from pipewell.operators.aggregates import summarize
from pipewell.operators.columns import require_columns, require_distinct
from pipewell.sources.csv_records import read_records

FILE_ORDER = ("file_name", "record_seq")


class CsvDataset:
    """Validates the headers of a set of CSV files and parses their records into rows.

    ``columns`` are the normalised header names. ``body`` holds the non-empty data records.
    """

    def __init__(self, records_df: DataFrame):
        self.columns = _get_common_header(records_df)
        self.body = records_df.where("NOT is_header AND csv_text <> ''").drop(
            "is_header"
        )

    def parse(self, records_df: DataFrame) -> DataFrame:
        """Parse records from this dataset, adding the ``parsed`` struct and ``field_count`` columns."""
        num_columns = len(self.columns)
        schema = ", ".join(
            [*(f"f{index} string" for index in range(num_columns)), "malformed string"]
        )
        options = """map('escape', '"', 'columnNameOfCorruptRecord', 'malformed')"""
        # Wrap from_csv in a generator so it runs once per record, however many filters use its result.
        parsed_df = records_df.selectExpr(
            "*", f"explode(array(from_csv(csv_text, '{schema}', {options}))) AS parsed"
        )
        return parsed_df.selectExpr(
            "*",
            f"if(parsed.malformed IS NULL, {num_columns}, {count_fields('csv_text')}) AS field_count",
        )

    def fields(self, columns: Sequence[str]) -> list[str]:
        """Return SQL expressions that extract ``columns`` from a parsed record. Empty or absent fields are null."""
        require_columns(self.columns, columns, "The CSV header")
        return [f"parsed.f{self.columns.index(name)}" for name in columns]

    def readable_records(self) -> DataFrame:
        """Return the parsed records that have no more fields than the header."""
        return self.parse(self.body).where(f"field_count <= {len(self.columns)}")

    def long_records(self) -> DataFrame:
        """Return the records with too many fields, whose values cannot be mapped to columns."""
        return (
            self.parse(self.body)
            .where(f"field_count > {len(self.columns)}")
            .drop("parsed")
        )

    def rows(
        self,
        columns: Sequence[str] | None = None,
        keep: Sequence[str] = FILE_ORDER,
        missing_tokens: Sequence[str] = MISSING_TOKENS,
    ) -> DataFrame:
        """Project readable records into named columns. Empty fields, absent fields and missing tokens become null."""
        columns = self.columns if columns is None else columns
        return self.readable_records().selectExpr(
            *keep, *self.values(columns, missing_tokens)
        )

    def values(
        self, columns: Sequence[str], missing_tokens: Sequence[str] = MISSING_TOKENS
    ) -> list[str]:
        """Return the ``fields`` expressions aliased to their column names, converting missing tokens to null."""
        fields = zip(self.fields(columns), columns)
        return [
            f"{missing_to_null(field, missing_tokens)} AS {quoted(name)}"
            for field, name in fields
        ]


def read_csv(spark: SparkSession, path: str, multiline: bool = False) -> CsvDataset:
    """Read a CSV file or a folder of CSV files. Each file must have a header."""
    return CsvDataset(read_records(spark, path, multiline))


def _get_common_header(records_df: DataFrame) -> list[str]:
    headers_df = summarize(
        records_df.where("is_header"),
        [f"{parse_header_names('csv_text')} AS names"],
        "min(file_name) AS file_name",
    )
    headers = headers_df.orderBy("file_name").take(2)
    if len(headers) > 1:
        first, second = headers
        raise SchemaError(
            f"The headers of {first.file_name} and {second.file_name} differ: "
            f"{first.names} and {second.names}"
        )
    names = headers[0].names if headers else []
    require_distinct(names)
    return names
