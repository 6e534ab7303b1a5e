"""CSV inspection job: profile a CSV dataset with an unknown schema."""

from pyspark.sql import DataFrame, SparkSession

from pipewell.errors import SchemaError
from pipewell.operators.profiling import count_nulls
from pipewell.plans import deliveries
from pipewell.session import map_concurrently
from pipewell.sources.csv_dataset import read_csv
from pipewell.sources.scratch import stage
from pipewell.sources.tables import StoredTable


def inspect_delivery(
    spark: SparkSession, input_path: str, output_dir: str
) -> dict[str, DataFrame]:
    """Publish five profiling reports for a CSV file or directory under ``output_dir``, and return them by name.

    ``preview`` contains the first and last records, ``missing_values`` the row and null counts per column, and
    ``long_records`` the records with too many fields. ``column_types`` contains each column's inferred type, and
    ``misfits`` lists every distinct value that cannot be cast to that type.
    """
    dataset = read_csv(spark, input_path, multiline=True)
    if not dataset.columns:
        raise SchemaError(f"There is no CSV header in {input_path}")
    classified_values_df = stage(deliveries.classify_values(dataset.rows(keep=())))
    column_types_df = stage(deliveries.infer_column_types(classified_values_df))
    reports = {
        "preview": deliveries.preview(dataset),
        "missing_values": count_nulls(dataset.rows(keep=())),
        "long_records": dataset.long_records(),
        "misfits": deliveries.find_type_mismatches(
            classified_values_df, column_types_df
        ),
        "column_types": column_types_df,
    }

    def publish_report(name: str) -> DataFrame:
        return StoredTable(spark, f"{output_dir}/{name}").replace(reports[name])

    return dict(zip(reports, map_concurrently(spark, publish_report, reports)))
