"""Export stored tables as CSV for downstream tools."""

from pyspark.sql import SparkSession

from tabflow.schema import Layout
from tabflow.sources.csv_files import write_csv
from tabflow.sources.tables import read_table


def export_csv(
    spark: SparkSession, table_path: str, csv_path: str, single_file: bool = True
) -> Layout:
    """Export a Parquet table as CSV with a header row, overwriting ``csv_path``.

    Nested columns are serialized as strings. Returns the layout ``read_csv`` needs to read the
    data back.
    """
    return write_csv(read_table(spark, table_path), csv_path, single_file)
