"""Write tables using different file formats and save modes, and read back the results."""

from functools import partial, reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, lit

from tabflow.execution import run_concurrently
from tabflow.jobs.export import export_csv
from tabflow.plans.common import resolve_output_dir
from tabflow.sources.csv_files import nested_as_text, read_csv
from tabflow.sources.tables import (
    load_table,
    read_table,
    replace_table,
    create_local_table,
    table_path,
    write_table,
)

_FORMATS = {
    "parquet": {"partition_by": ["pclass"]},
    "orc": {},
    "json": {"compression": "gzip"},
}


def export_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the passengers table to a single CSV file and read it back."""
    return _roundtrip_csv(spark, data_dir, "passengers", output_dir)


def nested_csv_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export bookings to a single CSV file and read the nested columns back as strings."""
    exported_df = _roundtrip_csv(spark, data_dir, "bookings", output_dir)
    return exported_df.select("booking_id", "passenger_id", "requests", "desk")


def stringify_complex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bookings with nested columns serialized as strings for flat file formats."""
    return nested_as_text(load_table(spark, data_dir, "bookings"))


def table_write_formats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write passengers as partitioned Parquet, ORC and gzipped JSON, and read each back."""
    passengers = load_table(spark, data_dir, "passengers")
    base_dir = resolve_output_dir(spark, output_dir)

    def roundtrip(file_format: str) -> DataFrame:
        path = f"{base_dir}/{file_format}"
        reloaded_df = replace_table(
            passengers, path, file_format, **_FORMATS[file_format]
        )
        return reloaded_df.select(lit(file_format).alias("file_format"), "*")

    dfs = run_concurrently(
        spark, *[partial(roundtrip, file_format) for file_format in _FORMATS]
    )
    return reduce(DataFrame.unionByName, dfs)


def table_write_modes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write to one table in each save mode, counting rows and distinct IDs after each attempt."""
    passengers = load_table(spark, data_dir, "passengers")
    bookings = load_table(spark, data_dir, "bookings").to(passengers.schema)
    writes = [
        (passengers, "error"),
        (bookings, "append"),
        (passengers, "ignore"),
        (passengers, "error"),
        (bookings, "overwrite"),
    ]
    path = f"{resolve_output_dir(spark, output_dir)}/modes"
    results = []
    for step_no, (rows, mode) in enumerate(writes, start=1):
        write_rejected = not _try_write(rows, path, mode)
        table_df = read_table(spark, path, schema=passengers.schema)
        counts = table_df.agg(count("*"), count_distinct("passenger_id")).first()
        results.append((step_no, mode, write_rejected, *counts))
    schema = "step_no int, save_mode string, refused boolean, row_count bigint, id_count bigint"
    return create_local_table(spark, results, schema)


def _roundtrip_csv(
    spark: SparkSession, data_dir: str, name: str, output_dir: str | None
) -> DataFrame:
    csv_path = f"{resolve_output_dir(spark, output_dir)}/export"
    schema = export_csv(spark, table_path(data_dir, name), csv_path)
    return read_csv(spark, csv_path, schema)


def _try_write(rows: DataFrame, path: str, mode: str) -> bool:
    try:
        write_table(rows, path, mode=mode)
    except AnalysisException as error:
        if error.getCondition() != "PATH_ALREADY_EXISTS":
            raise
        return False
    return True
