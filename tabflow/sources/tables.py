"""Table readers and writers for any format that Spark supports."""

from collections.abc import Iterable, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tabflow.schema import verbatim


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a named table in ``data_dir``, which may be a file or a directory."""
    return f"{data_dir}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load a table by name from ``data_dir``."""
    return read_table(spark, table_path(data_dir, name))


def read_table(
    spark: SparkSession,
    path: str,
    file_format: str = "parquet",
    schema: StructType | str | None = None,
    **options: Any,
) -> DataFrame:
    """Read a table. An explicit schema skips the schema inference job and allows an empty table."""
    return spark.read.load(path, format=file_format, schema=schema, **options)


def write_table(
    rows: DataFrame,
    path: str,
    file_format: str = "parquet",
    mode: str = "overwrite",
    partition_by: Sequence[str] = (),
    **options: Any,
) -> None:
    """Write rows with a save mode: ``overwrite``, ``append``, ``ignore`` or ``error``."""
    rows.write.save(
        path,
        format=file_format,
        mode=mode,
        partitionBy=list(partition_by) or None,
        **options,
    )


def replace_table(
    rows: DataFrame,
    path: str,
    file_format: str = "parquet",
    partition_by: Sequence[str] = (),
    **options: Any,
) -> DataFrame:
    """Overwrite a table and read it back, so downstream steps do not recompute it."""
    static_overwrite = {"partitionOverwriteMode": "static"}
    write_table(
        rows,
        path,
        file_format,
        "overwrite",
        partition_by,
        **static_overwrite,
        **options,
    )
    written_df = read_table(
        rows.sparkSession, path, file_format, rows.schema, **options
    )
    return written_df.select(*map(verbatim, rows.columns))


def create_local_table(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a small in-memory DataFrame as a local relation, readable without a Python worker."""
    spark_schema = StructType.fromDDL(schema)
    columns = list(zip(*rows)) or [() for _ in spark_schema]
    arrow_table = pa.table(
        [pa.array(values) for values in columns], names=spark_schema.names
    )
    return spark.createDataFrame(arrow_table, spark_schema)
