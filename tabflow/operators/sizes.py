"""Table size estimation before broadcasting, collecting or holding data in memory.

The query planner's estimate is based on compressed file sizes and can be many times too low.
"""

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_if,
    lit,
    octet_length,
    spark_partition_id,
    struct,
    zeroifnull,
)
from pyspark.sql.types import AtomicType, BinaryType, StringType

from tabflow.execution import partition_bytes
from tabflow.schema import verbatim

# Session config key and default value for the broadcast size threshold.
BROADCAST_SETTING = "spark.tabflow.broadcastBytes"
BROADCAST_BYTES = 32 * 2**20
# Models are written and read in full, so their components have a separate size limit.
MODEL_BYTES = 64 * 2**20


class ModelTooLargeError(ValueError):
    """Raised when a model component is too large for a format that holds it in memory."""


class TableSize(NamedTuple):
    """A table's row count, estimated in-memory size, and whether it is small enough to broadcast."""

    rows: int
    bytes: int
    fits_broadcast: bool


class PartitionSizes(NamedTuple):
    """The total row count and the row count of the largest partition."""

    rows: int
    most: int


def measure(table: DataFrame) -> TableSize:
    """Count a table's rows and estimate its size in bytes in a single pass."""
    row_bytes = lit(8 * (len(table.columns) + 1))
    for field in table.schema:
        is_atomic = isinstance(field.dataType, AtomicType)
        if not is_atomic or isinstance(field.dataType, (StringType, BinaryType)):
            row_bytes += zeroifnull(octet_length(verbatim(field.name).cast("string")))
    row_count, size_bytes = table.agg(count("*"), zeroifnull(F.sum(row_bytes))).first()
    broadcast_threshold = int(
        table.sparkSession.conf.get(BROADCAST_SETTING, str(BROADCAST_BYTES))
    )
    return TableSize(row_count, size_bytes, size_bytes <= broadcast_threshold)


def measure_partitions(table: DataFrame, *conditions: Column) -> list[PartitionSizes]:
    """Return the total and maximum per-partition row count for each condition in a single pass."""
    flags_df = table.select(
        *[condition.alias(f"part_{i}") for i, condition in enumerate(conditions)]
    )
    flag_cols = flags_df.columns
    counts_df = flags_df.groupBy(spark_partition_id()).agg(
        *[count_if(c).alias(c) for c in flag_cols]
    )
    size_exprs = [struct(zeroifnull(F.sum(c)), zeroifnull(F.max(c))) for c in flag_cols]
    return [PartitionSizes(*size) for size in counts_df.agg(*size_exprs).first()]


def limit_partition_size(
    table: DataFrame, row_bytes: int, sizes: PartitionSizes | None = None
) -> tuple[DataFrame, int]:
    """Limit partitions to about ``partition_bytes`` in memory; return the table and its row count.

    Spark packs files into tasks by compressed size, which is a poor predictor of row count.
    The table is repartitioned, evenly across all cores, only if a partition is too large.
    Pass precomputed ``sizes`` to skip the counting pass.
    """
    spark = table.sparkSession
    row_count, max_partition_rows = sizes or measure_partitions(table, lit(True))[0]
    rows_per_task = max(partition_bytes(spark) // row_bytes, 1)
    if max_partition_rows <= rows_per_task:
        return table, row_count
    cores = spark.sparkContext.defaultParallelism
    return (
        table.repartition(math.ceil(row_count / (rows_per_task * cores)) * cores),
        row_count,
    )


def collect_model_part(table: DataFrame, description: str) -> list[Row]:
    """Collect all rows, raising instead of truncating if the table exceeds ``MODEL_BYTES``."""
    if (size_bytes := measure(table).bytes) > MODEL_BYTES:
        raise ModelTooLargeError(
            f"{description} takes {size_bytes} bytes; at most {MODEL_BYTES} fit"
        )
    return table.collect()
