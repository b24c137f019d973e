"""Row numbers, running totals and ranks over data too large to sort in one task.

An unpartitioned window, or a window over a hot key, sorts everything in a single task. These
operators range-partition the data instead. Each task processes its own range, and one summary row
per range provides the offset from the preceding ranges. Regardless of the row count, there are at
most as many summary rows as shuffle partitions plus groups, so they are safe to broadcast.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    isnotnull,
    max_by,
    monotonically_increasing_id,
    rank,
    spark_partition_id,
    struct,
    when,
)

from tabflow.execution import get_shuffle_partitions
from tabflow.functions.windows import exclusive_running_sum
from tabflow.operators.joins import find_hot_keys, salted_join
from tabflow.sources.scratch import stored

RANGE_COL = "_range"


def assign_range_ids(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Partition by ``order`` into ranges of similar size and add the range ID as ``RANGE_COL``.

    Spark resamples the boundaries on every evaluation, so materialise the result before reusing it.
    """
    return df.repartitionByRange(*order).withColumn(RANGE_COL, spark_partition_id())


def repartition_by_range_id(df: DataFrame) -> DataFrame:
    """Repartition by ``RANGE_COL`` so a window over it does not hash several ranges to one task."""
    return df.repartitionById(get_shuffle_partitions(df.sparkSession), RANGE_COL)


def add_row_numbers(
    df: DataFrame,
    order: Sequence[Column | str],
    output_col: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add zero-based row numbers with a single shuffle. ``order`` must have no ties.

    Numbering restarts in each ``by`` group. Group keys must be non-null and of bounded cardinality.
    """
    sorted_df = assign_range_ids(df, [*by, *order]).sortWithinPartitions(*by, *order)
    partitioned_df = stored(
        sorted_df.withColumn("_serial", monotonically_increasing_id())
    )
    range_keys = [*by, RANGE_COL]
    offsets_df = (
        partitioned_df.groupBy(*range_keys)
        .agg(count("*").alias("rows"), F.min("_serial").alias("first"))
        .select(
            *range_keys,
            (exclusive_running_sum("rows", by, [RANGE_COL]) - col("first")).alias(
                "_shift"
            ),
        )
    )
    return partitioned_df.join(broadcast(offsets_df), range_keys).select(
        *df.columns, (col("_serial") + col("_shift")).alias(output_col)
    )


def add_running_totals(
    df: DataFrame,
    order: Sequence[Column | str],
    values: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add ``<value>_before``, the sum over preceding rows, and ``<value>_total`` for each value.

    Sums restart in each ``by`` group. Group keys must be non-null and of bounded cardinality, such
    as hot keys, and ``order`` must have no ties.
    """
    partitioned_df = stored(assign_range_ids(df, [*by, *order]))
    range_keys = [*by, RANGE_COL]
    summaries_df = (
        partitioned_df.groupBy(*range_keys)
        .agg(*[F.sum(value).alias(value) for value in values])
        .select(
            *range_keys,
            *[
                exclusive_running_sum(value, by, [RANGE_COL]).alias(f"{value}_before")
                for value in values
            ],
            *[
                F.sum(v).over(Window.partitionBy(*by)).alias(f"{v}_total")
                for v in values
            ],
        )
    )
    joined_df = repartition_by_range_id(partitioned_df).join(
        broadcast(summaries_df), range_keys
    )
    running_totals = {
        f"{v}_before": col(f"{v}_before") + exclusive_running_sum(v, range_keys, order)
        for v in values
    }
    return joined_df.withColumns(running_totals).drop(RANGE_COL)


def latest_per_key(df: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """Deduplicate by key, keeping the latest row according to the ``order`` columns.

    Partial aggregation keeps one row per key and task before the shuffle, so hot keys cause no skew.
    """
    non_key_cols = [name for name in df.columns if name != key]
    latest = max_by(struct(*non_key_cols), struct(*order))
    return df.groupBy(key).agg(latest.alias("_latest")).select(key, "_latest.*")


def add_group_stats(df: DataFrame, group_key: str, score: str, value: str) -> DataFrame:
    """Add ``group_size``, ``group_total`` of ``value``, and ``group_rank`` by descending score.

    Ties share a rank, and each row with a null group key is treated as its own group. Regular
    groups use a single window; hot groups are ranked across multiple tasks.
    """
    hot_keys = find_hot_keys([group_key], df.filter(isnotnull(group_key)))
    if not hot_keys:
        return _group_stats_by_window(df, group_key, score, value)
    flagged_df = stored(hot_keys.flag(df, "_hot"))
    regular_df = _group_stats_by_window(
        flagged_df.filter("not _hot"), group_key, score, value
    )
    hot_df = _group_stats_by_ranges(flagged_df.filter("_hot"), group_key, score, value)
    return regular_df.unionByName(hot_df).drop("_hot")


def _group_stats_by_window(
    df: DataFrame, group_key: str, score: str, value: str
) -> DataFrame:
    is_null_key = col(group_key).isNull()
    # Salt null keys so they do not all end up in one window partition.
    salted_df = df.withColumn("_spread", when(is_null_key, spark_partition_id()))
    rank_window = Window.partitionBy(group_key, "_spread").orderBy(desc(score))
    group_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return salted_df.select(
        *df.columns,
        when(is_null_key, 1)
        .otherwise(count("*").over(group_window))
        .alias("group_size"),
        when(is_null_key, col(value))
        .otherwise(F.sum(value).over(group_window))
        .alias("group_total"),
        when(is_null_key, 1)
        .otherwise(rank().over(rank_window))
        .cast("bigint")
        .alias("group_rank"),
    )


def _group_stats_by_ranges(
    df: DataFrame, group_key: str, score: str, value: str
) -> DataFrame:
    per_score_df = df.groupBy(group_key, score).agg(
        count("*").alias("_rows"), F.sum(value).alias("_sum")
    )
    stats_df = add_running_totals(
        per_score_df, [desc(score)], ["_rows", "_sum"], by=[group_key]
    ).select(
        group_key,
        score,
        col("_rows_total").alias("group_size"),
        col("_sum_total").alias("group_total"),
        (col("_rows_before") + 1).alias("group_rank"),
    )
    return salted_join(
        df, stats_df, [group_key, score], hot=find_hot_keys([group_key, score], df)
    )
