"""Equi-joins that handle data skew by salting hot keys.

Adaptive query execution splits a skewed partition only when both sides come directly from a
shuffle, and never on the right side of a left join. These joins handle hot keys in all cases.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count_if,
    desc,
    explode,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import AtomicType

from tabflow.execution import get_shuffle_partitions
from tabflow.operators.sizes import TableSize, measure
from tabflow.schema import verbatim
from tabflow.sources.tables import create_local_table

# A key is hot if its task would have to produce more rows than this.
HOT_KEY_ROWS = 50_000
# Any key ranked below this limit accounts for under 0.001% of the rows and is joined unsalted.
MAX_HOT_KEYS = 100_000

# Expected sample count for a key with HOT_KEY_ROWS rows, and the minimum for any key to be hot.
_SAMPLES_PER_HOT_KEY = 100
_MIN_SAMPLE_COUNT = 4
# Shards are hash-partitioned, so several small shards per task reduce skew from collisions.
_SHARDS_PER_TASK = 4
_STREAM_SALT_BUCKETS = 16


@dataclass(frozen=True)
class HotKeys:
    """Join keys with too many rows for a single task.

    Each entry holds a key's 64-bit hash, its shard count, and whether most of its rows are on the
    right side of the join. Up to ``MAX_HOT_KEYS`` entries are safe to broadcast.
    """

    keys: Sequence[str]
    entries: Sequence[tuple[int, int, bool]] = ()

    def __bool__(self) -> bool:
        return bool(self.entries)

    def flag(self, rows: DataFrame, flag_col: str) -> DataFrame:
        """Add a boolean column that marks rows with a hot key."""
        return self._with_entry(rows).select(
            rows["*"], isnotnull("_shards").alias(flag_col)
        )

    def shard(self, rows: DataFrame, is_right: bool) -> DataFrame:
        """Salt one side of the join, adding the ``_shard`` salt and an ``_is_copy`` replica flag.

        The larger side of a hot key is distributed across its shards, and the other side is
        replicated to all of them. The salt hashes each row with its input partition ID, which
        spreads duplicate rows and, unlike a random salt, is deterministic across task retries.
        """
        is_copy = col("_larger_on_right").eqNullSafe(not is_right)
        shard_ids = (
            when(isnull("_shards"), array(lit(0)))
            .when(is_copy, sequence(lit(0), col("_shards") - 1))
            .otherwise(
                array(pmod(F.hash("_partition", *_atomic_columns(rows)), "_shards"))
            )
        )
        tagged_df = self._with_entry(rows).withColumn(
            "_partition", spark_partition_id()
        )
        salt_cols = is_copy.alias("_is_copy"), explode(shard_ids).alias("_shard")
        # An explicit partition count stops AQE from coalescing small shards with large join output.
        num_partitions = get_shuffle_partitions(rows.sparkSession)
        return tagged_df.select(rows["*"], *salt_cols).repartition(
            num_partitions, *self.keys, "_shard"
        )

    def _with_entry(self, rows: DataFrame) -> DataFrame:
        schema = "_hash bigint, _shards int, _larger_on_right boolean"
        hot_keys_df = create_local_table(rows.sparkSession, self.entries, schema)
        return rows.join(
            broadcast(hot_keys_df), _key_hash(self.keys) == col("_hash"), "left"
        )


def find_hot_keys(
    keys: Sequence[str], left_df: DataFrame, right_df: DataFrame | None = None
) -> HotKeys:
    """Detect hot keys in a table, or in its join with another, by sampling the key columns.

    A small sample is enough, since the estimate affects only partitioning, never correctness.
    """
    fraction = min(_SAMPLES_PER_HOT_KEY / HOT_KEY_ROWS, 1.0)

    def sample_key_hashes(rows: DataFrame, is_right: bool) -> DataFrame:
        sampled_df = rows.select(*keys).sample(fraction=fraction, seed=0)
        return sampled_df.select(
            _key_hash(keys).alias("hash"), lit(is_right).alias("is_right")
        )

    hashes_df = sample_key_hashes(left_df, is_right=False)
    if right_df is not None:
        hashes_df = hashes_df.union(
            sample_key_hashes(right_df.dropna(subset=keys), is_right=True)
        )
    left_count = count_if(~col("is_right"))
    right_count = count_if("is_right")
    max_count = greatest(left_count, right_count)
    min_count = least(left_count, right_count)
    estimated_rows = max_count / fraction * greatest(min_count / fraction, lit(1))
    key_sizes_df = hashes_df.groupBy("hash").agg(
        when(max_count >= _MIN_SAMPLE_COUNT, estimated_rows).alias("size"),
        right_count > left_count,
    )

    hot_keys_df = (
        key_sizes_df.filter(col("size") > HOT_KEY_ROWS)
        .orderBy(desc("size"))
        .limit(MAX_HOT_KEYS)
    )
    max_tasks = get_shuffle_partitions(left_df.sparkSession)
    entries = [
        (
            key_hash,
            min(math.ceil(row_count / HOT_KEY_ROWS), max_tasks) * _SHARDS_PER_TASK,
            larger_on_right,
        )
        for key_hash, row_count, larger_on_right in hot_keys_df.collect()
    ]
    return HotKeys(keys, entries)


def salted_join(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    how: Literal["inner", "left"] = "left",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join with hot keys salted across many tasks. The result matches a regular join."""
    hot = find_hot_keys(keys, left_df, right_df) if hot is None else hot
    if not hot:
        return left_df.join(right_df, list(keys), how)
    salted_right_df = hot.shard(right_df, is_right=True).withColumnRenamed(
        "_is_copy", "_match"
    )
    joined_df = hot.shard(left_df, is_right=False).join(
        salted_right_df, [*keys, "_shard"], how
    )
    # A left row is replicated only if its key exists on the right, so drop unmatched replicas.
    is_unmatched_copy = col("_is_copy") & isnull("_match")
    return joined_df.filter(~is_unmatched_copy).drop("_shard", "_is_copy", "_match")


def join_lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    size: TableSize | None = None,
) -> DataFrame:
    """Left-join a lookup table with unique keys, broadcasting it if small and salting otherwise.

    The table is read twice, so it should be materialised or cheap to compute. A stream's hot keys
    are not known in advance, so all of its keys are salted across a few replicas of the table.
    """
    if (size or measure(table)).fits_broadcast:
        return rows.join(broadcast(table), list(keys), "left")
    if not rows.isStreaming:
        return salted_join(rows, table, keys, hot=find_hot_keys(keys, rows))
    salted_df = rows.withColumn(
        "_shard", pmod(F.hash(*_atomic_columns(rows)), lit(_STREAM_SALT_BUCKETS))
    )
    replicated_df = table.withColumn(
        "_shard", explode(lit(list(range(_STREAM_SALT_BUCKETS))))
    )
    return salted_df.join(replicated_df, [*keys, "_shard"], "left").drop("_shard")


def _atomic_columns(rows: DataFrame) -> list[Column]:
    return [
        verbatim(field.name)
        for field in rows.schema
        if isinstance(field.dataType, AtomicType)
    ]


def _key_hash(keys: Sequence[str]) -> Column:
    # Cast to string so that int and bigint join keys with the same value get the same hash.
    return xxhash64(*[col(key).cast("string") for key in keys])
