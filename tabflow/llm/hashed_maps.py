"""Constant-time lookups inside column expressions, where a join is not possible.

Spark map lookups are linear scans. A hashed map is therefore stored as an array of small maps
(slots), with each key assigned to a slot by its hash.

The array is added to the plan as a scalar subquery. Tasks then receive it as a single binary block,
and Spark does not print megabytes of data in every plan description, as it would for ``lit``.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    crc32,
    isnotnull,
    map_from_arrays,
    sort_array,
    struct,
    transform,
    when,
)

from tabflow.llm.arrays import list_array, lengths_to_offsets
from tabflow.llm.columns import let

# Returns the value for a key, or null if the key is null or missing.
LookUp = Callable[[Column], Column]

_KEYS_PER_SLOT = 3


@dataclass(frozen=True)
class HashedMap:
    """An array of small maps and the hash function that maps a key to its slot index."""

    slots: Column
    slot_of: Callable[[Column], Column]

    @classmethod
    def literal(cls, spark: SparkSession, entries: Mapping[int, int]) -> Self:
        """Build a constant map of non-negative integers. Earlier entries are faster to look up."""
        n_slots = len(entries) // _KEYS_PER_SLOT | 1
        keys, values = (
            np.fromiter(items, np.int64) for items in (entries, entries.values())
        )
        order = np.argsort(keys % n_slots, stable=True)
        offsets = lengths_to_offsets(
            np.bincount(keys % n_slots, minlength=n_slots)
        ).astype(np.int32)
        slots = list_array(
            [n_slots], pa.MapArray.from_arrays(offsets, keys[order], values[order])
        )
        slots_df = spark.createDataFrame(pa.table({"slots": slots}))
        return cls(slots_df.scalar(), lambda key: key % n_slots)

    @classmethod
    def of_table(cls, table: DataFrame) -> Self:
        """Build a map from a materialized table with ``key``, ``value`` and ``priority`` columns.

        Keys must be unique strings. The whole table is sent to every task, so its size must be
        bounded. The highest-priority key is first in its slot and is found with one comparison.
        """
        n_slots = 2 ** (table.count() // _KEYS_PER_SLOT).bit_length()

        def hash_to_slot(key: Column) -> Column:
            return crc32(key.cast("binary")).bitwiseAND(n_slots - 1)

        entry = when(isnotnull("key"), struct("priority", "key", "value"))
        sorted_slots = sort_array(collect_list(struct("id", "entries")))["entries"]
        slots_df = (
            table.withColumn("id", hash_to_slot(col("key")))
            .unionByName(table.sparkSession.range(n_slots), allowMissingColumns=True)
            .groupBy("id")
            .agg(sort_array(collect_list(entry), asc=False).alias("entries"))
            .agg(
                transform(
                    sorted_slots, lambda slot: map_from_arrays(slot.key, slot.value)
                )
            )
        )
        return cls(slots_df.scalar(), hash_to_slot)

    def attached(self, df: DataFrame, col_name: str) -> tuple[DataFrame, Self]:
        """Add the map as a column, and return the DataFrame and a map that references that column.

        The next ``select`` must bind the returned map once. Spark does not allow a subquery inside
        a lambda, but the optimizer inlines it there, provided that any column the ``select`` uses
        twice is materialized or behind a ``pushdown_barrier``.
        """
        return df.withColumn(col_name, self.slots), replace(self, slots=col(col_name))

    def bind(self, body: Callable[[LookUp], Column]) -> Column:
        """Build an expression in which all lookups share a single copy of the map."""
        return let(
            self.slots, lambda slots: body(lambda key: slots[self.slot_of(key)][key])
        )
