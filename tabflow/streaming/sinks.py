"""Idempotent micro-batch sinks backed by plain Parquet."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tabflow.operators.ordering import latest_per_key
from tabflow.sources.tables import read_table, write_table

BATCH_ID_COL = "batch_id"
SLOTS_PER_LEVEL = 8


def batch_partition_path(table_path: str, batch_id: int) -> str:
    """Return a batch's partition path in an append-only table. A replay overwrites only this path."""
    return f"{table_path}/{BATCH_ID_COL}={batch_id}"


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table that exposes the latest row per key according to ``order``.

    Each batch writes only its own rows, to the next slot of the lowest level. A full level is
    compacted into the next slot of the level above, and its slots are reused. A row is therefore
    rewritten once per level, and the number of levels is logarithmic in the number of batches. Stale
    rows in a compacted slot are harmless, because newer versions supersede them on read.
    """

    path: str
    key: str
    order: Sequence[str]

    def upsert(self, changes: DataFrame, batch_id: int) -> None:
        """Insert or update rows. A replayed batch rewrites the same slots from the same inputs."""
        level, write_index = 0, batch_id
        while True:
            write_index, slot = divmod(write_index, SLOTS_PER_LEVEL)
            write_table(self._latest(changes), f"{self.path}/level-{level}/slot-{slot}")
            if slot < SLOTS_PER_LEVEL - 1:
                return
            changes = self._stored_rows(
                changes.sparkSession, f"{self.path}/level-{level}"
            )
            level += 1

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the latest row for each key."""
        return self._latest(self._stored_rows(spark, self.path))

    def _latest(self, rows: DataFrame) -> DataFrame:
        return latest_per_key(rows, self.key, self.order)

    @staticmethod
    def _stored_rows(spark: SparkSession, folder: str) -> DataFrame:
        return read_table(spark, folder, recursiveFileLookup=True)
