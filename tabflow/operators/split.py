"""Train/test splitting."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    first,
    least,
    lit,
    sequence,
    sha2,
    struct,
    to_json,
    when,
)

from tabflow.functions.hashing import is_held_out

# Column that stores the split assignment when it is not derived from a key.
SPLIT_COL = "_side"

_COPIES_PER_TASK = 1_000_000
# Serialize timestamps at full precision so that distinct rows produce distinct JSON.
_TIMESTAMP_FORMAT_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
}


@dataclass(frozen=True)
class Holdout:
    """The test fraction and seed for an unstratified train/test split."""

    share: float = 0.2
    seed: int = 42

    def __post_init__(self) -> None:
        if not 0 < self.share < 1:
            raise ValueError(
                f"The held-out share must lie between 0 and 1, not {self.share}"
            )

    def holds(self, key: Column | str) -> Column:
        """Return true for test rows. Equal keys share a split; null keys go to the training set."""
        key = col(key) if isinstance(key, str) else key
        return coalesce(is_held_out(key, self.share, self.seed), lit(False))

    def side(self, key: Column | str) -> Column:
        """Return the split assigned to the key: ``'test'`` or ``'train'``."""
        return when(self.holds(key), "test").otherwise("train")

    def split_by_key(
        self, rows: DataFrame, key: Column | str
    ) -> tuple[DataFrame, DataFrame]:
        """Return the training and test sets. Adding or removing other rows never reassigns a row."""
        is_test = self.holds(key)
        return rows.filter(~is_test), rows.filter(is_test)

    def draw_sides(self, rows: DataFrame) -> DataFrame:
        """Add ``SPLIT_COL``, assigning each row independently, including exact duplicates.

        The assignment depends on the row's values and its index among its duplicates, not on file
        layout or partitioning. Numbering duplicates requires a shuffle, which splitting by
        ``file_position`` avoids.
        """
        duplicate_count = col("copies")
        chunk_starts = sequence(lit(1), duplicate_count, lit(_COPIES_PER_TASK))
        chunk_end = least(duplicate_count, col("first") + _COPIES_PER_TASK - 1)
        chunks_df = (
            rows.select(struct("*").alias("row"))
            .groupBy(
                sha2(to_json("row", _TIMESTAMP_FORMAT_OPTIONS), 256).alias("digest")
            )
            .agg(first("row").alias("row"), count("*").alias("copies"))
            .withColumn("first", explode(chunk_starts))
        )
        overflow_df = chunks_df.filter(col("first") > 1).repartition("digest", "first")
        return (
            chunks_df.filter(col("first") == 1)
            .union(overflow_df)
            .withColumn("copy", explode(sequence("first", chunk_end)))
            .select(
                "row.*", self.side(concat_ws(":", "digest", "copy")).alias(SPLIT_COL)
            )
        )

    def split_at_random(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the training and test sets assigned by ``draw_sides``."""
        split_df = self.draw_sides(rows)
        train_df, test_df = (
            split_df.filter(col(SPLIT_COL) == split).drop(SPLIT_COL)
            for split in ("train", "test")
        )
        return train_df, test_df


def file_position() -> Column:
    """Return a unique key for each row read from Parquet, including exact duplicates.

    The key excludes the directory, so moving a table does not change its split.
    """
    return concat_ws(
        ":", "_metadata.file_name", "_metadata.file_size", "_metadata.row_index"
    )


def count_group_leakage(split_df: DataFrame, group_key: Column) -> DataFrame:
    """Count the rows per ``side`` whose non-null group key appears in both splits.

    Each group is aggregated to two counts before the shuffle, which avoids a self-join.
    """
    splits = ("train", "test")
    counts_df = (
        split_df.filter(group_key.isNotNull())
        .groupBy(group_key)
        .agg(*[count_if(col("side") == split).alias(split) for split in splits])
    )
    overlap_df = counts_df.filter(least(*splits) > 0)
    totals_df = overlap_df.agg(
        *[coalesce(F.sum(split), lit(0)).alias(split) for split in splits]
    )
    return totals_df.unpivot([], list(splits), "side", "shared_rows")
