"""Sample labelled texts for classifier training."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    isnotnull,
    xxhash64,
)

from tabflow.llm.columns import null_to_empty
from tabflow.schema import verbatim


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, label_col: str, max_examples: int
) -> DataFrame:
    """Sample up to ``max_examples`` rows of ``doc_id``, ``label`` and ``text`` by hashing the id.

    Drops labels other than 0 and 1, null ids and ids with conflicting labels. If an id has several
    texts, the lexicographically greatest is kept. Null text is treated as empty.
    """
    normalized_df = labels.select(
        "doc_id", verbatim(label_col).cast("int").alias("label")
    )
    valid_df = normalized_df.filter(isnotnull("doc_id") & col("label").isin(0, 1))
    approx_id_count = valid_df.agg(approx_count_distinct("doc_id")).first()[0]
    # Pre-filter by hash with 2x oversampling, so the final sort stays small at any input size.
    hash_threshold = 2.0**64 * (2 * max_examples / max(approx_id_count, 1) - 0.5)
    sampled_df = (
        valid_df.filter(xxhash64("doc_id") <= hash_threshold)
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
        .filter(col("label") == col("highest"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    return (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_df), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max(null_to_empty("text")).alias("text"))
    )
