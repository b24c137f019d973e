"""Build a tokenized training mix from raw documents.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR

Each stage consumes the previous stage's output, and all but the last preserve the input columns.
The input must include ``doc_id``, ``text`` and ``source``, all of which are nullable. Other columns
pass through regardless of their names. Empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, size, when

from tabflow.llm.columns import (
    WORD,
    restore_passthrough_columns,
    alias_passthrough_columns,
)
from tabflow.llm.minhash import SimilarityConfig, drop_near_duplicates
from tabflow.llm.mixing import mix_sources
from tabflow.llm.queries import multilingual_tokenizer
from tabflow.llm.steps import materialize
from tabflow.llm.suffix_dedup import remove_repeated_bytes
from tabflow.llm.toxicity import fit_toxicity
from tabflow.sources.scratch import scratch_scope
from tabflow.sources.tables import load_table


def reject_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Fit a toxicity model on the ``labels`` table and drop documents predicted to be toxic."""
    aliased_df = alias_passthrough_columns(docs, "doc_id", "text")
    model = fit_toxicity(aliased_df, load_table(spark, data_dir, "labels"))
    return restore_passthrough_columns(
        model.score(aliased_df).filter("predicted = 0"), docs
    )


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop duplicate rows and keep the lowest ID in each group of near-duplicates."""
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, threshold=0.8))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove all repeated 200-byte substrings and drop modified documents with no words left.

    ``n_chars`` is recomputed for modified documents.
    """
    deduped_df = remove_repeated_bytes(
        alias_passthrough_columns(docs, "doc_id", "text", "n_chars"), window=200
    )
    is_unchanged = col("n_removed") == 0
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        deduped_df = deduped_df.withColumn(
            "n_chars", when(is_unchanged, col("n_chars")).otherwise(length)
        )
    return restore_passthrough_columns(
        deduped_df.filter(is_unchanged | col("text").rlike(WORD)), docs
    )


def mix_by_temperature(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Resample to a more uniform source mix of the same size, with one row per sample.

    Documents with no words are never sampled.
    """
    return restore_passthrough_columns(
        mix_sources(alias_passthrough_columns(docs, "doc_id", "text", "source")), docs
    )


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids``, ``n_tokens`` and a ``round_trips`` decoding check.

    Null text produces no tokens. Existing columns with these three names are overwritten.
    """
    tokenizer = multilingual_tokenizer()
    token_ids = col("token_ids")
    original_bytes = coalesce("text", lit("")).cast("binary")
    encoded_df = tokenizer.encode(docs).withColumn(
        "n_tokens", size(token_ids).cast("long")
    )
    decoded_df = tokenizer.decode_rows(encoded_df, "round_trips")
    return decoded_df.withColumn(
        "round_trips", col("round_trips") == original_bytes
    ).drop("text")


STAGES = [
    ("toxicity", reject_toxic),
    ("minhash_dedup", keep_one_of_near_copies),
    ("suffix_dedup", cut_repeated_passages),
    ("source_mixing", mix_by_temperature),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet."""
    docs = load_table(spark, data_dir, "documents")
    *upstream_stages, final_stage = (stage for _, stage in STAGES)
    with scratch_scope(spark):
        for stage in upstream_stages:
            with scratch_scope(spark):
                docs = materialize(stage(spark, docs, data_dir), outlive_scope=True)
        return materialize(final_stage(spark, docs, data_dir), outlive_scope=True)


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output_dir", help="new folder for the token table")
    args = parser.parse_args()
    spark = SparkSession.builder.appName("corpus pipeline").getOrCreate()
    run(spark, args.data_dir).write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
