"""Corpus reports, each applying one operator to full tables in a data directory.

When an operator's output is as large as the corpus, the report returns digests instead.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat_ws,
    crc32,
    flatten,
    length,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from tabflow.llm.bpe import Tokenizer
from tabflow.llm.chat import ChatTemplate, compact_events, render_conversations
from tabflow.llm.columns import extract_words
from tabflow.llm.minhash import SimilarityConfig, near_duplicate_groups
from tabflow.llm.mixing import mix_sources
from tabflow.llm.neighbours import build_index, nearest_neighbours
from tabflow.llm.quality_rules import apply_rules, learn_rules
from tabflow.llm.substring_dedup import remove_repeated_words
from tabflow.llm.suffix_dedup import remove_repeated_bytes
from tabflow.llm.toxicity import fit_toxicity
from tabflow.llm.warc import archive_pages, base32_sha1, read_pages
from tabflow.sources.scratch import create_temporary_folder
from tabflow.sources.tables import load_table

RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count statistics and whether it passes the learned quality rules."""
    docs = load_table(spark, data_dir, "documents")
    rules = learn_rules(docs, load_table(spark, data_dir, "labels"))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return apply_rules(docs, rules).select(
        "doc_id", *counts, "base_failed", "kept", "rejected_by"
    )


def chat_digests(
    events: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Render a chat log, parse it back, and hash each conversation's turns and loss-masked text.

    Digests cannot be combined across parts, so each conversation is aggregated into a single row.
    """
    formatted = col("formatted")
    parsed = render_conversations(compact_events(events), template).select(
        "conv_id",
        "part",
        template.parse(formatted).alias("turns"),
        template.masked_text(formatted, col("loss_spans")).alias("loss"),
        length(formatted).alias("chars"),
    )
    conversations = parsed.groupBy("conv_id").agg(
        sort_array(collect_list(struct("part", "turns", "loss"))).alias("parts"),
        F.sum("chars").alias("formatted_chars"),
    )
    turns = flatten("parts.turns")
    loss_text = array_join("parts.loss", "")
    lines = transform(
        turns, lambda turn: concat_ws("\n", turn.role, turn.text, lit(""))
    )
    return conversations.select(
        "conv_id",
        size(turns).cast("long").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length(loss_text).cast("long").alias("loss_chars"),
        sha2(loss_text, 256).alias("loss_sha256"),
        "formatted_chars",
    )


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a corpus-sized sample drawn with flattened source weights, one row per draw."""
    mixed = mix_sources(load_table(spark, data_dir, "documents"))
    return mixed.select("doc_id", "source", "n_tokens", "weight", "epoch", "position")


def multilingual_tokenizer(folder: str | None = None) -> Tokenizer:
    """Load the tokenizer from ``RANK_FILE`` in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return Tokenizer.load(
        os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE)
    )


def byte_bpe(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded bytes."""
    tokenizer = multilingual_tokenizer(tokenizer_dir)
    token_ids = col("token_ids")
    encoded = tokenizer.encode(load_table(spark, data_dir, "documents"))
    return tokenizer.decode_rows(encoded).select(
        "doc_id",
        size(token_ids).cast("long").alias("n_tokens"),
        sha2(array_join(token_ids.cast("array<string>"), ","), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 20-word windows, keeping first occurrences, and report counts and digests."""
    deduplicated = remove_repeated_words(
        load_table(spark, data_dir, "documents"), window=20
    )
    digest = sha2(array_join(extract_words("text"), " "), 256)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def minhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using 4-word shingles and a similarity threshold of 0.8."""
    docs = load_table(spark, data_dir, "documents")
    groups = near_duplicate_groups(
        docs, SimilarityConfig(shingle_words=4, threshold=0.8)
    )
    return groups.select("doc_id", "n_shingles", "component_id", "kept")


def suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 200-byte substrings and report per-document counts and digests."""
    return remove_repeated_bytes(
        load_table(spark, data_dir, "documents"), window=200
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest neighbours of each embedding whose id is divisible by 50."""
    embeddings = load_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        build_index(embeddings), embeddings.filter("vec_id % 50 = 0"), k=5
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC, read them back, and return each payload's size and digest."""
    archive_dir = create_temporary_folder(spark, "archives")
    payload = col("payload")
    archive_pages(load_table(spark, data_dir, "pages"), archive_dir)
    pages = read_pages(
        spark,
        archive_dir,
        payload_bytes=length(payload).cast("long"),
        payload_digest=base32_sha1(payload),
    )
    return pages.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return toxicity scores and nearest examples, holding out a third of the labels by id."""
    docs = load_table(spark, data_dir, "documents")
    model = fit_toxicity(
        docs, load_table(spark, data_dir, "labels").filter(~_is_held_out())
    )
    held_out = _is_held_out().alias("held_out")
    return model.score(docs).select(
        "doc_id", held_out, "score", "predicted", "evidence"
    )


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
