"""Byte-level BPE implemented with Spark higher-order functions.

Each word starts as an array of byte tokens. The lowest-ranked adjacent pair is merged repeatedly
until no pair has a rank. The merge ranks are a constant map in the query plan.

The most frequent words are encoded once and sent to every task as a bounded-size lookup table.
Long-tail words are encoded inline with the same expression. As a result, only word counts are
shuffled, never texts or tokens.
"""

import base64
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import accumulate
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    explode,
    flatten,
    floor,
    get,
    is_valid_utf8,
    lit,
    log2,
    octet_length,
    regexp_extract_all,
    split,
    transform,
)

from tabflow.functions.generators import pushdown_barrier
from tabflow.functions.literals import array_literal
from tabflow.llm.columns import (
    null_to_empty,
    restore_passthrough_columns,
    alias_passthrough_columns,
)
from tabflow.llm.hashed_maps import HashedMap, LookUp
from tabflow.llm.merges import NO_TOKEN, apply_merges, build_rank_map
from tabflow.llm.steps import materialize
from tabflow.sources.scratch import scratch_scope
from tabflow.sources.tables import create_local_table

# Matches contractions, runs of letters, digits or symbols (optional leading space), and whitespace.
SPLIT_PATTERN = (
    r"'(?:s|t|re|ve|m|ll|d)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Longer words are excluded from the frequent-word lookup table to bound its size.
FREQUENT_WORD_BYTES = 32

_BANDS_PER_DOUBLING = 16


@dataclass(frozen=True)
class Tokenizer:
    """BPE tokenizer defined by token ranks (including single bytes) and a pre-tokenization regex.

    The regex runs on the JVM, so its letter and digit classes depend on the JVM version.
    """

    ranks: Mapping[bytes, int]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self) -> None:
        if not all(bytes([byte]) in self.ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a rank for each of the 256 bytes"
            )
        if not all(0 <= rank < NO_TOKEN for rank in self.ranks.values()):
            raise ValueError(f"Ranks must lie between 0 and {NO_TOKEN - 1}")

    @classmethod
    def load(cls, path: str, pattern: str = SPLIT_PATTERN) -> "Tokenizer":
        """Load a tokenizer from a file with one Base64-encoded token and its rank per line."""
        lines = (
            line.rpartition(" ") for line in Path(path).read_text().splitlines() if line
        )
        return cls(
            {base64.b64decode(token): int(rank) for token, _, rank in lines}, pattern
        )

    def encode(self, docs: DataFrame, frequent_words: int = 2**18) -> DataFrame:
        """Tokenize each full ``text`` into ``token_ids``, replacing that column if it exists.

        Null or empty text yields no tokens, and special tokens are treated as ordinary text. Rows
        are encoded independently, regardless of their other columns. ``frequent_words`` caps the
        number of pre-encoded words and affects only performance.
        """
        words = regexp_extract_all(null_to_empty("text"), lit(f"(?U){self.pattern}"), 0)
        ranks = build_rank_map(docs.sparkSession, self.ranks)
        with scratch_scope(docs.sparkSession):
            top_words_df = _select_top_words(
                docs.select(explode(words).alias("key")), frequent_words
            )
            lookup_df = materialize(
                self._word_table(top_words_df, ranks), outlive_scope=True
            )
        df = alias_passthrough_columns(docs, "text").withColumn(
            "text", pushdown_barrier(col("text"))
        )
        df, word_cache = HashedMap.of_table(lookup_df).attached(df, "known")
        df, ranks = ranks.attached(df, "ranks")

        def encode_words(lookup: LookUp) -> Column:
            ids_per_word = transform(
                words, lambda w: coalesce(lookup(w), self._folded(w, ranks))
            )
            return flatten(ids_per_word)

        return restore_passthrough_columns(
            df, docs, token_ids=word_cache.bind(encode_words)
        )

    def decode(self, token_ids: Column, vocabulary: Column | None = None) -> Column:
        """Decode token ids to bytes. A null array yields null; an unknown or null id yields U+FFFD.

        Without a ``vocabulary`` column of tokens indexed by id, the vocabulary is inlined as a
        literal, which the driver renders in every plan description. ``decode_rows`` avoids this.
        """
        if vocabulary is None:
            tokens = [
                None if t is None else base64.b64encode(t).decode()
                for t in self._by_id()
            ]
            vocabulary = array_literal(tokens, "array<binary>").cast("array<string>")
        # array_join only accepts strings, but preserves the bytes of tokens that are invalid UTF-8.
        decoded_tokens = transform(
            token_ids, lambda token_id: get(vocabulary, token_id)
        )
        return array_join(decoded_tokens, "", "\ufffd").cast("binary")

    def decode_rows(
        self, encoded_df: DataFrame, output_col: str = "decoded"
    ) -> DataFrame:
        """Decode each row's ``token_ids`` into ``output_col``, replacing that column if it exists.

        As with ``HashedMap``, the vocabulary is added to the plan as a scalar subquery.
        """
        vocabulary_df = encoded_df.sparkSession.createDataFrame(
            pa.table({"tokens": [self._by_id()]})
        )
        vocabulary = vocabulary_df.select(col("tokens").cast("array<string>")).scalar()
        ids = col("token_ids")
        df = alias_passthrough_columns(encoded_df, "token_ids").withColumn(
            "token_ids", pushdown_barrier(ids)
        )
        df = df.withColumn("vocabulary", vocabulary)
        return restore_passthrough_columns(
            df, encoded_df, **{output_col: self.decode(ids, col("vocabulary"))}
        )

    def _by_id(self) -> list[bytes | None]:
        tokens = {rank: token for token, rank in self.ranks.items()}
        return [tokens.get(rank) for rank in range(max(tokens) + 1)]

    def _word_table(self, words_df: DataFrame, ranks: HashedMap) -> DataFrame:
        """Map the given distinct words and all single-token words (which bypass merges) to ids."""
        spark = words_df.sparkSession
        tokens_df = create_local_table(
            spark, self.ranks.items(), "token binary, rank int"
        )
        single_token_df = tokens_df.selectExpr(
            "string(token) AS key", "array(rank) AS whole"
        )
        single_token_df = materialize(single_token_df.filter(is_valid_utf8("key")))
        keys_df = words_df.join(single_token_df, "key", "full").repartition(
            spark.sparkContext.defaultParallelism
        )
        keys_df, ranks = ranks.attached(keys_df, "ranks")
        token_ids = coalesce("whole", self._folded(col("key"), ranks))
        return keys_df.select(
            "key", token_ids.alias("value"), col("band").alias("priority")
        )

    def _folded(self, word: Column, ranks: HashedMap) -> Column:
        byte_ranks = array_literal(
            [self.ranks[bytes([byte])] for byte in range(256)], "array<long>"
        )
        byte_chars = split(F.decode(word.cast("binary"), "ISO-8859-1"), "")
        tokens = transform(byte_chars, lambda byte: byte_ranks[F.ascii(byte)])
        return apply_merges(tokens, ranks)


def _select_top_words(words_df: DataFrame, max_words: int) -> DataFrame:
    """Select up to ``max_words`` frequent words, using a count histogram to avoid a global sort."""
    counts_df = (
        words_df.filter(octet_length("key") <= FREQUENT_WORD_BYTES)
        .groupBy("key")
        .count()
    )
    band = floor(log2("count") * _BANDS_PER_DOUBLING).alias("band")
    banded_df = materialize(counts_df.filter("count > 1").select("key", band))
    histogram = sorted(banded_df.groupBy("band").count().collect(), reverse=True)
    running_totals = accumulate(size for _, size in histogram)
    excluded_bands = [
        band for (band, _), total in zip(histogram, running_totals) if total > max_words
    ]
    return banded_df.filter(col("band") > max(excluded_bands, default=0))
