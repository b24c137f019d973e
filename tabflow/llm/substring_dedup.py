"""Deduplicate word sequences using De Bruijn graph compaction, keeping the first occurrence.

Each k-word window is an edge from its first k - 1 words to its last k - 1 words. Two repeated edges
lie on the same non-branching path if the second always follows the first and both have the same
count. Joins find these links and compact each path into a unitig, so a passage can be located in
the corpus by its first edge alone. Its earliest occurrence is its source. Every later occurrence is
verified against the words at the source offset before it is removed.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    arrays_zip,
    coalesce,
    col,
    concat,
    count,
    flatten,
    isnull,
    lit,
    min_by,
    posexplode,
    regexp_extract_all,
    size,
    when,
)

from tabflow.functions.windows import exclusive_running_sum
from tabflow.llm.arrays import (
    gram_hashes,
    list_array,
    concat_ranges,
    split_words,
    rebatch_by_text_size,
    word_hashes,
)
from tabflow.llm.columns import (
    SPACE,
    WORD,
    null_to_empty,
    restore_passthrough_columns,
    text_digest,
)
from tabflow.llm.repeats import (
    map_span_gaps,
    find_candidate_runs,
    distinct_texts,
    runs_from_batch,
    merge_spans_by_digest,
    whole_span,
    with_spans,
    with_text,
)
from tabflow.llm.steps import materialize
from tabflow.sources.scratch import scratch_scope

_WORD_WITH_SPACE = f"(?:^[{SPACE}]+)?{WORD}[{SPACE}]*"
_SLICE_BYTES = 2**21
# A read is a span of consecutive candidate windows. Its id is the global offset of its first word.
_READ_SCHEMA = "text_id long, read long, words array<string>, edges array<long>"


def remove_repeated_words(docs: DataFrame, window: int = 20) -> DataFrame:
    """Remove every word covered by a window that also occurs earlier in the corpus.

    Earlier means a smaller ``doc_id``, or a smaller offset in the same text. Words are removed with
    their trailing whitespace. Adds ``n_words``, ``n_removed`` and ``removed_spans`` (word offsets),
    overwriting existing columns with those names. Edges are identified by 64-bit hashes: a
    collision can cause a missed duplicate, but never an incorrect removal.

    All rows are returned. Null texts and texts shorter than the window are unchanged. Null ids sort
    last. Duplicate rows are treated as one document and get the same result, and different texts
    with the same id are ordered by digest.
    """
    if window < 1:
        raise ValueError("The window must hold at least one word")
    with scratch_scope(docs.sparkSession):
        unique_texts = distinct_texts(docs)
        reads = _find_candidate_reads(
            with_text(unique_texts, docs).select("text_id", "text"), window
        )
        occurrences = _edge_occurrences(reads)
        spans = _find_later_occurrences(occurrences, _build_unitigs(occurrences))
        text_spans = merge_spans_by_digest(
            _verify_spans(materialize(spans), reads, window), unique_texts
        )

    tokens = regexp_extract_all(null_to_empty("text"), lit(_WORD_WITH_SPACE), 0)
    n_words = size("pieces")
    removed = col("spans")
    is_duplicate = (col("copies") > 1) & ~col("doc_id").eqNullSafe(col("first_id"))
    final_spans = when(
        is_duplicate & (n_words >= window), whole_span(n_words)
    ).otherwise(removed)
    segments = map_span_gaps(
        removed, n_words, lambda start, end: F.slice("pieces", start + 1, end - start)
    )
    deduplicated_text = array_join(flatten(segments), "")
    return restore_passthrough_columns(
        with_spans(docs, text_spans)
        .withColumn("pieces", tokens)
        .withColumn("spans", final_spans),
        docs,
        text=when(size(removed) > 0, deduplicated_text).otherwise(col("text")),
        n_words=n_words.cast("long"),
        n_removed=aggregate(removed, lit(0), lambda acc, s: acc + s.end - s.start).cast(
            "long"
        ),
        removed_spans=removed,
    )


def _find_candidate_reads(texts: DataFrame, window: int) -> DataFrame:
    with scratch_scope(texts.sparkSession):
        anchor_words = max(window * 2 // 5, 1)
        runs = find_candidate_runs(
            materialize(texts), _tokenize_and_hash, window, anchor_words, _SLICE_BYTES
        )
        reads = runs.mapInArrow(partial(_extract_reads, window=window), _READ_SCHEMA)
        return materialize(reads, outlive_scope=True)


def _tokenize_and_hash(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words, offsets = split_words(texts)
    return word_hashes(words), offsets


def _extract_reads(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_size(batches, _SLICE_BYTES):
        runs = runs_from_batch(batch)
        words, offsets = split_words(batch["text"])
        text_ids = batch["text_id"].to_numpy()[runs.row]
        positions = text_ids + runs.start
        first_runs = np.flatnonzero(
            np.append(True, positions[1:] != (positions + runs.windows)[:-1])
        )
        n_edges = np.add.reduceat(runs.windows, first_runs)
        n_words = n_edges + window - 1
        read_words = words.take(
            concat_ranges((offsets[runs.row] + runs.start)[first_runs], n_words)
        )
        hashes = gram_hashes(word_hashes(read_words), window).view(np.int64)
        edges = hashes[concat_ranges(np.cumsum(n_words) - n_words, n_edges)]
        yield pa.record_batch(
            {
                "text_id": text_ids[first_runs],
                "read": positions[first_runs],
                "words": list_array(n_words, read_words),
                "edges": list_array(n_edges, edges),
            }
        )


def _edge_occurrences(reads: DataFrame) -> DataFrame:
    """Explode each ``read`` into one row per ``edge``, with its global offset in ``at``.

    ``before`` is the previous edge, or the edge itself at the start of a read.
    """
    prev_edges = concat(F.slice("edges", 1, 1), F.slice("edges", 1, size("edges") - 1))
    pairs = arrays_zip(col("edges").alias("edge"), prev_edges.alias("before"))
    return reads.select("read", posexplode(pairs).alias("step", "pair")).select(
        "read", (col("read") + col("step")).alias("at"), "pair.edge", "pair.before"
    )


def _build_unitigs(occurrences: DataFrame) -> DataFrame:
    """Return each repeated non-branching path's first ``edge``, ``length`` in edges and source."""
    unique_predecessor = when(F.min("before") == F.max("before"), F.min("before"))
    edges = materialize(
        occurrences.groupBy("edge")
        .agg(
            count("*").alias("coverage"),
            F.min("at").alias("source"),
            F.min("read").alias("source_read"),
            coalesce(unique_predecessor, "edge").alias("before"),
        )
        .filter("coverage > 1")
    )
    predecessors = edges.select(
        col("edge").alias("before"),
        "coverage",
        (col("source") + 1).alias("source"),
        lit(True).alias("continues"),
    )
    # A path's edges have consecutive source offsets, so one ordered pass replaces pointer jumping.
    read_window = Window.partitionBy("source_read").orderBy("source")
    head = F.max(when(isnull("continues"), col("source"))).over(read_window)
    return materialize(
        edges.join(predecessors, ["before", "coverage", "source"], "left")
        .withColumn("head", head)
        .groupBy("source_read", "head")
        .agg(min_by("edge", "source").alias("edge"), count("*").alias("length"))
        .withColumnRenamed("head", "source")
    )


def _find_later_occurrences(occurrences: DataFrame, unitigs: DataFrame) -> DataFrame:
    """Find repeats of unitigs, merging those adjacent in both copy and source into one span."""
    alignment_keys = ["read", "source_read", "distance"]
    return (
        occurrences.join(unitigs, "edge")
        .withColumn("distance", col("at") - col("source"))
        .filter("distance > 0")
        .repartition("read")
        .withColumn(
            "island",
            col("at") - exclusive_running_sum("length", alignment_keys, ["at"]),
        )
        .groupBy(*alignment_keys, "island")
        .agg(F.min("at").alias("at"), F.sum("length").alias("edges"))
        .withColumn("source", col("at") - col("distance"))
        .drop("distance", "island")
    )


def _verify_spans(spans: DataFrame, reads: DataFrame, window: int) -> DataFrame:
    """Return the spans whose words match their source, as word offsets within each text."""
    length = (col("edges") + window - 1).cast("int")

    def hash_passage(offset_col: str, read_col: str) -> Column:
        slice_start = (col(offset_col) - col(read_col) + 1).cast("int")
        return text_digest(array_join(F.slice("words", slice_start, length), " "))

    source_reads = reads.select(col("read").alias("source_read"), "words")
    start = col("at") - col("text_id")
    return (
        spans.join(reads.drop("edges"), "read")
        .withColumn("passage", hash_passage("at", "read"))
        .drop("words")
        .join(source_reads, "source_read")
        .filter(col("passage") == hash_passage("source", "source_read"))
        .select("text_id", start.alias("start"), (start + length).alias("end"))
    )
