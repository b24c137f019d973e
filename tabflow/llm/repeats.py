"""Shared helpers for substring deduplication: candidate filtering and span removal.

Most windows in a corpus are unique, and shuffling all of them would move many times the corpus
size. A window's anchor is its minimizer, the n-gram with the lowest hash. Identical windows have
the same anchor, and adjacent windows usually share one. Only anchors are therefore shuffled, and
windows whose anchor occurs nowhere else are filtered out with no false negatives.
"""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_prepend,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    octet_length,
    sort_array,
    struct,
    when,
    zip_with,
)

from tabflow.llm.arrays import (
    SLICE_BYTES,
    doubling_steps,
    gram_hashes,
    rebatch_by_text_size,
)
from tabflow.llm.columns import null_to_empty, alias_passthrough_columns, text_digest
from tabflow.llm.steps import materialize
from tabflow.operators.ordering import add_running_totals

SPANS = "array<struct<start:int,end:int>>"

# Tokenizes texts into a flat array of symbols and each text's offsets into that array.
Symbols = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]

_POSITION_BITS = np.uint64(2**32 - 1)


class WindowRuns(NamedTuple):
    """Runs of consecutive windows that share an anchor, each in one ``row`` of a batch."""

    row: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray


def find_anchored_runs(
    symbols: np.ndarray, offsets: np.ndarray, window: int, gram: int
) -> WindowRuns:
    """Group each sequence's windows into runs by anchor (the leftmost minimum-hash n-gram)."""
    hashes = gram_hashes(symbols, gram)
    minimizers = hashes & ~_POSITION_BITS | np.arange(len(hashes), dtype=np.uint64)
    for step in doubling_steps(window - gram + 1):
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])

    n_windows = np.diff(offsets) - window + 1
    row_starts = offsets[:-1][n_windows > 0]
    changes = np.flatnonzero(minimizers[1:] != minimizers[:-1]) + 1
    bounds = np.sort(
        np.concatenate([changes, row_starts, row_starts + n_windows[n_windows > 0]])
    )
    starts, lengths = bounds[:-1], np.diff(bounds)
    rows = np.searchsorted(offsets, starts, "right") - 1
    is_valid = (lengths > 0) & (starts - offsets[rows] < n_windows[rows])
    return WindowRuns(
        rows[is_valid],
        (starts - offsets[rows])[is_valid].astype(np.int32),
        lengths[is_valid].astype(np.int32),
        hashes[minimizers[starts[is_valid]] & _POSITION_BITS].view(np.int64),
    )


def distinct_texts(docs: DataFrame) -> DataFrame:
    """Return one row per distinct text with ``digest``, ``copies``, ``first_id`` and ``text_id``.

    ``text_id`` is the text's offset when all texts are concatenated in ``first_id`` order, nulls
    last. Adding a position within the text gives a global offset that orders the whole corpus.
    """
    extent = (octet_length(null_to_empty("text")) + 1).alias("extent")
    groups = docs.groupBy(text_digest("text").alias("digest"), extent).agg(
        count("*").alias("copies"), F.min("doc_id").alias("first_id")
    )
    offsets = add_running_totals(
        materialize(groups), [asc_nulls_last("first_id"), "digest"], ["extent"]
    )
    text_id = col("extent_before").alias("text_id")
    return materialize(offsets.select("digest", "copies", "first_id", text_id))


def with_text(df: DataFrame, docs: DataFrame) -> DataFrame:
    """Add ``text`` by joining on ``digest``. Texts are deduplicated map-side before the shuffle."""
    texts = docs.select(
        text_digest("text").alias("digest"), null_to_empty("text").alias("text")
    )
    return texts.dropDuplicates(["digest"]).join(df, "digest")


def find_candidate_runs(
    texts: DataFrame,
    tokenize: Symbols,
    window: int,
    gram: int,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Return texts that may contain a repeated window, with the ``runs`` whose anchor repeats."""

    def compute_runs(chunk: pa.RecordBatch) -> pa.RecordBatch:
        rows, *runs = find_anchored_runs(*tokenize(chunk["text"]), window, gram)
        return pa.record_batch(
            [chunk["text_id"].take(rows), *runs], ["text_id", *WindowRuns._fields[1:]]
        )

    def generate_salted_runs(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # An anchor that repeats within a batch is a known duplicate. Salt all but one of its rows
        # to limit skew, so even the hottest key receives only one row per batch.
        for batch in filter(len, batches):
            runs = pa.concat_batches(
                [
                    compute_runs(chunk)
                    for chunk in rebatch_by_text_size([batch], slice_bytes)
                ]
            )
            unique = np.unique_all(runs["anchor"].to_numpy())
            salt = np.arange(len(runs)) - unique.indices[unique.inverse_indices]
            runs = runs.append_column("salt", pa.array(salt, pa.int32()))
            yield runs.append_column(
                "proven", pa.array(unique.counts[unique.inverse_indices] > 1)
            )

    schema = (
        "text_id long, start int, windows int, anchor long, salt int, proven boolean"
    )
    candidate_runs = (
        texts.mapInArrow(generate_salted_runs, schema)
        .withColumn("met", count("*").over(Window.partitionBy("anchor", "salt")))
        .filter("proven OR met > 1")
        .groupBy("text_id")
        .agg(
            sort_array(collect_list(struct("start", "windows", "anchor"))).alias("runs")
        )
    )
    return texts.join(candidate_runs, "text_id")


def runs_from_batch(batch: pa.RecordBatch) -> WindowRuns:
    """Flatten the ``runs`` column of a batch produced by ``find_candidate_runs``."""
    run_lists = batch["runs"]
    rows = np.repeat(np.arange(len(run_lists)), run_lists.value_lengths())
    return WindowRuns(
        rows, *[field.to_numpy() for field in run_lists.flatten().flatten()]
    )


def merge_spans_by_digest(spans: DataFrame, unique_texts: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent ``(text_id, start, end)`` rows into ``spans`` per text.

    The result outlives the current scratch scope. Texts with no spans or duplicates are omitted.
    """
    text_window = Window.partitionBy("text_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        text_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    island_start = when(col("start") > coalesce(prev_max_end, lit(-1)), col("start"))
    merged = (
        spans.withColumn("opening", island_start)
        .select("text_id", F.max("opening").over(text_window).alias("start"), "end")
        .groupBy("text_id", "start")
        .agg(F.max("end").alias("end"))
        .groupBy("text_id")
        .agg(
            sort_array(collect_list(struct("start", "end"))).cast(SPANS).alias("spans")
        )
    )
    result = unique_texts.join(merged, "text_id", "left").filter(
        "copies > 1 OR spans IS NOT NULL"
    )
    return materialize(result.drop("text_id"), outlive_scope=True)


def with_spans(docs: DataFrame, text_spans: DataFrame) -> DataFrame:
    """Left join the output of ``merge_spans_by_digest`` to the documents.

    Columns other than ``doc_id`` and ``text`` are aliased by ``alias_passthrough_columns``.
    """
    df = alias_passthrough_columns(docs, "doc_id", "text").withColumn(
        "digest", text_digest("text")
    )
    no_spans = array().cast(SPANS)
    return df.join(text_spans, "digest", "left").withColumn(
        "spans", coalesce("spans", no_spans)
    )


def whole_span(length: Column) -> Column:
    """Return an array containing the single span ``[0, length)``."""
    return array(struct(lit(0), length)).cast(SPANS)


def map_span_gaps(
    spans: Column, length: Column, func: Callable[[Column, Column], Column]
) -> Column:
    """Apply ``func(start, end)`` to each gap before, between and after the sorted spans."""
    starts = array_prepend(spans["end"], 0)
    ends = array_append(spans["start"], length)
    return zip_with(starts, ends, lambda start, end: func(start, end))
