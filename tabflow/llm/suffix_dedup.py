"""Exact substring deduplication using sharded suffix arrays.

The text around each repeated anchor is extracted as a segment. Identical windows share an anchor,
so segments are partitioned by anchor and each task sorts its own suffixes with bucket-pointer
refinement. Identical segments are counted rather than sorted. If an anchor still has too much text
for one sort, its segments are split again using a longer anchor. The last pass uses the full window
as the anchor, so distinct segments no longer share a group and no group has to be truncated.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    count,
    length,
    lit,
    octet_length,
    sha2,
    size,
    substring,
    unhex,
    when,
)

from tabflow.llm.arrays import (
    run_boundaries,
    rebatch_by_text_size,
    utf8_bytes,
    rebatch_by_group,
)
from tabflow.llm.bucket_refinement import repeated_starts
from tabflow.llm.columns import (
    concat_bytes,
    let,
    null_to_empty,
    restore_passthrough_columns,
)
from tabflow.llm.repeats import (
    find_anchored_runs,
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
from tabflow.operators.joins import join_lookup
from tabflow.operators.sizes import measure
from tabflow.sources.scratch import scratch_scope

# Maximum number of bytes a single anchor may contribute to a suffix sort.
GROUP_BYTES = 2**20

# A null text_id marks a known duplicate, retained only so other segments can match against it.
_SEGMENT_SCHEMA = "text_id long, start int, anchor long, text binary"
_SEGMENTS_PER_BATCH = 8192


def remove_repeated_bytes(docs: DataFrame, window: int = 200) -> DataFrame:
    """Remove every UTF-8 byte covered by a ``window``-byte sequence that occurs more than once.

    All occurrences are removed, including the first, and matches never cross document boundaries.
    Adds or overwrites ``n_bytes``, ``n_removed``, ``removed_spans`` (byte offsets) and
    ``kept_bytes`` (the exact remaining bytes). ``text`` is rebuilt from the remaining bytes,
    dropping any character split by a span boundary.

    All rows are returned, and matching uses only the text. Null texts and texts shorter than the
    window are unchanged. Duplicate rows match each other, so all of their texts are emptied.
    """
    if window < 1:
        raise ValueError("The window must hold at least one byte")
    with scratch_scope(docs.sparkSession):
        distinct = distinct_texts(docs)
        spans = _find_repeated_spans(
            with_text(distinct, docs).select("text_id", "text"), window
        )
        merged_spans = merge_spans_by_digest(
            reduce(lambda a, b: a.union(b), spans), distinct
        )

    n_bytes = octet_length(null_to_empty("text"))
    removed = col("spans")
    is_duplicate = (col("copies") > 1) & (n_bytes >= window)
    encoded = null_to_empty("text").cast("binary")
    byte_slices = let(
        encoded,
        lambda data: map_span_gaps(removed, n_bytes, partial(_slice_bytes, data)),
    )
    text_slices = let(
        encoded,
        lambda data: map_span_gaps(removed, n_bytes, partial(_slice_characters, data)),
    )
    spans_to_remove = when(is_duplicate, whole_span(n_bytes)).otherwise(removed)
    return restore_passthrough_columns(
        with_spans(docs, merged_spans).withColumn("spans", spans_to_remove),
        docs,
        text=coalesce(
            when(size(removed) > 0, concat_bytes(text_slices).cast("string")), "text"
        ),
        n_bytes=n_bytes.cast("long"),
        n_removed=aggregate(
            removed, lit(0), lambda acc, span: acc + span.end - span.start
        ).cast("long"),
        removed_spans=removed,
        kept_bytes=concat_bytes(byte_slices),
    )


def _find_repeated_spans(texts: DataFrame, window: int) -> Iterator[DataFrame]:
    """Yield DataFrames of ``text_id``, ``start`` and ``end`` that cover all repeated windows."""
    with scratch_scope(texts.sparkSession):
        runs = find_candidate_runs(
            materialize(texts), utf8_bytes, window, max(window // 4, 1)
        )
        extract = partial(_extract_segments, window=window)
        segments = runs.withColumn("start", lit(0)).mapInArrow(extract, _SEGMENT_SCHEMA)
        segments = materialize(segments, outlive_scope=True)

    for longer_gram in (max(window * 2 // 3, 1), window, None):
        segment_counts = materialize(_count_segments(segments))
        yield _find_duplicate_segments(segments, segment_counts)
        if longer_gram is None:
            return
        anchor_sizes = segment_counts.groupBy("anchor").agg(
            F.sum("size").alias("crowd")
        )
        skewed_anchors = materialize(anchor_sizes.filter(col("crowd") > GROUP_BYTES))
        skewed_size = measure(skewed_anchors)
        flagged = join_lookup(segment_counts, skewed_anchors, ["anchor"], skewed_size)
        yield (
            flagged.filter("crowd IS NULL")
            .repartition("anchor")
            .sortWithinPartitions("anchor")
            .mapInArrow(
                partial(_sort_suffixes, window=window),
                "text_id long, start int, end int",
            )
        )
        if not skewed_size.rows:
            return
        resegment = partial(_extract_segments, window=window, gram=longer_gram)
        segments = materialize(
            flagged.filter("crowd IS NOT NULL").mapInArrow(resegment, _SEGMENT_SCHEMA)
        )


def _count_segments(segments: DataFrame) -> DataFrame:
    return segments.groupBy("anchor", "text").agg(
        count("*").alias("copies"),
        when(count("*") == 1, F.max("text_id")).alias("text_id"),
        F.max("start").alias("start"),
        length("text").alias("size"),
    )


def _find_duplicate_segments(
    segments: DataFrame, segment_counts: DataFrame
) -> DataFrame:
    digest = unhex(sha2("text", 256)).alias("digest")
    return (
        segments.filter("text_id IS NOT NULL")
        .select(
            digest, "text_id", "start", (col("start") + length("text")).alias("end")
        )
        .join(segment_counts.filter("copies > 1").select(digest), "digest", "semi")
        .drop("digest")
    )


def _extract_segments(
    batches: Iterable[pa.RecordBatch], window: int, gram: int | None = None
) -> Iterator[pa.RecordBatch]:
    """Extract one segment per run of windows, recomputing the input runs if ``gram`` is set."""
    for batch in rebatch_by_text_size(batches):
        data, offsets = utf8_bytes(batch["text"])
        runs = (
            find_anchored_runs(data, offsets, window, gram)
            if gram
            else runs_from_batch(batch)
        )
        text = data.tobytes()
        for first in range(0, len(runs.row), _SEGMENTS_PER_BATCH):
            row, start, n_windows, anchor = (
                x[first : first + _SEGMENTS_PER_BATCH] for x in runs
            )
            byte_starts = offsets[row] + start
            bounds = zip(
                byte_starts.tolist(), (byte_starts + n_windows + window - 1).tolist()
            )
            yield pa.record_batch(
                {
                    "text_id": batch["text_id"].take(row),
                    "start": batch["start"].to_numpy()[row] + start,
                    "anchor": anchor,
                    "text": pa.array(
                        [text[begin:end] for begin, end in bounds], pa.binary()
                    ),
                }
            )


def _sort_suffixes(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_group(batches, "anchor"):
        group_sizes = np.diff(run_boundaries(batch["anchor"].to_numpy()))
        segments = batch.filter(np.repeat(group_sizes > 1, group_sizes))
        data, offsets = utf8_bytes(segments["text"])
        starts = repeated_starts(data, offsets, window)
        rows = np.searchsorted(offsets, starts, "right") - 1
        boundaries = run_boundaries(starts + rows - np.arange(len(starts)))
        rows = rows[boundaries[:-1]]
        starts = starts[boundaries[:-1]]
        starts += segments["start"].to_numpy()[rows] - offsets[rows]
        yield pa.record_batch(
            {
                "text_id": segments["text_id"].take(rows),
                "start": starts.astype(np.int32),
                "end": (starts + np.diff(boundaries) + window - 1).astype(np.int32),
            }
        )


def _slice_bytes(data: Column, start: Column, end: Column) -> Column:
    return data.substr(start + 1, end - start)


def _slice_characters(data: Column, start: Column, end: Column) -> Column:
    """Return the complete UTF-8 characters between two byte offsets."""

    def align_offset(offset: Column, direction: int) -> Column:
        candidates = [offset + direction * step for step in range(4)]
        is_continuation = [
            substring(data, pos + 1, 1).between(b"\x80", b"\xbf") for pos in candidates
        ]
        return coalesce(
            *[when(~flag, pos) for flag, pos in zip(is_continuation, candidates)],
            offset
        )

    return _slice_bytes(data, align_offset(start, 1), align_offset(end, -1))
