"""Vectorised helpers for processing Arrow batches within a task.

Variable-length sequences are stored in one flat array, with ``offsets`` marking their boundaries.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Intermediate arrays are several times larger than the input text and should fit in the CPU cache.
SLICE_BYTES = 2**18

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the cumulative sum of ``lengths`` with a leading 0."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_boundaries(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, plus the end offset of the last run."""
    changes = np.flatnonzero(values[1:] != values[:-1]) + 1
    return (
        np.concatenate([[0], changes, [len(values)]])
        if len(values)
        else np.zeros(1, np.int64)
    )


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def list_array(lengths: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array from flat values and per-list lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Slice batches at row boundaries into about ``target_bytes`` of non-null ``text`` each."""
    for batch in batches:
        byte_offsets = lengths_to_offsets(pc.binary_length(batch["text"]).to_numpy())[
            :-1
        ]
        for start, end in pairwise(run_boundaries(byte_offsets // target_bytes)):
            yield batch.slice(start, end - start)


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: str, target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by an integer key to about ``target_bytes``, keeping groups intact."""
    pending_group: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*pending_group, batch])
        group_starts = run_boundaries(rows[key].to_numpy())[:-1]
        batch_starts = group_starts[
            run_boundaries(group_starts * rows.nbytes // (len(rows) * target_bytes))[
                :-1
            ]
        ]
        for start, end in pairwise(np.union1d(batch_starts, group_starts[-1:])):
            yield rows.slice(start, end - start)
        pending_group = [rows.slice(group_starts[-1])]
    yield from pending_group


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and offsets of ``texts``, which must be non-null."""
    encoded = texts.cast(pa.large_binary()).to_pylist()
    return np.frombuffer(b"".join(encoded), np.uint8), lengths_to_offsets(
        list(map(len, encoded))
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on ASCII whitespace and return the flattened non-empty words and per-text offsets."""
    word_lists = pc.ascii_split_whitespace(texts)
    is_nonempty = pc.binary_length(word_lists.flatten()).to_numpy() > 0
    text_indices = pc.list_parent_indices(word_lists).to_numpy()[is_nonempty]
    return word_lists.flatten().filter(is_nonempty), lengths_to_offsets(
        np.bincount(text_indices, minlength=len(texts))
    )


def word_hashes(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash per word, hashing each distinct word only once."""
    encoded = words.cast(pa.large_binary()).dictionary_encode()
    distinct_words = encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct_words), np.uint64, len(distinct_words)
    )
    return hashes[encoded.indices.to_numpy()]


def doubling_steps(length: int) -> Iterator[int]:
    """Yield the increments that grow a span from 1 to ``length``, at most doubling it per step."""
    span = 1
    while span < length:
        yield min(span, length - span)
        span *= 2


def gram_hashes(symbols: np.ndarray, length: int) -> np.ndarray:
    """Return a 64-bit hash for each n-gram of ``length`` symbols."""
    hashes = symbols.astype(np.uint64)
    for step in doubling_steps(length):
        mixed = hashes[:-step] * _HASH_MULTIPLIER
        mixed ^= mixed >> np.uint64(29)
        mixed += hashes[step:]
        hashes = np.multiply(mixed, _HASH_MULTIPLIER, out=mixed)
    return hashes
