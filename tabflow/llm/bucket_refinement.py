"""Fixed-depth suffix sorting by bucket-pointer refinement."""

import numpy as np

from tabflow.llm.arrays import run_boundaries

# Initial buckets are keyed by q-grams that fit in one machine word.
INITIAL_GRAM = 8


def repeated_starts(data: np.ndarray, offsets: np.ndarray, length: int) -> np.ndarray:
    """Return the sorted start positions of all repeated substrings of ``length`` bytes.

    Suffixes are first bucketed by their leading q-gram, and each points to the start of its bucket
    in the suffix array. Buckets are refined by sorting on the pointers at later offsets. Pointers
    are updated in place, so each pass reuses them to multiply the sort depth. A suffix is dropped
    once it is in a singleton bucket or too few bytes remain in its sequence.
    """
    suffix_lengths = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(data))
    pointer_bits = max(len(data).bit_length(), 1)
    pointers = np.zeros(len(data), np.uint64)

    depth = min(INITIAL_GRAM, length)
    padded = np.concatenate([data, np.zeros(INITIAL_GRAM, np.uint8)])
    qgrams = np.ndarray(len(data), ">u8", padded, strides=(1,)) >> np.uint64(
        64 - 8 * depth
    )
    candidates = np.flatnonzero(suffix_lengths >= depth)
    candidates = _refine_buckets(pointers, candidates, qgrams[candidates])

    while depth < length and len(candidates):
        next_depth = min(depth * (64 // pointer_bits), length)
        candidates = candidates[suffix_lengths[candidates] >= next_depth]
        sort_keys = pointers[candidates]
        for offset in range(depth, next_depth, depth):
            sort_keys <<= np.uint64(pointer_bits)
            sort_keys |= pointers[min(offset, next_depth - depth) :][candidates]
        candidates = _refine_buckets(pointers, candidates, sort_keys)
        depth = next_depth
    return np.sort(candidates)


def _refine_buckets(
    pointers: np.ndarray, suffixes: np.ndarray, sort_keys: np.ndarray
) -> np.ndarray:
    """Split buckets by keys prefixed with the old pointer and return the suffixes still tied."""
    order = np.argsort(sort_keys)
    suffixes = suffixes[order]
    boundaries = run_boundaries(sort_keys[order])
    starts = boundaries[:-1]
    sizes = np.diff(boundaries)
    parent_pointers = pointers[suffixes[starts]]
    parent_boundaries = run_boundaries(parent_pointers)
    offset_in_parent = starts - np.repeat(
        starts[parent_boundaries[:-1]], np.diff(parent_boundaries)
    )
    pointers[suffixes] = np.repeat(
        parent_pointers + offset_in_parent.astype(np.uint64), sizes
    )
    return suffixes[np.repeat(sizes > 1, sizes)]
