"""Text shingling, b-bit MinHash signatures and exact overlap counts."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tabflow.llm.arrays import (
    gram_hashes,
    lengths_to_offsets,
    run_boundaries,
    split_words,
    word_hashes,
)

_SHINGLES_PER_CHUNK = 1024


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return 64-bit hashes of each text's distinct ``width``-word shingles, ASCII-lowercased.

    A text with fewer than ``width`` words has one shingle, and a text with no words has none.
    """
    words, offsets = split_words(pc.ascii_lower(texts))
    padded = np.insert(word_hashes(words), np.repeat(offsets[1:], width - 1), 0)
    hashes = gram_hashes(padded, width)
    sets = []
    for row, (first, end) in enumerate(pairwise(offsets.tolist())):
        start = first + row * (width - 1)
        count = max(end - first - width + 1, min(end - first, 1))
        sorted_hashes = np.sort(hashes[start : start + count])
        sets.append(sorted_hashes[run_boundaries(sorted_hashes)[:-1]])
    return sets


def minhash_signatures(sets: list[np.ndarray], num_perm: int) -> np.ndarray:
    """Return one signature per set: the low 16 bits of its minimum hash under each permutation."""
    multipliers = word_hashes(pa.array(map(str, range(num_perm))))[:, None] | np.uint64(
        1
    )
    signatures = np.full((len(sets), num_perm), np.iinfo(np.uint64).max, np.uint64)
    for signature, shingles in zip(signatures, sets):
        for start in range(0, len(shingles), _SHINGLES_PER_CHUNK):
            permuted = multipliers * shingles[start : start + _SHINGLES_PER_CHUNK]
            np.minimum(signature, permuted.min(axis=1), out=signature)
    return signatures.astype(np.int16)


class OverlapCounter:
    """Computes one-to-many intersection sizes over a collection of non-empty shingle sets."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(shingles) for shingles in sets])
        vocabulary, shingle_ids = np.unique(np.concatenate(sets), return_inverse=True)
        self._numbered = np.split(shingle_ids, np.cumsum(self.sizes)[:-1])
        self._marked = np.zeros(len(vocabulary), bool)

    def shared(self, index: int, others: np.ndarray) -> np.ndarray:
        """Return the intersection size of the set at ``index`` with each set in ``others``."""
        self._marked[self._numbered[index]] = True
        hits = self._marked[
            np.concatenate([self._numbered[other] for other in others.tolist()])
        ]
        self._marked[self._numbered[index]] = False
        return np.add.reduceat(
            hits, lengths_to_offsets(self.sizes[others])[:-1], dtype=np.int64
        )
