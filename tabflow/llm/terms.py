"""Term extraction and counting. Terms are lowercased alphanumeric sequences and their stems."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tabflow.llm.arrays import lengths_to_offsets, concat_ranges, split_words

# Word prefixes of these lengths are also counted, so inflected forms match in any language.
STEM_LENGTHS = (4, 6)


class TermCounts(NamedTuple):
    """Sparse term frequencies, sorted by row. ``term`` is an index into ``vocabulary``."""

    row: np.ndarray
    term: np.ndarray
    occurrences: np.ndarray
    vocabulary: pa.Array
    words_per_text: np.ndarray


def count_terms(texts: pa.Array, vocabulary: pa.Array | None = None) -> TermCounts:
    """Count terms, restricted to ``vocabulary`` if given. Each distinct token is analysed once."""
    tokens, offsets = split_words(texts)
    encoded = tokens.dictionary_encode()
    token_ids, terms = _analyse_tokens(encoded.dictionary)
    vocabulary = terms.unique() if vocabulary is None else vocabulary
    term_ids = pc.index_in(terms, vocabulary).fill_null(-1).to_numpy()
    token_ids = token_ids[term_ids >= 0]
    term_ids = term_ids[term_ids >= 0]
    terms_per_token = np.bincount(token_ids, minlength=len(encoded.dictionary))
    term_ids = term_ids[np.argsort(token_ids)]

    positions = np.flatnonzero(terms_per_token[encoded.indices.to_numpy()])
    matches = encoded.indices.to_numpy()[positions]
    rows = np.repeat(
        np.searchsorted(offsets, positions, "right") - 1, terms_per_token[matches]
    )
    row_terms = term_ids[
        concat_ranges(
            lengths_to_offsets(terms_per_token)[matches], terms_per_token[matches]
        )
    ]
    pairs, counts = np.unique(rows << 32 | row_terms, return_counts=True)
    return TermCounts(
        pairs >> 32, pairs & 0xFFFFFFFF, counts, vocabulary, np.diff(offsets)
    )


def _analyse_tokens(tokens: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Extract words and stems, returning parallel arrays of source token indices and terms."""
    parts = pc.split_pattern_regex(pc.utf8_lower(tokens), r"[^\pL\pN\pM]+")
    words = parts.flatten()
    parent_indices = pc.list_parent_indices(parts).to_numpy()
    lengths = pc.utf8_length(words).to_numpy()
    token_ids = [parent_indices[lengths > 0]]
    terms = [words.filter(lengths > 0)]
    for length in STEM_LENGTHS:
        stems = pc.utf8_slice_codeunits(words.filter(lengths >= length), 0, length)
        token_ids.append(parent_indices[lengths >= length])
        terms.append(pc.utf8_rpad(stems, length + 1, "*"))
    return np.concatenate(token_ids), pa.concat_arrays(terms)
