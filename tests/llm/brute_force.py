"""Brute-force Python reference implementations of the operators, for small inputs."""

import hashlib
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sha256(data):
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def windows(sequence, size):
    return [sequence[start : start + size] for start in range(len(sequence) - size + 1)]


def text_counts(text):
    """Count words, word characters, symbols, duplicate lines and words in repeated trigrams."""
    words = tuple(split_words(text))
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    window_counts = Counter(windows(words, 3))
    repeat_starts = [
        start
        for start, window in enumerate(windows(words, 3))
        if window_counts[window] > 1
    ]
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len({start + offset for start in repeat_starts for offset in range(3)}),
    )


def deduplicate_words(docs, window_size):
    """Return each document's words after removing all but the first occurrence of each window.

    ``docs`` holds (id, text) pairs with unique ids.
    """
    seen, retained_words = set(), {}
    for doc_id, text in sorted(docs):
        words = tuple(split_words(text))
        duplicate_mask = np.zeros(len(words), bool)
        for start, window in enumerate(windows(words, window_size)):
            if window in seen:
                duplicate_mask[start : start + window_size] = True
            seen.add(window)
        retained_words[doc_id] = [
            word
            for word, is_duplicate in zip(words, duplicate_mask)
            if not is_duplicate
        ]
    return retained_words


def deduplicate_bytes(docs, window_size):
    """Yield each document's bytes with all repeated windows removed, and the number of removed spans."""
    encoded = [(text or "").encode() for _, text in docs]
    window_counts = Counter(
        hash(window) for data in encoded for window in windows(data, window_size)
    )
    for data in encoded:
        duplicate_mask = np.zeros(len(data), bool)
        for start, window in enumerate(windows(data, window_size)):
            if window_counts[hash(window)] > 1:
                duplicate_mask[start : start + window_size] = True
        span_count = int((np.diff(duplicate_mask.astype(int), prepend=0) == 1).sum())
        yield np.frombuffer(data, np.uint8)[~duplicate_mask].tobytes(), span_count


def shingles(text, shingle_size):
    words = tuple(word.encode().lower() for word in split_words(text))
    return set(windows(words, min(shingle_size, len(words)))) if words else set()


def min_connected_nodes(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    parent = {node: node for node in nodes}

    def find(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for a, b in edges:
        low, high = sorted((find(a), find(b)))
        parent[high] = low
    return {node: find(node) for node in parent}


def near_duplicate_components(docs, shingle_size, min_jaccard_percent=80):
    """Map each document id to the smallest id in its connected component of near-duplicates.

    ``docs`` holds (id, text) pairs with unique ids.
    """
    shingle_sets = {doc_id: shingles(text, shingle_size) for doc_id, text in docs}
    inverted_index = defaultdict(list)
    for doc_id, doc_shingles in shingle_sets.items():
        for shingle in doc_shingles:
            inverted_index[shingle].append(doc_id)
    overlap_counts = Counter(
        pair for ids in inverted_index.values() for pair in combinations(ids, 2)
    )
    edges = [
        (a, b)
        for (a, b), overlap in overlap_counts.items()
        if 100 * overlap
        >= min_jaccard_percent * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
    ]
    return min_connected_nodes(shingle_sets, edges)
