"""Tests that substring deduplication removes exactly the later occurrences of repeated word windows."""

import random

import numpy as np
import pytest

from tabflow.llm import queries, substring_dedup
from tabflow.llm.substring_dedup import remove_repeated_words
from tabflow.sources.tables import create_local_table
from tests.llm import brute_force
from tests.llm.corpora import (
    assert_colliding_columns_unchanged,
    make_documents,
    make_overlapping_texts,
    random_words,
    with_colliding_columns,
)
from tests.support import assert_rows


@pytest.mark.parametrize("window", [1, 6])
def test_overlapping_texts_match_brute_force(spark, small_batches, window):
    rng = random.Random(window)
    texts = make_overlapping_texts(rng, 150)
    docs = list(zip(rng.sample(range(-(2**62), 2**62, 2**40), len(texts)), texts))
    deduped = remove_repeated_words(make_documents(spark, docs), window).collect()
    retained_words = {row.doc_id: brute_force.split_words(row.text) for row in deduped}
    assert retained_words == brute_force.deduplicate_words(docs, window)
    assert all(
        row.n_words - row.n_removed == len(retained_words[row.doc_id])
        for row in deduped
    )


def test_report_matches_brute_force(spark, sample_dir, sample_docs):
    retained_words = brute_force.deduplicate_words(sample_docs, 20)
    word_counts = {
        doc_id: len(brute_force.split_words(text)) for doc_id, text in sample_docs
    }
    expected = [
        (
            doc_id,
            n_words,
            n_words - len(retained_words[doc_id]),
            brute_force.sha256(" ".join(retained_words[doc_id])),
        )
        for doc_id, n_words in word_counts.items()
    ]
    assert_rows(queries.substring_dedup(spark, sample_dir), expected)


def test_handles_edge_case_rows(spark):
    long_text = " ".join(random_words(random.Random(1), 50_000, 10**9)) + " "
    cases = [
        (1, " a b\tc\n", " a b\tc\n"),
        (1, " a b\tc\n", " a b\tc\n"),
        (2, " x\na b  c y", " x\ny"),
        (2, "a b", "a b"),
        (3, "a b", "a b"),
        (None, " a b\tc\n", ""),
        (None, "z a b c", "z "),
        (4, None, None),
        (5, "", ""),
        (6, long_text * 2, long_text),
        (7, "o " * 20_000, "o "),
    ]
    docs = with_colliding_columns(
        make_documents(spark, [case[:2] for case in cases]), "n_words"
    )
    deduped = remove_repeated_words(docs, window=3)
    assert_rows(deduped.select("doc_id", "text"), [case[::2] for case in cases])
    assert_colliding_columns_unchanged(deduped.collect())
    assert remove_repeated_words(docs.limit(0)).collect() == []


def test_non_branching_paths_are_compacted_into_unitigs(spark):
    reads = [(0, [1, 2, 3, 4, 5]), (100, [1, 2, 3, 4, 5]), (200, [9, 3, 4, 8])]
    table = create_local_table(spark, reads, "read long, edges array<long>")
    occurrences = substring_dedup._edge_occurrences(table)
    unitigs = substring_dedup._build_unitigs(occurrences).select(
        "edge", "length", "source"
    )
    assert_rows(unitigs, [(1, 2, 0), (3, 2, 2), (5, 1, 4)])


def test_hash_collisions_do_not_remove_distinct_text(spark, monkeypatch):
    monkeypatch.setattr(
        substring_dedup, "gram_hashes", lambda words, _: np.zeros_like(words)
    )
    docs = [(1, "a b c"), (2, "c b a"), (3, "b a c")]
    assert_rows(
        remove_repeated_words(make_documents(spark, docs), 3).select("doc_id", "text"),
        docs,
    )
