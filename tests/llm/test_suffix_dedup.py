"""Tests that suffix deduplication removes all occurrences of repeated byte windows and nothing else."""

import random
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import size

from tabflow.llm import queries, suffix_dedup
from tabflow.llm.arrays import utf8_bytes
from tabflow.llm.bucket_refinement import repeated_starts
from tabflow.llm.suffix_dedup import remove_repeated_bytes
from tests.llm import brute_force
from tests.llm.corpora import (
    assert_colliding_columns_unchanged,
    make_documents,
    make_overlapping_texts,
    random_words,
    with_colliding_columns,
)
from tests.support import assert_rows

PIECES = st.sampled_from([b"\0", b"a", b"ab" * 9, b"\xff" * 31])
TEXTS = st.lists(PIECES, max_size=12).map(b"".join)


@settings(deadline=None, database=None)
@given(st.lists(TEXTS, max_size=6), st.integers(1, 90))
def test_bucket_refinement_matches_brute_force(texts, length):
    data, offsets = utf8_bytes(pa.array(texts, pa.binary()))
    windows = {
        start: window
        for text, offset in zip(texts, offsets)
        for start, window in enumerate(brute_force.windows(text, length), offset)
    }
    window_counts = Counter(windows.values())
    expected = [start for start, window in windows.items() if window_counts[window] > 1]
    assert repeated_starts(data, offsets, length).tolist() == expected


@pytest.mark.parametrize("group_bytes", [0, 400, 2**20])
def test_overlapping_texts_match_brute_force_regardless_of_group_size(
    spark, small_batches, monkeypatch, group_bytes
):
    monkeypatch.setattr(suffix_dedup, "GROUP_BYTES", group_bytes)
    docs = list(enumerate(make_overlapping_texts(random.Random(group_bytes), 120)))
    deduped = remove_repeated_bytes(make_documents(spark, docs), window=30)
    expected = [
        (
            doc_id,
            retained_bytes,
            retained_bytes.decode(errors="ignore"),
            n_spans,
            len(text.encode()) - len(retained_bytes),
        )
        for (doc_id, text), (retained_bytes, n_spans) in zip(
            docs, brute_force.deduplicate_bytes(docs, 30)
        )
    ]
    actual = deduped.select(
        "doc_id", "kept_bytes", "text", size("removed_spans"), "n_removed"
    )
    assert_rows(actual, expected)


def test_report_matches_brute_force(spark, sample_dir, sample_docs):
    byte_counts = [(doc_id, len(text.encode())) for doc_id, text in sample_docs]
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(retained_bytes),
            n_spans,
            brute_force.sha256(retained_bytes),
        )
        for (doc_id, n_bytes), (retained_bytes, n_spans) in zip(
            byte_counts, brute_force.deduplicate_bytes(sample_docs, 200)
        )
    ]
    assert_rows(queries.suffix_dedup(spark, sample_dir), expected)


def test_handles_edge_case_rows(spark):
    long_text = " ".join(random_words(random.Random(1), 50_000, 10**9))
    cases = [
        (None, "<twenty shared bytes.é>", ">"),
        (None, "[<twenty shared bytes.è]", "[]"),
        (1, "a row that is repeated", ""),
        (1, "a row that is repeated", ""),
        (2, "short", "short"),
        (3, "short", "short"),
        (4, None, None),
        (5, "", ""),
        (6, f"({long_text}|{long_text})", "(|)"),
        (7, "o" * 50_000, ""),
    ]
    docs = with_colliding_columns(
        make_documents(spark, [case[:2] for case in cases]), "n_bytes"
    )
    deduped = remove_repeated_bytes(docs, window=20)
    assert_rows(deduped.select("doc_id", "text"), [case[::2] for case in cases])
    assert_colliding_columns_unchanged(deduped.collect())
    assert remove_repeated_bytes(docs.limit(0)).collect() == []
