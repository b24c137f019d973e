"""Tests that MinHash near-duplicate groups match a brute-force pairwise comparison."""

import random
from itertools import pairwise

import numpy as np
from pyspark.sql.functions import col, greatest, lit

from tabflow.llm import hamming_join, minhash, queries
from tabflow.llm.components import connected_components
from tabflow.llm.hamming_join import (
    MultiIndex,
    find_candidate_blocks,
    find_shared_buckets,
)
from tabflow.llm.minhash import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tabflow.sources.tables import create_local_table
from tests.llm import brute_force
from tests.llm.corpora import (
    assert_colliding_columns_unchanged,
    make_documents,
    mutate_words,
    random_words,
    with_colliding_columns,
)
from tests.support import assert_rows


def test_hamming_join_finds_exactly_the_pairs_within_max_distance(
    spark, small_batches, monkeypatch
):
    monkeypatch.setattr(hamming_join, "BLOCK_SIGNATURES", 4)
    index = MultiIndex(chunks=2, chunk_symbols=5, errors=2)
    signatures = np.random.default_rng(1).integers(-1, 2, (70, index.length))
    nodes = create_local_table(
        spark, enumerate(signatures.tolist()), "node long, signature array<short>"
    )
    nodes = nodes.withColumns(
        {"block": col("node"), "label": greatest("node", lit(30))}
    )
    similar_pairs = np.argwhere(
        (signatures[:, None] != signatures).sum(axis=2) <= index.max_distance
    ).tolist()
    expected = [(a, b) for a, b in similar_pairs if max(a, 30) != max(b, 30)]
    assert_rows(
        find_candidate_blocks(find_shared_buckets(nodes, index), nodes, index).drop(
            "block"
        ),
        expected,
    )


def test_clusters_chains_and_borderline_pairs_match_brute_force(
    spark, small_batches, monkeypatch
):
    monkeypatch.setattr(hamming_join, "BLOCK_SIGNATURES", 32)
    monkeypatch.setattr(minhash, "BLOCK_TEXTS", 16)
    rng = random.Random(1)
    cluster_words = random_words(rng, 120)
    chain_words = random_words(rng, 400)
    texts = [mutate_words(rng, cluster_words, rng.randint(0, 5)) for _ in range(100)]
    texts += [chain_words[start : start + 100] for start in range(0, 300, 8)]
    for _ in range(20):
        words = random_words(rng, 103)
        texts += [words, words[: rng.choice([82, 83])]]
    docs = list(zip(rng.sample(range(-500, 500), len(texts)), map(" ".join, texts)))
    groups = near_duplicate_groups(
        make_documents(spark, docs), SimilarityConfig(shingle_words=4)
    )
    expected = brute_force.near_duplicate_components(docs, 4)
    assert_rows(groups.select("doc_id", "component_id"), expected.items())


def test_report_matches_brute_force(spark, sample_dir, sample_docs):
    roots = brute_force.near_duplicate_components(sample_docs, 4)
    expected = [
        (
            doc_id,
            len(brute_force.shingles(text, 4)),
            roots[doc_id],
            roots[doc_id] == doc_id,
        )
        for doc_id, text in sample_docs
    ]
    assert_rows(queries.minhash_dedup(spark, sample_dir), expected)


def test_handles_edge_case_rows(spark):
    long_text = " ".join(random_words(random.Random(1), 100_004, 10**9))
    cases = [
        (2, "Few words", 1, 2, True),
        (2, "Few words", 1, 2, True),
        (3, " few\nWORDS", 1, 2, False),
        (3, "É", 1, 3, True),
        (4, "é", 1, 4, True),
        (None, "few words", 1, 2, False),
        (None, "alone", 1, None, True),
        (5, None, 0, 5, True),
        (6, "", 0, 6, True),
        (7, " ", 0, 7, True),
        (9, long_text, 100_000, 8, False),
        (8, long_text + " more", 100_001, 8, True),
    ]
    docs = with_colliding_columns(
        make_documents(spark, [case[:2] for case in cases]), "component_id"
    )
    groups = near_duplicate_groups(docs)
    assert_rows(
        groups.select("doc_id", "text", "n_shingles", "component_id", "kept"), cases
    )
    deduped = drop_near_duplicates(docs)
    assert_rows(
        deduped.select("doc_id", "text"), {case[:2] for case in cases if case[-1]}
    )
    assert_colliding_columns_unchanged(groups.collect() + deduped.collect())
    assert near_duplicate_groups(docs.limit(0)).collect() == []


def test_connected_components_of_chain_and_star_graphs(spark):
    chain = random.Random(1).sample(range(60), 60)
    edges = [*pairwise(chain), *[(999, leaf) for leaf in range(100, 150)], (70, 70)]
    roots = brute_force.min_connected_nodes(
        {node for edge in edges for node in edge}, edges
    )
    actual = connected_components(create_local_table(spark, edges, "a long, b long"))
    assert_rows(actual, [(node, root) for node, root in roots.items() if node != root])
