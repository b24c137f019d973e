"""Tests that top-k search is exact and toxicity scores separate unseen toxic and non-toxic texts."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from tabflow.llm import queries
from tabflow.llm.block_max import BlockMaxIndex
from tabflow.llm.terms import count_terms
from tabflow.llm.toxicity import log_likelihood_threshold, fit_toxicity
from tabflow.sources.tables import load_table, create_local_table
from tests.llm.corpora import (
    assert_colliding_columns_unchanged,
    make_documents,
    mutate_words,
    random_words,
    with_colliding_columns,
)
from tests.support import assert_rows, pairwise_auc, physical_plan

LABEL_SCHEMA = "doc_id long, toxic int"
# Made-up insults.
INSULTS = ["grobnik", "Snarfle!", "(blurgh)"]


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(1)
    texts = [
        random_words(rng, 80, 300) + rng.choices(INSULTS, k=2 * (n % 5 == 0))
        for n in range(500)
    ]
    near_duplicate_base = [*random_words(rng, 300, 300), "harmless", "grobnik"]
    texts += [mutate_words(rng, near_duplicate_base, 1) for _ in range(40)]
    labels = [(n, int(n % 5 == 0 or n >= 500)) for n in range(100, 540)]
    return make_documents(spark, enumerate(map(" ".join, texts))), create_local_table(
        spark, labels, LABEL_SCHEMA
    )


@pytest.fixture(scope="module")
def model(corpus):
    return fit_toxicity(*corpus)


def test_block_max_search_matches_brute_force_including_ties():
    rng = np.random.default_rng(1)
    term_mask = rng.random((3_000, 40)) < np.geomspace(0.001, 0.5, 40)
    doc_term_matrix = rng.integers(1, 5, term_mask.shape) * term_mask
    index = BlockMaxIndex(
        *doc_term_matrix.nonzero(),
        doc_term_matrix[doc_term_matrix > 0].astype(float),
        n_terms=40,
    )
    for _ in range(200):
        terms = np.sort(rng.choice(40, rng.integers(1, 6), replace=False))
        weights = rng.integers(1, 4, len(terms)).astype(float)
        dot_products = doc_term_matrix[:, terms] @ weights
        expected_ids = np.argsort(-dot_products, stable=True)[
            : min(7, np.count_nonzero(dot_products))
        ]
        actual_ids, scores = index.top(terms, weights, 7)
        assert (actual_ids.tolist(), scores.tolist()) == (
            expected_ids.tolist(),
            dot_products[expected_ids].tolist(),
        )


def test_terms_are_lowercased_words_and_stems():
    counts = count_terms(pa.array(["", "Ärger,ärgerlich! a"]))
    actual = dict(
        zip(counts.vocabulary.take(counts.term).to_pylist(), counts.occurrences)
    )
    assert actual == {"ärger": 1, "ärgerlich": 1, "a": 1, "ärge*": 2, "ärgerl*": 1}
    assert set(counts.row) == {1}


def test_vocabulary_uses_deduplicated_examples_and_idf_uses_full_corpus(corpus, model):
    idf = dict(zip(model.weights.vocabulary.to_pylist(), model.weights.idf))
    doc_frequency = corpus[0].where("text LIKE '%blurgh%'").count()
    assert {term for term in idf if "*" not in term} == {"grobnik", "snarfle", "blurgh"}
    assert idf["blurgh"] == pytest.approx(1 + np.log(541 / (1 + doc_frequency)))


def test_multiple_testing_correction_excludes_terms_too_rare_to_be_significant():
    assert log_likelihood_threshold({9: 1_000}, 0.1) == pytest.approx(np.log(1_000))
    assert log_likelihood_threshold({2: 10**9, 4: 400, 9: 601}, 0.1) == pytest.approx(
        np.log(1_001)
    )
    assert (
        4 * np.log(10)
        < log_likelihood_threshold({4: 10**9, 5: 10}, 0.1)
        < 5 * np.log(10)
    )


def test_edge_case_scores_depend_only_on_full_text(spark, model):
    long_text = "calm " * 100_000
    cases = [(None, None, 0), (1, "", 0), (1, "", 0), (2, long_text, 0)]
    cases.append((2, long_text + "GROBNIK, blurgh " * 9, 1))
    scored = model.score(
        with_colliding_columns(
            make_documents(spark, [case[:2] for case in cases]), "score"
        )
    )
    assert_rows(scored.select("doc_id", "text", "predicted"), cases)
    assert_colliding_columns_unchanged(scored.collect())
    evidence = scored.where("predicted = 1").first().evidence
    assert len(evidence) == 15 and all(example.doc_id % 5 == 0 for example in evidence)
    assert physical_plan(scored.where("predicted = 1")).count("ArrowEvalPython") == 1


def test_sampling_limits_model_size(corpus):
    assert (
        10 < len(fit_toxicity(*corpus, max_examples=200, max_postings=150).labels) < 100
    )


def test_score_defaults_to_half_without_valid_labels(spark):
    docs = make_documents(spark, [(1, "a"), (2, None), (None, "b")])
    labels = create_local_table(
        spark, [(1, 0), (1, 1), (2, None), (None, 1)], LABEL_SCHEMA
    )
    scored = fit_toxicity(docs, labels).score(docs)
    assert_rows(scored.select("score", "predicted", "evidence"), [(0.5, 0, [])] * 3)
    assert fit_toxicity(docs.limit(0), labels).score(docs.limit(0)).collect() == []


@pytest.mark.parametrize("label", [0, 1])
def test_model_trained_on_single_class_always_predicts_it(spark, label):
    docs = make_documents(spark, [(n, f"shared words {n}") for n in range(30)])
    model = fit_toxicity(
        docs, create_local_table(spark, [(n, label) for n in range(20)], LABEL_SCHEMA)
    )
    assert_rows(model.score(docs).select("predicted").distinct(), [(label,)])


def test_report_is_accurate_on_held_out_split(spark, sample_dir):
    report = queries.toxicity_scores(spark, sample_dir)
    rows = report.join(
        load_table(spark, sample_dir, "labels"), "doc_id", "left"
    ).toPandas()
    held_out_ids = {
        doc_id for doc_id in rows.doc_id if zlib.crc32(str(doc_id).encode()) % 3 == 1
    }
    assert set(rows.doc_id[rows.held_out]) == held_out_ids
    assert not held_out_ids & {
        example["doc_id"] for evidence in rows.evidence for example in evidence
    }
    test_set = rows[rows.held_out].dropna()
    assert (test_set.predicted == test_set.toxic).mean() >= 0.95
    assert pairwise_auc(test_set.score, test_set.toxic) >= 0.85
    assert test_set.score.mean() == pytest.approx(test_set.toxic.mean(), abs=0.05)
