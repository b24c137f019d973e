"""Tests that the mixing exponent meets its target and sampling fills each source's token quota."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tabflow.llm import queries
from tabflow.llm.mixing import MixTarget, mix_sources, source_weights
from tabflow.sources.tables import create_local_table
from tests.llm import brute_force
from tests.llm.corpora import (
    assert_colliding_columns_unchanged,
    make_documents,
    with_colliding_columns,
)
from tests.support import assert_rows, physical_plan

DOC_SCHEMA = "doc_id long, text string, source string"
TOKEN_COUNTS = np.array([900_000, 80_000, 19_000, 1_000])


def weights(spark, target):
    totals = create_local_table(spark, TOKEN_COUNTS[:, None].tolist(), "tokens long")
    return source_weights(totals, target).toPandas().weight.to_numpy()


def test_exponent_meets_the_entropy_target(spark):
    mix_weights = weights(spark, MixTarget(entropy=0.7, max_epochs=1_000))
    exponents = np.diff(np.log(mix_weights)) / np.diff(np.log(TOKEN_COUNTS))
    assert mix_weights.sum() == pytest.approx(1)
    assert -(mix_weights * np.log(mix_weights)).sum() == pytest.approx(
        0.7 * np.log(4), abs=1e-5
    )
    assert exponents == pytest.approx(exponents[0])


def test_max_epochs_limits_upsampling(spark):
    epochs = (
        weights(spark, MixTarget(entropy=1, max_epochs=3))
        * TOKEN_COUNTS.sum()
        / TOKEN_COUNTS
    )
    assert 2.999 <= epochs.max() <= 3


@pytest.mark.parametrize(
    ("entropy", "expected"), [(0, TOKEN_COUNTS / TOKEN_COUNTS.sum()), (1, 0.25)]
)
def test_entropy_bounds_give_proportional_and_uniform_weights(spark, entropy, expected):
    assert weights(spark, MixTarget(entropy, max_epochs=1_000)) == pytest.approx(
        expected
    )


def test_rejects_budget_exceeding_max_epochs(spark):
    with pytest.raises(ValueError, match="cannot fill"):
        weights(spark, MixTarget(max_epochs=2, budget=2_000_001))


def test_sampling_fills_each_quota_regardless_of_partitioning(spark, as_if_huge):
    rng = random.Random(1)
    sources = rng.choices(["web", "books", "", None], weights=[70, 15, 10, 5], k=1_500)
    texts = ["w " * rng.randint(1, 20) for _ in sources]
    docs = make_documents(spark, zip(range(1_500), texts, sources), DOC_SCHEMA)
    options = {"target": MixTarget(budget=20_000), "block_tokens": 200}
    sampled = mix_sources(docs, **options).drop("text")
    sampled_pdf = sampled.toPandas().fillna("none")
    for source, rows in sampled_pdf.groupby("source"):
        assert abs(rows.n_tokens.sum() - 20_000 * rows.weight.iloc[0]) <= 10.5
        first_half_tokens = rows.n_tokens[rows.position < 0.5].sum()
        assert first_half_tokens == pytest.approx(rows.n_tokens.sum() / 2, abs=400)
        assert np.ptp(rows.doc_id.value_counts()) <= 1
        assert rows.doc_id.is_unique == (source == "web")
    assert sampled_pdf.source.nunique() == 4
    assert_rows(
        mix_sources(docs.repartition(2), **options).select(sampled.columns),
        sampled.collect(),
    )


def test_proportional_mix_keeps_all_edge_case_rows_with_tokens(spark):
    non_empty_rows = [
        (None, "a b", None),
        (1, "c", "x"),
        (1, "c", "x"),
        (1, "long " * 100_000, "y"),
    ]
    docs = with_colliding_columns(
        make_documents(
            spark, [*non_empty_rows, (2, None, "x"), (3, " ", "z")], DOC_SCHEMA
        ),
        "epoch",
    )
    mixed = mix_sources(docs, MixTarget(entropy=0))
    assert_rows(
        mixed.select("doc_id", "text", "source", "epoch"),
        [(*row, 0) for row in non_empty_rows],
    )
    assert_colliding_columns_unchanged(mixed.collect())
    assert mix_sources(docs.limit(0)).isEmpty()


def test_explicit_token_counts_override_word_counts(spark):
    docs = make_documents(
        spark, [(n, None, "web", 5) for n in range(40)], f"{DOC_SCHEMA}, size int"
    )
    assert mix_sources(docs, MixTarget(budget=50), tokens=col("size")).count() == 10


def test_report_matches_corpus_token_count_without_shuffling_text(
    spark, sample_dir, sample_docs
):
    report = queries.source_mixing(spark, sample_dir)
    total_tokens = sum(len(brute_force.split_words(text)) for _, text in sample_docs)
    assert not re.search(r"\bExchange|Python|Arrow", physical_plan(report))
    assert report.agg(F.sum("n_tokens")).first()[0] == pytest.approx(
        total_tokens, rel=0.02
    )
