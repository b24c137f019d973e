"""Tests that each pipeline stage's changes propagate to the final token table."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col

import corpus_pipeline
from tabflow.sources.scratch import stored
from tabflow.sources.tables import load_table, create_local_table, table_path
from tests.llm.corpora import (
    assert_colliding_columns_unchanged,
    make_documents,
    mutate_words,
    random_words,
    with_colliding_columns,
)
from tests.support import physical_plan

DOC_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
PASSAGE = "".join(f" é{number}" for number in range(70))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = random.Random(1)
    texts = {doc_id: random_words(rng, 200) for doc_id in range(120)}
    texts[121], texts[122] = texts[1], mutate_words(rng, texts[2], 1)
    texts[123] = random_words(rng, 30_000)
    for doc_id in range(0, 120, 10):
        # Append a made-up insult to simulate toxic content.
        texts[doc_id] = texts[doc_id] + ["grobnik"] * 4
    for doc_id in (3, 4):
        texts[doc_id].insert(50, PASSAGE)
    rows = [
        (n, " ".join(words), "en", "web" if n > 9 else "books")
        for n, words in texts.items()
    ]
    rows += [
        rows[5],
        (None, "no id", None, None),
        (130, None, None, "web"),
        (131, "", "en", "web"),
    ]
    rows += [(132, PASSAGE, "en", "web")]
    path = str(tmp_path_factory.mktemp("corpus"))
    docs = make_documents(
        spark, [(*row, len(row[1] or "")) for row in rows], DOC_SCHEMA
    )
    docs_with_collisions = with_colliding_columns(
        docs, "score", "predicted", "kept", "n_removed", "epoch", "n_tokens"
    )
    docs_with_collisions.write.parquet(table_path(path, "documents"))
    labels = [(doc_id, int(doc_id % 10 == 0)) for doc_id in range(100)]
    create_local_table(spark, labels, "doc_id long, toxic int").write.parquet(
        table_path(path, "labels")
    )
    return path


def test_each_stage_returns_expected_rows_and_preserves_schema(spark, folder):
    docs = load_table(spark, folder, "documents")
    results = {}
    input_dtypes = docs.dtypes
    input_rows = docs.collect()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, folder))
        results[name] = docs.collect()
        assert docs.dtypes == input_dtypes
        assert_colliding_columns_unchanged(results[name])

    def count_by_id(rows):
        return Counter(row.doc_id for row in rows)

    non_toxic, doc_deduped, passage_deduped, mixed = results.values()
    assert count_by_id(input_rows) - count_by_id(non_toxic) == Counter(
        range(0, 120, 10)
    )
    assert count_by_id(non_toxic) - count_by_id(doc_deduped) == Counter([5, 121, 122])
    assert count_by_id(doc_deduped) - count_by_id(passage_deduped) == Counter([132])
    assert count_by_id(set(passage_deduped) - set(doc_deduped)) == Counter([3, 4])
    assert all("é" not in row.text and row.n_chars == len(row.text) for row in mixed)
    assert set(mixed) < set(passage_deduped) and count_by_id(mixed)[None] > 1


def test_run_tokenizes_retained_documents(spark, folder, tokenizer):
    tokens = corpus_pipeline.run(spark, folder)
    rows = tokens.withColumn(
        "text", tokenizer.decode(col("token_ids")).cast("string")
    ).collect()
    assert {1, 2, 3, 4} <= {row.doc_id for row in rows} <= {None, 123, *range(120)}
    assert all(row.round_trips and row.n_tokens == len(row.token_ids) for row in rows)
    assert not any("grobnik" in row.text or "é" in row.text for row in rows)


def test_tokenize_plan_does_not_inline_vocabulary(spark, folder):
    tokens = corpus_pipeline.tokenize(
        spark, make_documents(spark, [(1, "a few words")]), folder
    )
    plan = physical_plan(tokens)
    assert len(plan) < 100_000
    assert not re.search(r"AS (known|ranks|vocabulary)#", plan)
    assert tokens.first().round_trips


def test_each_stage_handles_empty_input(spark, folder):
    empty_docs = load_table(spark, folder, "documents").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty_docs, folder).collect() == []
