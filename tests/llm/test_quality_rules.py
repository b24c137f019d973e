"""Tests that text statistics match brute force and learned rules generalize to held-out documents."""

import random
import re

from pyspark.sql.functions import avg, col

from tabflow.llm import queries
from tabflow.llm.quality_rules import DecisionList, apply_rules, learn_rules
from tabflow.sources.tables import load_table, create_local_table
from tests.llm import brute_force
from tests.llm.corpora import (
    assert_colliding_columns_unchanged,
    make_documents,
    make_overlapping_texts,
    random_words,
    with_colliding_columns,
)
from tests.support import assert_rows, physical_plan

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
LABEL_SCHEMA = "doc_id long, quality int"


def test_edge_case_text_counts_match_brute_force(spark):
    rng = random.Random(1)
    edge_cases = [
        None,
        "",
        " \n\n \n ",
        "a a a a",
        "a b c a b c",
        "x\nx\nx \n\x0b\n\x0b",
        "a b\x1cc <#>",
    ]
    texts = [
        *edge_cases,
        "a b c 1 a b c\x01 a b c",
        " ".join(random_words(rng, 60_000, 40)),
        *make_overlapping_texts(rng, 30),
    ]
    rows = [(None, text) for text in texts + edge_cases]
    evaluated = apply_rules(
        with_colliding_columns(make_documents(spark, rows), "KEPT"), DecisionList()
    )
    assert_rows(
        evaluated.select("text", *COUNT_COLUMNS),
        [(t, *brute_force.text_counts(t)) for _, t in rows],
    )
    assert evaluated.filter(col("kept") == col("base_failed")).isEmpty()
    assert_colliding_columns_unchanged(evaluated.collect())


def test_report_applies_the_base_rule_first_in_one_scan(spark, sample_dir, sample_docs):
    report = queries.quality_rules(spark, sample_dir)
    counts = {doc_id: brute_force.text_counts(text) for doc_id, text in sample_docs}
    expected = [
        (doc_id, *c, c[0] < 50 or 100 * c[4] > 50 * c[0])
        for doc_id, c in counts.items()
    ]
    assert_rows(report.select("doc_id", *COUNT_COLUMNS, "base_failed"), expected)
    assert report.filter("base_failed AND kept").isEmpty()
    assert not re.search("Exchange|Python|Arrow", physical_plan(report))


def test_learned_rules_generalize_to_held_out_documents(spark, sample_dir):
    docs, labels = (
        load_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    rules = learn_rules(docs, labels.filter("doc_id % 3 > 0"))
    evaluated = apply_rules(docs.join(labels.filter("doc_id % 3 = 0"), "doc_id"), rules)
    by_label = evaluated.filter("NOT base_failed").groupBy("quality")
    retention_rates = dict(by_label.agg(avg(col("kept").cast("int"))).collect())
    assert retention_rates[1] >= 0.97 and retention_rates[0] <= 0.2


def test_learns_two_condition_rule_despite_label_noise(spark):
    rng, rows, labels = random.Random(2), [], []
    for doc_id in range(400):
        is_uppercase = doc_id % 2
        has_symbols = doc_id // 2 % 2
        text = ("# " if has_symbols else " ").join(
            random_words(rng, rng.randint(60, 90))
        )
        rows.append((doc_id, text.upper() if is_uppercase else text))
        labels.append(
            (doc_id, int(not (is_uppercase and has_symbols)) ^ (doc_id % 41 == 0))
        )
    docs = make_documents(spark, rows)
    rules = learn_rules(docs, create_local_table(spark, labels, LABEL_SCHEMA))
    assert [len(rule) for rule in rules.rules] == [2]
    predictions = apply_rules(docs, rules).select("doc_id", "kept")
    assert_rows(predictions, [(doc_id, doc_id % 4 != 3) for doc_id in range(400)])


def test_learns_no_rules_without_valid_labels_or_documents(spark):
    docs = make_documents(
        spark,
        [(n, " ".join(random_words(random.Random(n), 60))) for n in (None, 1, 2, 3)],
    )
    labels = create_local_table(
        spark, [(None, 0), (1, None), (2, 7), (3, 0), (3, 1)], LABEL_SCHEMA
    )
    assert (
        learn_rules(docs, labels)
        == learn_rules(docs.limit(0), labels)
        == DecisionList()
    )
    assert apply_rules(docs.limit(0), DecisionList()).isEmpty()
