"""Toxicity scoring by k-nearest neighbours, with the neighbours returned as evidence.

A few words can make a long text toxic while barely affecting cosine similarity over the full
vocabulary. Texts are therefore encoded as TF-IDF vectors over terms selected using the labels, plus
a word count feature that separates an isolated match in a long text from sustained toxicity. An
exact search finds the nearest labelled examples, which cast similarity-weighted votes. Platt
scaling, fitted on leave-one-out votes, converts each vote to a probability.
"""

import math
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    least,
    lit,
    log,
    min_by,
    zeroifnull,
)

from tabflow.llm.arrays import list_array, rebatch_by_text_size
from tabflow.llm.block_max import BlockMaxIndex
from tabflow.llm.columns import (
    null_to_empty,
    restore_passthrough_columns,
    alias_passthrough_columns,
)
from tabflow.llm.examples import sample_labelled_texts
from tabflow.llm.shingles import shingle_sets
from tabflow.llm.steps import materialize
from tabflow.llm.terms import count_terms
from tabflow.sources.scratch import scratch_scope

# Weight of the non-toxic prior, which dominates when there are no close neighbours.
_DEFAULT_VOTE = 0.5
# Limit the Newton step size to avoid overshooting when toxic examples are rare.
_MAX_STEP_SIZE = 2.0
# Terms in more examples than this share the last bin of the significance threshold histogram.
_MAX_TEXTS_BINNED = 64

_SLICE_BYTES = 2**22
_SHINGLE_WORDS = 5
_PREDICTION_SCHEMA = (
    "score double, evidence array<struct<doc_id:long,label:int,cosine:double>>"
)


@dataclass(frozen=True)
class TermWeights:
    """The selected vocabulary and its inverse document frequencies."""

    vocabulary: pa.Array
    idf: np.ndarray

    def vectors(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return L2-normalised TF-IDF vectors as (rows, terms, weights), sorted by row and term.

        The last entry of each vector is the word count feature.
        """
        rows, terms, occurrences, _, n_words = count_terms(texts, self.vocabulary)
        all_rows = np.arange(len(texts))
        ends = np.searchsorted(rows, all_rows, "right")
        weights = np.insert(
            (1 + np.log(occurrences)) * self.idf[terms], ends, 1 + np.log1p(n_words)
        )
        rows = np.insert(rows, ends, all_rows)
        terms = np.insert(terms, ends, len(self.vocabulary))
        return rows, terms, weights / np.sqrt(np.bincount(rows, weights**2))[rows]


@dataclass(frozen=True)
class ToxicityModel:
    """A k-NN classifier: indexed examples, their ids and labels, and Platt scaling coefficients."""

    weights: TermWeights
    index: BlockMaxIndex
    doc_ids: np.ndarray
    labels: np.ndarray
    neighbours: int
    intercept: float
    slope: float

    def score(self, docs: DataFrame, threshold: float = 0.7) -> DataFrame:
        """Add ``score``, ``predicted`` (1 if ``score >= threshold``) and ``evidence`` columns.

        ``evidence`` lists the nearest examples, with ties broken by index order. Only ``text`` is
        read, so ids may be null or duplicated. Null and empty texts score the same as any text with
        no vocabulary terms. Existing columns with the output names are overwritten.
        """

        @arrow_udf(_PREDICTION_SCHEMA)
        def predict(texts: pa.Array) -> pa.Array:
            batches = rebatch_by_text_size(
                [pa.record_batch({"text": texts})], _SLICE_BYTES
            )
            return pa.concat_arrays([self._judge(batch["text"]) for batch in batches])

        # Mark the UDF nondeterministic so Spark does not re-evaluate it for a downstream filter.
        prediction = predict.asNondeterministic()(null_to_empty("text"))
        return restore_passthrough_columns(
            alias_passthrough_columns(docs, "text").withColumn("verdict", prediction),
            docs,
            score=col("verdict.score"),
            predicted=(col("verdict.score") >= threshold).cast("int"),
            evidence=col("verdict.evidence"),
        )

    def _judge(self, texts: pa.Array) -> pa.StructArray:
        items, cosines = self.index.top_of_each(
            *self.weights.vectors(texts), self.neighbours
        )
        scores = _sigmoid(
            self.intercept + self.slope * _compute_votes(self.labels[items], cosines)
        )
        examples = pa.StructArray.from_arrays(
            [self.doc_ids[items].ravel(), self.labels[items].ravel(), cosines.ravel()],
            ["doc_id", "label", "cosine"],
        )
        evidence = list_array(np.full(len(texts), items.shape[1]), examples)
        return pa.StructArray.from_arrays([scores, evidence], ["score", "evidence"])


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    max_examples: int = 50_000,
    max_postings: int = 2_000_000,
    max_terms: int = 8192,
    min_term_precision: float = 0.4,
    neighbours: int = 15,
) -> ToxicityModel:
    """Fit a toxicity model on a sample of labelled documents, computing IDF over all documents.

    Up to ``max_examples`` texts are sampled, then downsampled if the index would exceed
    ``max_postings`` (text, term) pairs. This bounds the size of the model sent to every task.
    Near-duplicates with the same label count as one example. A term is selected if at least
    ``min_term_precision`` of the examples containing it are toxic and the association is
    statistically significant. If there are no usable labels, all scores are 0.5.
    """
    with scratch_scope(docs.sparkSession):
        examples = materialize(
            _deduplicate_examples(
                sample_labelled_texts(docs, labels, label, max_examples)
            )
        )
        vocabulary = _select_significant_terms(examples, max_terms, min_term_precision)
        weights = TermWeights(vocabulary, _compute_idf(docs, vocabulary))
        schema = "doc_id long, label int, term long, weight double"
        vectors = materialize(
            examples.mapInArrow(partial(_vectorise, weights=weights), schema)
        )
        downsample_factor = max(math.ceil(vectors.count() / max_postings), 1)
        postings = vectors.filter(F.hash("doc_id") % downsample_factor == 0).toArrow()
    sorted_postings = postings.sort_by([("doc_id", "ascending"), ("term", "ascending")])
    return _index_and_calibrate(weights, sorted_postings, neighbours)


def _index_and_calibrate(
    weights: TermWeights, postings: pa.Table, neighbours: int
) -> ToxicityModel:
    """Index the examples and fit Platt scaling on their leave-one-out votes."""
    doc_ids, labels, terms, values = (column.to_numpy() for column in postings.columns)
    _, doc_starts, rows = np.unique(doc_ids, return_index=True, return_inverse=True)
    # Cluster examples by their most significant term to keep the block-max bounds tight.
    order = np.lexsort([-values[doc_starts], terms[doc_starts]])
    row_to_item = np.argsort(order)
    item_labels = labels[doc_starts][order]
    index = BlockMaxIndex(row_to_item[rows], terms, values, len(weights.vocabulary) + 1)

    items, cosines = index.top_of_each(rows, terms, values, neighbours + 1)
    not_self = items != row_to_item[:, None]
    vote_mask = not_self & (not_self.cumsum(axis=1) <= neighbours)
    coefs = _fit_platt_scaling(
        _compute_votes(item_labels[items], cosines * vote_mask), labels[doc_starts]
    )
    return ToxicityModel(
        weights, index, doc_ids[doc_starts][order], item_labels, neighbours, *coefs
    )


def _compute_votes(labels: np.ndarray, cosines: np.ndarray) -> np.ndarray:
    """Return the square root of the weighted fraction of toxic neighbours.

    The square root spreads out the small fractions typical of borderline cases.
    """
    weights = cosines**2
    return np.sqrt(
        (weights * labels).sum(axis=1) / (weights.sum(axis=1) + _DEFAULT_VOTE)
    )


def _deduplicate_examples(examples: DataFrame) -> DataFrame:
    """Keep one example per label and minimum shingle hash.

    Otherwise every word in a heavily duplicated text would appear significant.
    """

    def add_min_shingle(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches, _SLICE_BYTES):
            min_hashes = [
                hashes[:1].sum()
                for hashes in shingle_sets(batch["text"], _SHINGLE_WORDS)
            ]
            yield batch.append_column(
                "shingle", pa.array(np.array(min_hashes).view(np.int64))
            )

    return (
        examples.select(col("doc_id").cast("long"), "label", "text")
        .mapInArrow(
            add_min_shingle, "doc_id long, label int, text string, shingle long"
        )
        .groupBy("label", "shingle")
        .agg(F.min("doc_id").alias("doc_id"), min_by("text", "doc_id").alias("text"))
    )


def _select_significant_terms(
    examples: DataFrame, max_terms: int, min_precision: float
) -> pa.Array:
    """Select the terms that pass a likelihood-ratio test with multiple-testing correction."""

    def count_by_term(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches, _SLICE_BYTES):
            rows, terms, _, vocabulary, _ = count_terms(batch["text"])
            in_toxic_text = batch["label"].to_numpy()[rows] == 1
            n_toxic = np.bincount(terms[in_toxic_text], minlength=len(vocabulary))
            yield pa.record_batch(
                {"term": vocabulary, "toxic": n_toxic, "texts": np.bincount(terms)}
            )

    counts = examples.mapInArrow(count_by_term, "term string, toxic long, texts long")
    totals = materialize(
        counts.groupBy("term").sum().toDF(*counts.columns).filter("texts > 1")
    )
    n_toxic, n_texts = col("toxic"), col("texts")
    bins = (
        totals.groupBy(least(n_texts, lit(_MAX_TEXTS_BINNED)).alias("size"))
        .agg(
            count("*").alias("terms"),
            F.sum(n_toxic).alias("toxic"),
            F.sum(n_texts).alias("texts"),
        )
        .collect()
    )
    base_rate = sum(row.toxic for row in bins) / max(sum(row.texts for row in bins), 1)
    if base_rate in (0, 1):
        return pa.array([], pa.string())
    llr = sum(
        zeroifnull(observed * log(observed / (n_texts * rate)))
        for observed, rate in ((n_toxic, base_rate), (n_texts - n_toxic, 1 - base_rate))
    )
    candidates = totals.filter(n_toxic >= n_texts * max(min_precision, base_rate))
    threshold = log_likelihood_threshold(
        {row.size: row.terms for row in bins}, base_rate
    )
    top_terms = (
        candidates.filter(llr > threshold).orderBy(-llr, "term").limit(max_terms)
    )
    return pa.array([row.term for row in top_terms.collect()], pa.string())


def log_likelihood_threshold(
    terms_by_doc_freq: Mapping[int, int], base_rate: float
) -> float:
    """Return the log-likelihood ratio a term must exceed: the log of the number of testable terms.

    ``terms_by_doc_freq`` gives the number of terms at each document frequency in the examples. Most
    terms are too rare to pass even if all their examples were toxic, so they are excluded from the
    multiple-testing correction (Tarone, 1990).
    """

    def compute_threshold(min_doc_freq: int) -> float:
        n_tests = sum(
            n_terms
            for freq, n_terms in terms_by_doc_freq.items()
            if freq >= min_doc_freq
        )
        max_excluded_llr = (min_doc_freq - 1) * -math.log(base_rate)
        return max(math.log(n_tests), max_excluded_llr + 1e-9)

    return min(map(compute_threshold, range(1, max(terms_by_doc_freq) + 1)))


def _compute_idf(docs: DataFrame, vocabulary: pa.Array) -> np.ndarray:
    def count_by_term(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_texts = np.zeros(len(vocabulary), np.int64)
        for batch in rebatch_by_text_size(batches, _SLICE_BYTES):
            n_texts += np.bincount(
                count_terms(batch["text"], vocabulary).term, minlength=len(n_texts)
            )
        yield pa.record_batch(
            {"term": np.flatnonzero(n_texts), "texts": n_texts[n_texts > 0]}
        )

    counts = docs.select(null_to_empty("text").alias("text")).mapInArrow(
        count_by_term, "term long, texts long"
    )
    doc_freqs = np.zeros(len(vocabulary))
    for term, n_texts in materialize(
        counts.groupBy("term").agg(F.sum("texts"))
    ).collect():
        doc_freqs[term] = n_texts
    return 1 + np.log((1 + docs.count()) / (1 + doc_freqs))


def _vectorise(
    batches: Iterable[pa.RecordBatch], weights: TermWeights
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_size(batches, _SLICE_BYTES):
        rows, terms, values = weights.vectors(batch["text"])
        doc_columns = {name: batch[name].take(rows) for name in ("doc_id", "label")}
        yield pa.record_batch(doc_columns | {"term": terms, "weight": values})


def _fit_platt_scaling(votes: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit a logistic intercept and slope. Label smoothing keeps them finite on separable data."""
    n_toxic = labels.sum()
    targets = np.where(
        labels == 1, (n_toxic + 1) / (n_toxic + 2), 1 / (len(labels) - n_toxic + 2)
    )
    design = np.column_stack([np.ones(len(votes)), votes])
    coefs = np.zeros(2)
    for _ in range(50):
        fitted = _sigmoid(design @ coefs)
        hessian = design.T * (fitted * (1 - fitted)) @ design + 1e-3 * np.eye(2)
        step = np.linalg.solve(hessian, design.T @ (targets - fitted))
        coefs += step / max(np.abs(step).max() / _MAX_STEP_SIZE, 1)
    return float(coefs[0]), float(coefs[1])


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
