"""Tests for classifier fitting, persistence and versioning."""

from dataclasses import replace
from datetime import datetime

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, isnull, lit, sequence, transform

from tabflow.operators import sizes
from tabflow.operators.classifier import Classifier, StoppingCriteria
from tabflow.operators.encoding import FeatureEncoder
from tabflow.operators.joint_fit import Candidate, fit_jointly
from tabflow.operators.metrics import evaluate
from tabflow.operators.portable import fit_portable_model
from tabflow.operators.registry import ModelHistory, ModelVersion
from tabflow.passengers import FEATURES
from tabflow.sources.tables import load_table, create_local_table
from tests.support import assert_rows, fit_reference_coefficients, probabilities

SCORE_COLUMNS = ["passenger_id", "margin", "probability", "prediction"]
# Use a fill value that requires escaping in both SQL and JSON.
SPEC = replace(FEATURES, constant_fills={"embarked": "it's \\"})


@pytest.fixture(scope="module")
def passengers(spark, awkward_dir):
    return load_table(spark, awkward_dir, "passengers")


@pytest.fixture(scope="module")
def bookings(spark, awkward_dir):
    return load_table(spark, awkward_dir, "bookings")


@pytest.fixture(scope="module")
def classifier(passengers):
    return Classifier.fit(passengers, SPEC)


def fit_one(spark, columns, labels, candidate=Candidate(), **options):
    schema = ", ".join(f"{name} double" for name in [*columns, "label"])
    df = create_local_table(
        spark, np.column_stack([*columns.values(), labels]).tolist(), schema
    )
    features = {name: col(name) for name in columns}
    return fit_jointly(
        df.coalesce(2), features, col("label"), {0: candidate}, **options
    )[0]


def test_portable_model_scores_match_classifier(
    passengers, bookings, classifier, tmp_path
):
    fit_portable_model(passengers, SPEC).write().overwrite().save(str(tmp_path))
    scored = PipelineModel.load(str(tmp_path)).transform(bookings)
    margin, probability = (
        vector_to_array(scored[c])[1] for c in ("rawPrediction", "probability")
    )
    expected = (
        classifier.score(bookings)
        .dropna(subset="margin")
        .select(SCORE_COLUMNS)
        .collect()
    )
    assert_rows(
        scored.select("passenger_id", margin, probability, "prediction"), expected
    )


def test_exact_auc_matches_unbinned_spark_ml_auc(passengers, classifier):
    scored = classifier.score(passengers.filter(SPEC.is_usable()))
    labelled = scored.withColumnRenamed("survived", "label")
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="margin", numBins=0)
    assert evaluate(labelled).first().auc == pytest.approx(
        evaluator.evaluate(labelled), abs=1e-12
    )


def test_scoring_preserves_input_rows_and_values(bookings, classifier):
    scored = classifier.score(bookings)
    assert_rows(scored.select(bookings.columns), bookings.collect())
    assert scored.filter(isnull("prediction") == SPEC.is_scorable()).isEmpty()


def test_save_overwrites_existing_model(spark, classifier, bookings, tmp_path):
    previous = replace(
        classifier, coefficients=replace(classifier.coefficients, intercept=9.0)
    )
    for model in (previous, classifier):
        model.save(spark, str(tmp_path))
    Classifier.load(spark, str(tmp_path)).save(spark, str(tmp_path))
    loaded = Classifier.load(spark, str(tmp_path))
    assert loaded.coefficients == classifier.coefficients
    assert_rows(loaded.score(bookings), classifier.score(bookings).collect())


def test_partially_saved_model_fails_to_load(spark, classifier, tmp_path):
    classifier.save(spark, str(tmp_path))
    classifier.encoder.save(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError, match="No complete classifier"):
        Classifier.load(spark, str(tmp_path))


def test_single_class_model_predicts_that_class(spark, passengers, tmp_path):
    survivors = passengers.filter(SPEC.is_scorable()).withColumn("survived", lit(1))
    Classifier.fit(survivors, SPEC).save(spark, str(tmp_path))
    scored = Classifier.load(spark, str(tmp_path)).score(survivors)
    metrics = evaluate(scored.withColumnRenamed("survived", "label")).first()
    assert (metrics.accuracy, metrics.log_loss, metrics.auc) == (1, 0, None)


def test_fit_raises_without_usable_rows(passengers):
    with pytest.raises(ValueError, match="no usable training rows"):
        Classifier.fit(passengers.withColumn("survived", lit(9)), SPEC)


def test_registry_entry_scores_match_classifier(spark, classifier, bookings):
    entry = ModelVersion(7, datetime(2024, 1, 1), classifier).to_entry(spark)
    expected = classifier.score(bookings).select(SCORE_COLUMNS).collect()
    current = ModelVersion.current(entry, FEATURES).classifier.score(bookings)
    as_of = ModelHistory.of(entry, FEATURES).score_as_of(bookings, "received_at")
    assert_rows(current.select(SCORE_COLUMNS), expected)
    assert_rows(as_of.select(SCORE_COLUMNS), expected)


def test_registry_entry_stores_large_vocabulary_in_full(
    spark, passengers, classifier, as_if_huge
):
    encoder = FeatureEncoder.fit(passengers, SPEC)
    version = ModelVersion(
        7, datetime(2024, 1, 1), replace(classifier, encoder=encoder)
    )
    assert "title" not in encoder.listed
    assert (
        version.to_entry(spark).first().title_vocab
        == classifier.encoder.listed["title"]
    )


def test_large_registry_vocabularies_are_joined_not_collected(
    spark, awkward_dir, bookings, monkeypatch, tmp_path
):
    monkeypatch.setattr(sizes, "MODEL_BYTES", 500)
    small_df = load_table(spark, awkward_dir, "saved_models")
    padding = transform(sequence(lit(1), lit(2_000)), lambda x: x.cast("string"))
    intercept = col("intercept") - 2_000 * col("weights")[7]
    large_df = small_df.withColumns(
        {"title_vocab": concat(padding, "title_vocab"), "intercept": intercept}
    )

    def select_margins(scored, *keys):
        return scored.select("booking_id", *keys, F.round("margin", 7))

    history = ModelHistory.of(large_df, FEATURES)
    current = ModelVersion.current(large_df, FEATURES)
    assert "title_vocab" not in history.schema.names
    assert "title" not in current.classifier.encoder.listed
    expected = select_margins(
        ModelHistory.of(small_df, FEATURES).score_with_each(bookings), "model_id"
    )
    assert_rows(
        select_margins(history.score_with_each(bookings), "model_id"),
        expected.collect(),
    )
    current.classifier.save(spark, str(tmp_path))
    reloaded = (
        Classifier.load(spark, str(tmp_path)).score(bookings).dropna(subset="margin")
    )
    latest = expected.filter(col("model_id") == current.model_id).drop("model_id")
    assert_rows(select_margins(reloaded), latest.collect())


def test_joint_fit_handles_extreme_scales_and_collinear_features(spark):
    rng = np.random.default_rng(3)
    a, b = rng.normal(size=(2, 400))
    labels = rng.random(400) < 1 / (1 + np.exp(a - b))
    columns = {
        "tiny": a * 1e-6,
        "huge": b * 1e9,
        "twin": b * 2e9,
        "zero": a * 0,
        "one": a * 0 + 1,
    }
    fitted = probabilities(
        fit_one(spark, columns, labels).terms, np.transpose([*columns.values()])
    )
    unscaled = np.column_stack([a, b])
    assert fitted == pytest.approx(
        probabilities(fit_reference_coefficients(unscaled, labels), unscaled)
    )


def test_joint_fit_on_separable_data_stops_at_max_iterations_and_warns(spark, caplog):
    values = np.array([-2.0, -1.0, 1.0, 3.0])
    estimate = fit_one(spark, {"x": values}, values > 0, budget=StoppingCriteria(4))
    assert (estimate.iterations, estimate.converged) == (4, False)
    assert "did not converge in 4 passes" in caplog.text
    assert (
        (probabilities(estimate.terms, values[:, None]) > 0.5) == (values > 0)
    ).all()


def test_sample_weights_are_equivalent_to_repeated_rows(spark):
    values, labels, weights = np.array([[1.0, 2, 3, 4], [0, 1, 0, 1], [3, 1, 2, 5]])
    columns = {"x": values, "copies": weights}
    candidate = Candidate(dropped=["copies"])
    estimate = fit_one(spark, columns, labels, candidate, weight=col("copies"))
    indices = np.repeat(np.arange(4), weights.astype(int))
    assert (estimate.rows, estimate.converged) == (11, True)
    assert estimate.terms[:2] == pytest.approx(
        fit_reference_coefficients(values[indices, None], labels[indices])
    )


def test_joint_fit_rejects_missing_feature_values(spark):
    with pytest.raises(ValueError, match="missing, infinite or too large"):
        fit_one(spark, {"x": np.array([1.0, np.nan])}, [0, 1])
