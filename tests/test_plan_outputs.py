"""Tests that the models and files saved by plans match the results they report."""

import json

import pytest
from pyspark.sql.functions import col

from tabflow.operators.classifier import Classifier
from tabflow.operators.metrics import evaluate
from tabflow.operators.split import Holdout
from tabflow.passengers import FEATURES
from tabflow.plans import other_tables, scoring, training
from tabflow.plans.common import load_labelled_passengers
from tests.support import pairwise_auc, read_csv_file


@pytest.fixture
def held_out(spark, awkward_dir):
    return load_labelled_passengers(spark, awkward_dir).where(
        Holdout().holds("passenger_id")
    )


def loss_of_saved_model(path, df):
    return (
        evaluate(Classifier.load(df.sparkSession, str(path)).score(df)).first().log_loss
    )


def test_saved_coefficients_match_reported_coefficients(spark, awkward_dir, tmp_path):
    reported = training.logistic_fit(spark, awkward_dir, str(tmp_path)).select(
        "term", "coefficient"
    )
    saved = Classifier.load(spark, str(tmp_path / "model")).coefficients
    assert saved.by_term(FEATURES.features) == dict(reported.collect())


def test_regularization_search_saves_best_model(spark, awkward_dir, held_out, tmp_path):
    results = training.regularization_search(spark, awkward_dir, str(tmp_path))
    best = results.where("is_best").first()
    assert loss_of_saved_model(tmp_path / "model", held_out) == pytest.approx(
        best.test_log_loss
    )


def test_saved_per_class_models_match_reported_loss(
    spark, awkward_dir, held_out, tmp_path
):
    results = training.per_class_models(spark, awkward_dir, str(tmp_path)).collect()
    assert len(results) == 3
    for pclass, *_, loss in results:
        class_df = held_out.where(col("pclass") == pclass)
        assert loss_of_saved_model(
            tmp_path / f"class-{pclass}", class_df
        ) == pytest.approx(loss)


def test_prediction_report_exports_single_csv_with_header(spark, awkward_dir, tmp_path):
    report = scoring.prediction_report(spark, awkward_dir, str(tmp_path))
    (file,) = (tmp_path / "report_csv").glob("*.csv")
    header, *records = read_csv_file(file)
    assert header == report.columns
    exported = sorted((int(record[0]), record[-1]) for record in records)
    assert exported == sorted(
        map(tuple, report.select("passenger_id", "probability").collect())
    )


def test_configured_training_reports_test_set_auc(spark, sample_dir, tmp_path):
    scores = other_tables.configured_training_job(spark, sample_dir, str(tmp_path))
    test_scores = scores.where("side = 'test'").toPandas()
    reported = json.loads((tmp_path / "model" / "_test_results.json").read_text())
    assert reported["rows"] == len(test_scores)
    assert reported["auc"] == pytest.approx(
        pairwise_auc(test_scores.probability, test_scores.label)
    )
