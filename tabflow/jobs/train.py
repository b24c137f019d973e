"""Fit a classifier on the training split, evaluate it on the test split, and save it."""

import logging
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tabflow.dataset import Dataset
from tabflow.execution import cached, run_concurrently
from tabflow.functions.numeric import sigmoid
from tabflow.functions.text import format_probabilities
from tabflow.jobs.preprocess import encoder_path
from tabflow.operators.classifier import Classifier, fit_regression
from tabflow.operators.encoding import (
    FeatureEncoder,
    estimate_model_row_bytes,
    model_table,
)
from tabflow.operators.joins import salted_join
from tabflow.operators.metrics import evaluate
from tabflow.operators.portable import build_portable_model
from tabflow.operators.sizes import (
    ModelTooLargeError,
    limit_partition_size,
    measure_partitions,
)
from tabflow.operators.split import SPLIT_COL
from tabflow.passengers import DATASET
from tabflow.schema import require_columns, verbatim
from tabflow.sources.files import write_json
from tabflow.sources.scratch import scratch_scope
from tabflow.sources.tables import read_table, replace_table

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TrainingResult:
    """Training job output. ``auc`` is exact, and ``None`` unless the test set has both classes."""

    classifier: Classifier
    predictions: DataFrame
    test_rows: int
    auc: float | None


def train(
    spark: SparkSession,
    model_table_path: str,
    input_path: str,
    model_path: str,
    predictions_path: str,
    dataset: Dataset = DATASET,
) -> TrainingResult:
    """Train on a stored model table and write holdout predictions with their raw columns.

    The model is saved with the table's statistics, so it can score raw rows directly, and is also
    exported as a standard Spark ML model (``portable_path``). ``dataset`` must match the one used
    to build the table.
    """
    table = read_table(spark, model_table_path)
    required_cols = [dataset.spec.key, "features", "label"]
    require_columns(
        table,
        required_cols if dataset.split == "key" else [*required_cols, SPLIT_COL],
        model_table_path,
    )
    encoder = FeatureEncoder.load(spark, encoder_path(model_table_path))
    with scratch_scope(spark), cached(
        _read_raw_test_rows(spark, input_path, dataset)
    ) as raw_test_df:
        # The count materializes the cache, so the CSV is parsed concurrently with the fit.
        fit_and_test = partial(_fit_and_test, table, encoder, dataset)
        fit_result, _ = run_concurrently(spark, fit_and_test, raw_test_df.count)
        with cached(fit_result.tested):
            # Planning the join materializes the cache, so concurrent readers don't each compute it.
            report_df = _build_holdout_report(fit_result, raw_test_df, dataset)
            return _finalize_training(
                fit_result, report_df, model_path, predictions_path
            )


def train_and_score(
    raw_df: DataFrame, dataset: Dataset, model_path: str, predictions_path: str
) -> TrainingResult:
    """Train directly on raw data and score every row, including unlabelled rows.

    The ``side`` column holds each prediction's split: train, test or unlabelled.
    """
    spec = dataset.spec
    is_labelled = spec.is_labelled()
    with cached(dataset.narrow(raw_df)) as projected_df:
        encoder = dataset.fit_encoder(projected_df)
        fit_result = _fit_and_test(
            model_table(encoder.transform(projected_df), spec), encoder, dataset
        )
        predictions_df = fit_result.classifier.score(projected_df).select(
            spec.key,
            when(is_labelled, spec.numeric_label()).alias("label"),
            when(is_labelled, dataset.side()).otherwise("unlabelled").alias("side"),
            "probability",
            "prediction",
        )
        return _finalize_training(
            fit_result, predictions_df, model_path, predictions_path
        )


def audit_training_rows(
    raw_df: DataFrame, dataset: Dataset, classifier: Classifier
) -> DataFrame:
    """Annotate raw rows with their split and encoded features to audit the model's inputs.

    Adds ``side``, a ``<column>_filled`` per mean-imputed column, the category indices and, for
    usable test rows, ``probability``.
    """
    spec = dataset.spec
    features = dict(zip(spec.features, classifier.encoder.features))
    aliases = {name: f"{name}_filled" for name in spec.mean_fills} | dict(
        spec.categories
    )
    is_test_row = (col(SPLIT_COL) == "test") & spec.is_usable()
    return classifier.encoder.prepare(dataset.with_sides(raw_df)).select(
        *map(verbatim, raw_df.columns),
        col(SPLIT_COL).alias("side"),
        *[
            features[name].alias(alias)
            for name, alias in aliases.items()
            if name in features
        ],
        when(is_test_row, sigmoid(classifier.margin())).alias("probability"),
    )


def portable_path(model_path: str) -> str:
    """Return the path of the model's Spark ML export, for use with ``PipelineModel.load``."""
    return f"{model_path}/_portable/model"


def enrich_predictions(
    scored_df: DataFrame, raw_df: DataFrame, join_key: str
) -> DataFrame:
    """Left join scored rows to all raw rows with the same key.

    Returns the raw columns, ``prediction``, and ``probability`` formatted as ``[p0,p1]``.
    """
    joined_df = salted_join(
        scored_df.select(join_key, "prediction", "probability"), raw_df, [join_key]
    )
    return _format_report(joined_df, raw_df)


class _FitResult(NamedTuple):
    classifier: Classifier
    regression: LogisticRegressionModel
    tested: DataFrame


def _read_raw_test_rows(
    spark: SparkSession, input_path: str, dataset: Dataset
) -> DataFrame:
    spec = dataset.spec
    raw_df = dataset.read(spark, input_path)
    require_columns(raw_df, [spec.key, spec.label, *spec.inputs], input_path)
    return dataset.with_sides(raw_df).filter(col(SPLIT_COL) == "test").drop(SPLIT_COL)


def _build_holdout_report(
    fit_result: _FitResult, raw_test_df: DataFrame, dataset: Dataset
) -> DataFrame:
    """Join predictions to raw rows for a key-based split; otherwise score raw rows directly."""
    if dataset.split == "key":
        return enrich_predictions(fit_result.tested, raw_test_df, dataset.spec.key)
    return _format_report(
        fit_result.classifier.score(raw_test_df.filter(dataset.spec.is_usable())),
        raw_test_df,
    )


def _format_report(scored_df: DataFrame, raw_df: DataFrame) -> DataFrame:
    probability = format_probabilities(col("probability")).alias("probability")
    return scored_df.select(*map(verbatim, raw_df.columns), "prediction", probability)


def _fit_and_test(
    table: DataFrame, encoder: FeatureEncoder, dataset: Dataset
) -> _FitResult:
    split_df = table.withColumn(SPLIT_COL, dataset.side())
    split_filters = [col(SPLIT_COL) == split for split in ("train", "test")]
    train_df, test_df = (
        split_df.filter(condition).drop(SPLIT_COL) for condition in split_filters
    )
    train_sizes, test_sizes = measure_partitions(split_df, *split_filters)
    regression, coefficients = fit_regression(train_df, dataset.budget, train_sizes)
    test_df, _ = limit_partition_size(
        test_df, estimate_model_row_bytes(table), test_sizes
    )
    return _FitResult(
        Classifier(encoder, coefficients),
        regression,
        coefficients.score_vectors(test_df),
    )


def _finalize_training(
    fit_result: _FitResult,
    predictions_df: DataFrame,
    model_path: str,
    predictions_path: str,
) -> TrainingResult:
    spark = fit_result.tested.sparkSession
    written_df, metrics, _ = run_concurrently(
        spark,
        lambda: replace_table(predictions_df, predictions_path),
        lambda: evaluate(fit_result.tested).first(),
        lambda: _save_model(spark, fit_result, model_path),
    )
    write_json(spark, f"{model_path}/_test_results.json", metrics.asDict())
    _log.info("AUC on %d held-out rows: %s", metrics["rows"], metrics["auc"])
    return TrainingResult(
        fit_result.classifier, written_df, metrics["rows"], metrics["auc"]
    )


def _save_model(spark: SparkSession, fit_result: _FitResult, model_path: str) -> None:
    fit_result.classifier.save(spark, model_path)
    try:
        build_portable_model(fit_result.classifier.encoder, fit_result.regression).save(
            portable_path(model_path)
        )
    except ModelTooLargeError as error:
        _log.warning("The model has no Spark ML copy: %s", error)
