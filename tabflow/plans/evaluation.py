"""Evaluation of the saved models on the labelled passenger data."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tabflow.functions.generators import stack_columns
from tabflow.operators import metrics
from tabflow.plans.common import (
    load_current_model,
    load_labelled_passengers,
    saved_models,
)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact area under the ROC curve for each saved model."""
    results_df = _evaluate_all_models(spark, data_dir, metrics.evaluate)
    return results_df.select("model_id", "positives", "negatives", "auc")


def binned_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each saved model's AUC to within 0.001 using 1,000 bins, as a cheap routine check."""
    results_df = _evaluate_all_models(spark, data_dir, metrics.binned_auc)
    return results_df.withColumnsRenamed({"rows": "row_count", "auc": "approx_auc"})


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix, accuracy, F1 and log loss for each saved model."""
    return _evaluate_all_models(spark, data_dir, metrics.confusion)


def calibration_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and observed survival rates in ten probability bins for each saved model."""
    scored_df = saved_models(spark, data_dir).score_with_each(
        load_labelled_passengers(spark, data_dir)
    )
    return metrics.calibration(scored_df, ["model_id"], bins=10)


def auc_confidence_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the current model's AUC with a 95% confidence interval to tell changes from noise."""
    return metrics.auc_interval(
        _score_with_current_model(spark, data_dir), confidence=0.95
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the current model's TPR, FPR and precision at thresholds in 1% increments."""
    curve_df = metrics.threshold_curve(
        _score_with_current_model(spark, data_dir), steps=100
    )
    return curve_df.withColumnRenamed("step", "threshold_pct")


def best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current model's F1-optimal threshold and its average precision."""
    return metrics.best_cut(_score_with_current_model(spark, data_dir))


def decile_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute survivor counts, cumulative gains and lift per score decile for the current model."""
    column_mapping = {"tier": "decile", "rows": "row_count", "positives": "survivors"}
    return metrics.gains(
        _score_with_current_model(spark, data_dir), tiers=10
    ).withColumnsRenamed(column_mapping)


def segment_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the current model's accuracy and AUC for each sex, travel class and port."""
    dimensions = {
        name: col(name).cast("string") for name in ("sex", "pclass", "embarked")
    }
    group_cols = ["dimension", "segment"]
    segments_df = _score_with_current_model(spark, data_dir).select(
        "*", stack_columns(dimensions, *group_cols)
    )
    return metrics.evaluate(segments_df, group_cols).select(
        *group_cols, col("rows").alias("row_count"), "predicted_rate", "accuracy", "auc"
    )


def worst_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current model's 100 most confident misclassifications per label for review."""
    scored_df = _score_with_current_model(spark, data_dir)
    misclassified_df = metrics.top_misclassifications(
        scored_df, "passenger_id", top=100
    )
    return misclassified_df.withColumnRenamed("label", "survived")


def _score_with_current_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_current_model(spark, data_dir).classifier.score(
        load_labelled_passengers(spark, data_dir)
    )


def _evaluate_all_models(
    spark: SparkSession,
    data_dir: str,
    measure: Callable[[DataFrame, list[str]], DataFrame],
) -> DataFrame:
    models = saved_models(spark, data_dir)
    scored_df = models.score_with_each(load_labelled_passengers(spark, data_dir))
    return models.for_every_version(measure(scored_df, ["model_id"]))
