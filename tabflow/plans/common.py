"""Shared plan helpers for loading models and labelled data and resolving output directories."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tabflow.operators.registry import ModelHistory, ModelVersion
from tabflow.passengers import FEATURES
from tabflow.sources.scratch import new_scratch_path
from tabflow.sources.tables import load_table


def load_current_model(spark: SparkSession, data_dir: str) -> ModelVersion:
    """Load the saved model with the highest id."""
    return ModelVersion.current(load_table(spark, data_dir, "saved_models"), FEATURES)


def saved_models(spark: SparkSession, data_dir: str) -> ModelHistory:
    """Load all saved model versions."""
    return ModelHistory.of(load_table(spark, data_dir, "saved_models"), FEATURES)


def load_labelled_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the passengers that can be scored and have a valid ``label``."""
    usable_df = load_table(spark, data_dir, "passengers").filter(FEATURES.is_usable())
    return usable_df.withColumn("label", col(FEATURES.label))


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if provided, otherwise a new scratch path."""
    return output_dir or new_scratch_path(spark, "report")
