"""Exploratory analysis of the passenger data: train/test splits, survival rates and correlations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, coalesce, col, count, when

from tabflow.functions.numeric import finite_or_null
from tabflow.functions.text import blank_to_null
from tabflow.operators.encoding import FeatureEncoder
from tabflow.operators.profile import compute_correlations, compute_label_rates
from tabflow.operators.split import Holdout, file_position, count_group_leakage
from tabflow.passengers import FEATURES
from tabflow.sources.tables import load_table


def train_test_split(
    spark: SparkSession, data_dir: str, holdout: Holdout = Holdout()
) -> DataFrame:
    """Assign each row independently to the training or test set.

    ``holdout.split_by_key(passengers, file_position())`` returns the same split as two DataFrames.
    """
    split = holdout.side(file_position()).alias("side")
    return load_table(spark, data_dir, "passengers").select(
        "passenger_id", "survived", split
    )


def keyed_split(
    spark: SparkSession,
    data_dir: str,
    key: str = "ticket",
    holdout: Holdout = Holdout(),
) -> DataFrame:
    """Assign rows sharing ``key`` to the same split, using ``passenger_id`` if the key is missing."""
    fallback_key = col("passenger_id").cast("string")
    group_key = coalesce(blank_to_null(col(key).cast("string")), fallback_key)
    passengers = load_table(spark, data_dir, "passengers")
    return passengers.select("passenger_id", key, holdout.side(group_key).alias("side"))


def split_balance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the id-based training and test sets, and count rows whose ticket appears in both."""
    passengers = load_table(spark, data_dir, "passengers")
    split_df = passengers.withColumn("side", Holdout().side("passenger_id"))
    label = when(FEATURES.is_labelled(), col("survived"))
    balance_df = split_df.groupBy("side").agg(
        count("*").alias("row_count"),
        count(label).alias("labelled_rows"),
        avg(label).alias("survival_rate"),
        avg(finite_or_null(col("age"))).alias("mean_age"),
        avg(finite_or_null(col("fare"))).alias("mean_fare"),
    )
    leakage_df = count_group_leakage(split_df, blank_to_null(col("ticket")))
    return balance_df.join(
        leakage_df.withColumnRenamed("shared_rows", "shared_ticket_rows"), "side"
    )


def survival_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute survival rates by class, sex, port and title, individually and in every combination."""
    labelled_df = load_table(spark, data_dir, "passengers").filter(
        FEATURES.is_labelled()
    )
    features_df = FEATURES.extract(labelled_df).withColumn(
        "embarked", FEATURES.filled("embarked")
    )
    rates_df = compute_label_rates(
        features_df, "survived", ["pclass", "sex", "embarked", "title"]
    )
    return rates_df.withColumnsRenamed(
        {"positives": "survivors", "rate": "survival_rate"}
    )


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations among the encoded features and the label."""
    passengers = load_table(spark, data_dir, "passengers")
    encoder = FeatureEncoder.fit(passengers, FEATURES)
    variables = dict(zip(FEATURES.features, encoder.features), survived=col("survived"))
    usable_df = encoder.prepare(passengers.filter(FEATURES.is_usable()))
    return compute_correlations(
        usable_df.select([variables[name].alias(name) for name in sorted(variables)])
    )
