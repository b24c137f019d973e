"""Model performance and drift monitoring on the booking feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, isnotnull, to_date

from tabflow.functions.dates import month_start
from tabflow.operators.metrics import evaluate
from tabflow.operators.monitoring import (
    equal_width_bin,
    compute_psi,
    find_unknown_categories,
)
from tabflow.passengers import FEATURES, booked_passengers
from tabflow.plans.common import load_current_model, saved_models
from tabflow.sources.tables import load_table


def live_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the current model's accuracy and AUC per booking month from the outcomes to date."""
    classifier = load_current_model(spark, data_dir).classifier
    scored_df = classifier.score(load_table(spark, data_dir, "bookings"))
    margins_df = scored_df.select("passenger_id", "booking_id", "booked_at", "margin")
    latest_df = booked_passengers(margins_df, load_table(spark, data_dir, "outcomes"))
    monthly_df = latest_df.filter(isnotnull("margin")).select(
        month_start("booked_at").alias("month_start"),
        "margin",
        col("survived").alias("label"),
    )
    return evaluate(monthly_df, ["month_start"]).select(
        "month_start",
        col("rows").alias("scored_rows"),
        (col("positives") + col("negatives")).alias("labelled_rows"),
        "accuracy",
        "auc",
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the PSI of each feature per booking month, using the passenger table as the baseline."""
    bin_exprs = {
        name: equal_width_bin(col(name), width=10, last=10) for name in ("age", "fare")
    }
    passengers = FEATURES.extract(
        load_table(spark, data_dir, "passengers")
    ).withColumns(bin_exprs)
    bookings = FEATURES.extract(load_table(spark, data_dir, "bookings")).withColumns(
        bin_exprs
    )
    month = month_start("booked_at").alias("month_start")
    deduplicated_df = bookings.select(
        "booking_id", month, *FEATURES.features
    ).distinct()
    return compute_psi(passengers, deduplicated_df, "month_start", FEATURES.features)


def unseen_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report booking categories that the current model maps to its out-of-vocabulary index."""
    encoder = load_current_model(spark, data_dir).classifier.encoder
    unknown_df = find_unknown_categories(
        load_table(spark, data_dir, "bookings"), encoder
    )
    return unknown_df.groupBy("feature", "category").agg(
        count_distinct("booking_id").alias("booking_count"),
        count_distinct("passenger_id").alias("passenger_count"),
        F.min(to_date("booked_at")).alias("first_day"),
    )


def model_version_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report booking prediction flips and probability changes between consecutive model versions."""
    bookings = load_table(spark, data_dir, "bookings")
    return saved_models(spark, data_dir).changes(bookings, "booking_id")
