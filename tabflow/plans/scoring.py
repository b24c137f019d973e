"""Score passengers and bookings with saved models."""

from datetime import datetime
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from tabflow.functions.numeric import predicted_class
from tabflow.functions.text import blank_to_null
from tabflow.jobs.score import (
    read_predictions,
    report_predictions,
    score_received,
    score_table,
)
from tabflow.jobs.train import enrich_predictions
from tabflow.operators.monitoring import top_feature_contributions
from tabflow.operators.ordering import add_group_stats
from tabflow.operators.split import Holdout
from tabflow.passengers import FEATURES
from tabflow.plans.common import load_current_model, resolve_output_dir, saved_models
from tabflow.sources.scratch import stored
from tabflow.sources.tables import load_table


def logistic_score(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the current model's margin, probabilities and prediction for each passenger."""
    passengers = load_table(spark, data_dir, "passengers")
    model = load_current_model(spark, data_dir)
    base_dir = resolve_output_dir(spark, output_dir)
    return score_table(passengers, model, f"{base_dir}/scored", f"{base_dir}/set_aside")


def held_out_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join one prediction per holdout passenger to all of that passenger's raw rows.

    The prediction is based on the current model's mean probability over their usable rows.
    """
    holdout_df = load_table(spark, data_dir, "passengers").filter(
        Holdout().holds("passenger_id")
    )
    scored_df = load_current_model(spark, data_dir).classifier.score(
        holdout_df.filter(FEATURES.is_usable())
    )
    avg_scores_df = scored_df.groupBy("passenger_id").agg(
        avg("probability").alias("probability")
    )
    predictions_df = avg_scores_df.withColumn(
        "prediction", predicted_class(col("probability"))
    )
    return enrich_predictions(stored(predictions_df), holdout_df, "passenger_id")


def prediction_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and export each booked passenger's record with its prediction and known outcome."""
    base_dir = resolve_output_dir(spark, output_dir)
    return report_predictions(
        load_table(spark, data_dir, "bookings"),
        load_table(spark, data_dir, "outcomes"),
        load_current_model(spark, data_dir).classifier,
        report_path=f"{base_dir}/report",
        csv_path=f"{base_dir}/report_csv",
    )


def incremental_scoring(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, runs: int = 3
) -> DataFrame:
    """Backfill the predictions table in batches by arrival time, then rerun the first batch."""
    bookings = load_table(spark, data_dir, "bookings")
    classifier = load_current_model(spark, data_dir).classifier
    path = f"{resolve_output_dir(spark, output_dir)}/predictions"
    time_ranges = _arrival_ranges(bookings, runs)
    for start, end in [*time_ranges, time_ranges[0]]:
        score_received(bookings, classifier, path, start, end)
    return read_predictions(spark, path).select(
        "booking_id", "passenger_id", "booked_day", "probability", "prediction"
    )


def point_in_time_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each booking with the latest model as of its arrival time."""
    bookings = load_table(spark, data_dir, "bookings")
    scored_df = saved_models(spark, data_dir).score_as_of(bookings, "received_at")
    columns = ["booking_id", "passenger_id", "model_id", "probability", "prediction"]
    return scored_df.select(columns).distinct()


def score_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each booking's top three feature contributions relative to the average booking."""
    bookings = load_table(spark, data_dir, "bookings")
    return top_feature_contributions(
        bookings, load_current_model(spark, data_dir).classifier, "booking_id", top=3
    )


def ticket_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score passengers and add party size, expected survivors and rank, grouping by ticket."""
    passengers = load_table(spark, data_dir, "passengers").filter(
        FEATURES.is_scorable()
    )
    scored_df = load_current_model(spark, data_dir).classifier.score(passengers)
    party_key = blank_to_null(col("ticket")).alias("party")
    members_df = scored_df.select(
        "passenger_id", "ticket", party_key, "margin", "probability"
    )
    return add_group_stats(
        members_df, "party", score="margin", value="probability"
    ).select(
        "passenger_id",
        "ticket",
        "probability",
        col("group_size").alias("party_size"),
        col("group_total").alias("expected_survivors"),
        col("group_rank").alias("party_rank"),
    )


def _arrival_ranges(
    bookings: DataFrame, runs: int
) -> list[tuple[datetime, datetime | None]]:
    min_ts, max_ts = bookings.agg(F.min("received_at"), F.max("received_at")).first()
    if min_ts is None:
        return [(datetime.min, None)]
    start_times = [min_ts + (max_ts - min_ts) // runs * run for run in range(runs)]
    return list(pairwise([*start_times, None]))
