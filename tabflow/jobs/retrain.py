"""Retrain on newly labelled bookings and promote the challenger if it beats the current model."""

from dataclasses import dataclass
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    isnull,
    sqrt,
    stddev,
    to_date,
    try_divide,
)

from tabflow.execution import run_concurrently
from tabflow.functions.generators import stack_columns
from tabflow.functions.numeric import log_loss
from tabflow.functions.windows import exclusive_running_sum
from tabflow.operators.classifier import Classifier, StoppingCriteria
from tabflow.operators.joins import join_lookup
from tabflow.operators.metrics import evaluate
from tabflow.operators.registry import ModelVersion
from tabflow.passengers import FEATURES, booked_features
from tabflow.sources.scratch import scratch_scope, stored
from tabflow.sources.tables import create_local_table, write_table

_ROLES = ("current", "challenger")


@dataclass(frozen=True)
class PromotionRule:
    """Criteria for promoting a challenger over the current model.

    Both models are evaluated on the most recent days of outcomes, covering ``recent_share`` of all
    labelled bookings. To avoid promoting on noise, the challenger must improve log loss by more
    than ``standard_errors`` standard errors of the paired difference. Its AUC may be at most
    ``auc_allowance`` below the current model's.
    """

    recent_share: float = 0.2
    standard_errors: float = 2.0
    auc_allowance: float = 0.005


def retrain_and_promote(
    passengers: DataFrame,
    bookings: DataFrame,
    outcomes: DataFrame,
    registry: DataFrame,
    publish_path: str,
    rule: PromotionRule = PromotionRule(),
) -> DataFrame:
    """Fit a challenger and append it to ``publish_path`` if it beats the current model.

    ``publish_path`` is normally the registry directory. Returns one row per ``role`` with its
    metrics on the recent outcomes. ``is_live`` flags the model that serves after this run; a
    rejected challenger has a null ``model_id``.
    """
    with scratch_scope(passengers.sparkSession):
        current = ModelVersion.current(registry, FEATURES)
        train_df, recent_df = _split_train_and_recent(
            passengers, bookings, outcomes, rule.recent_share
        )
        challenger = Classifier.fit(
            train_df, FEATURES, StoppingCriteria(max_iterations=100)
        )
        return _promote_if_better(current, challenger, recent_df, publish_path, rule)


def _promote_if_better(
    current: ModelVersion,
    challenger: Classifier,
    recent_df: DataFrame,
    publish_path: str,
    rule: PromotionRule,
) -> DataFrame:
    spark = recent_df.sparkSession
    scored_df = recent_df.withColumn("label", col(FEATURES.label))
    for role, classifier in zip(_ROLES, (current.classifier, challenger)):
        scored_df = classifier.encoder.prepare(scored_df).withColumn(
            role, classifier.margin()
        )
    margins = {role: col(role) for role in _ROLES}
    stacked_df = scored_df.select("label", stack_columns(margins, "role", "margin"))
    current_loss, challenger_loss = (
        log_loss(margin, col("label")) for margin in margins.values()
    )
    gain = current_loss - challenger_loss
    metrics, (mean_gain, gain_std_error) = run_concurrently(
        spark,
        evaluate(stacked_df, ["role"]).collect,
        scored_df.agg(avg(gain), try_divide(stddev(gain), sqrt(count(gain)))).first,
    )
    old_metrics, new_metrics = sorted(metrics, key=lambda row: _ROLES.index(row.role))

    promoted = (
        new_metrics.auc is not None
        and new_metrics.auc >= old_metrics.auc - rule.auc_allowance
        and mean_gain > rule.standard_errors * gain_std_error
    )
    new_id = current.model_id + 1 if promoted else None
    if promoted:
        version = ModelVersion(
            new_id, datetime.now(UTC).replace(tzinfo=None), challenger
        )
        write_table(version.to_entry(spark), publish_path, mode="append")

    def get_metrics(row: Row) -> tuple:
        return row.rows, row.log_loss, row.auc, row.accuracy

    train_rows = challenger.coefficients.train_rows
    return create_local_table(
        spark,
        [
            (
                "current",
                current.model_id,
                not promoted,
                None,
                *get_metrics(old_metrics),
                None,
                None,
            ),
            (
                "challenger",
                new_id,
                promoted,
                train_rows,
                *get_metrics(new_metrics),
                mean_gain,
                gain_std_error,
            ),
        ],
        "role string, model_id bigint, is_live boolean, train_rows bigint, test_rows bigint,"
        " test_log_loss double, test_auc double, test_accuracy double, loss_gain double,"
        " loss_gain_error double",
    )


def _split_train_and_recent(
    passengers: DataFrame, bookings: DataFrame, outcomes: DataFrame, recent_share: float
) -> tuple[DataFrame, DataFrame]:
    """Split by report date, keeping test passengers out of the training rows from both tables."""
    key = FEATURES.key
    features_df = booked_features(bookings, outcomes).withColumn(
        "day", to_date("reported_at")
    )
    labelled_df = stored(
        FEATURES.narrow(features_df.filter(FEATURES.is_usable()), "day")
    )
    is_recent = col("day") >= _find_recent_cutoff(labelled_df, recent_share)
    recent_df = labelled_df.filter(is_recent)
    earlier_df = labelled_df.filter(~is_recent).drop("day")

    usable_df = FEATURES.narrow(passengers.filter(FEATURES.is_usable()))
    train_df = (
        join_lookup(usable_df, recent_df.select(key, "day"), [key])
        .filter(isnull("day"))
        .drop("day")
    )
    return train_df.unionByName(earlier_df), recent_df


def _find_recent_cutoff(labelled_df: DataFrame, recent_share: float) -> date:
    """Return the first holdout date. The unpartitioned windows process only one row per day."""
    daily_counts_df = labelled_df.groupBy("day").count()
    later_count = exclusive_running_sum("count", [], [desc("day")])
    later_share = later_count / F.sum("count").over(Window.partitionBy())
    recent_days_df = daily_counts_df.withColumn("share", later_share).filter(
        col("share") < recent_share
    )
    cutoff_date = recent_days_df.agg(F.min("day")).first()[0]
    if cutoff_date is None:
        raise ValueError("Cannot compare models: no booking has a usable outcome yet")
    return cutoff_date
