"""Walk-forward backtesting of periodic model retraining."""

from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, isnull, zeroifnull

from tabflow.execution import run_concurrently
from tabflow.functions.literals import array_literal, index_in
from tabflow.functions.numeric import finite_or_null, log_loss
from tabflow.operators.encoding import FeatureEncoder
from tabflow.operators.features import FeatureSpec
from tabflow.operators.joint_fit import Candidate, FeatureMapping, fit_jointly
from tabflow.operators.statistics import (
    merge_aggregates,
    aggregate_features,
    to_statistics,
)
from tabflow.sources.scratch import scratch_scope, stored
from tabflow.sources.tables import create_local_table

# Periods are fitted in batches of this size to bound the size of each query plan.
PERIODS_PER_FIT = 12


def backtest(raw_df: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Evaluate each period's usable rows with a model trained only on rows labelled before it.

    The input needs two date columns: ``period``, the start of the row's period, and ``known_in``,
    the start of the period in which its label became available. Rows where both are null are
    always available for training. Imputation values and vocabularies are refitted per period from
    aggregates computed once. All fits share one copy of the data and apply their own statistics.
    """
    spark, results = raw_df.sparkSession, []
    with scratch_scope(spark):
        history_df = stored(
            spec.narrow(raw_df.filter(spec.is_usable()), "period", "known_in")
        )
        aggregates_df, periods = run_concurrently(
            spark,
            lambda: stored(aggregate_features(history_df, spec, by=["known_in"])),
            history_df.select("period").dropna().distinct().collect,
        )
        starts = sorted(row.period for row in periods)
        for offset in range(0, len(starts), PERIODS_PER_FIT):
            results += _backtest_periods(
                history_df,
                aggregates_df,
                spec,
                starts[offset : offset + PERIODS_PER_FIT],
            )
    schema = "period date, train_rows bigint, test_rows bigint, test_log_loss double"
    return create_local_table(spark, results, schema)


def _filter_known_before(rows: DataFrame, start: date) -> DataFrame:
    return rows.filter(isnull("known_in") | (col("known_in") < start))


def _backtest_periods(
    history_df: DataFrame,
    aggregates_df: DataFrame,
    spec: FeatureSpec,
    starts: Sequence[date],
) -> list[tuple]:
    spark = history_df.sparkSession
    label = spec.numeric_label()

    def fit_encoder(start: date) -> FeatureEncoder:
        stats_df = to_statistics(
            merge_aggregates(_filter_known_before(aggregates_df, start)), spec
        )
        return FeatureEncoder.from_statistics(stats_df, spec)

    encoders = dict(
        zip(starts, run_concurrently(spark, *[partial(fit_encoder, s) for s in starts]))
    )
    train_df, features, mappings = _build_shared_encoding(
        _filter_known_before(history_df, starts[-1]), spec, encoders
    )
    first_train_period = zeroifnull(
        sum((col("known_in") >= start).cast("int") for start in starts)
    )
    candidates = {
        start: Candidate(range(index + 1), recodings=mappings[start])
        for index, start in enumerate(starts)
    }
    fit_results = fit_jointly(train_df, features, label, candidates, first_train_period)

    def evaluate_period(start: date) -> tuple:
        margin = fit_results[start].coefficients.margin(encoders[start].features)
        test_df = encoders[start].prepare(history_df.filter(col("period") == start))
        count, loss = test_df.agg(F.count("*"), avg(log_loss(margin, label))).first()
        return start, fit_results[start].rows, count, loss

    return run_concurrently(
        spark, *[partial(evaluate_period, start) for start in starts]
    )


def _build_shared_encoding(
    rows: DataFrame, spec: FeatureSpec, encoders: Mapping[date, FeatureEncoder]
) -> tuple[DataFrame, dict[str, Column], dict[date, dict[str, FeatureMapping]]]:
    """Build period-independent features and the mappings to each period's own encoding.

    Only vocabularies too large to fit in memory need one joined column per period.
    """
    features = {}
    mappings = {start: {} for start in encoders}
    for name in spec.features:
        categories = {
            value
            for encoder in encoders.values()
            for value in encoder.listed.get(name, ())
        }
        vocabulary = sorted(categories)
        if name in spec.categories:
            features[name] = index_in(
                array_literal(vocabulary, "array<string>"), spec.category(name)
            )
        else:
            features[name] = finite_or_null(spec.filled(name))
        for start, encoder in encoders.items():
            if name in encoder.means:
                mappings[start][name] = FeatureMapping(name, fill=encoder.means[name])
            elif name in encoder.listed:
                indices = {
                    value: index for index, value in enumerate(encoder.listed[name])
                }
                lookup = [
                    indices.get(value, len(indices)) for value in [*vocabulary, None]
                ]
                mappings[start][name] = FeatureMapping(name, table=lookup)
            elif name in spec.categories:
                mappings[start][name] = FeatureMapping(f"{name}_{start:%Y%m%d}")
    for start, encoder in encoders.items():
        renames = {
            index: f"{name}_{start:%Y%m%d}" for name, index in spec.categories.items()
        }
        rows = encoder.prepare(rows).withColumnsRenamed(renames)
    return rows, features, mappings
