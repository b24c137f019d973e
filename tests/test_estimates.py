"""Tests that approximate and randomized results stay within their documented error bounds."""

import math

import numpy as np
import pytest

from tabflow.plans import evaluation, evaluation_sql, exploration, quality
from tabflow.plans.shared_sql import TITLE
from tests.support import (
    assert_rows,
    database,
    pair_outcomes,
    run_duckdb_query,
    settings,
)


def test_binned_auc_is_within_tolerance_of_exact_auc(spark, data_dir):
    exact = run_duckdb_query(data_dir, evaluation_sql.AUC_PER_MODEL).sort_values(
        "model_id"
    )
    binned = evaluation.binned_auc(spark, data_dir).toPandas().sort_values("model_id")
    assert binned.model_id.tolist() == exact.model_id.tolist()
    assert binned.row_count.tolist() == (exact.positives + exact.negatives).tolist()
    assert binned.approx_auc.tolist() == pytest.approx(exact.auc.tolist(), abs=0.001)


def test_auc_interval_matches_pairwise_reference(spark, data_dir):
    rows = run_duckdb_query(data_dir, evaluation_sql.SCORED_BY_CURRENT)
    pairs = pair_outcomes(rows.margin, rows.survived)
    placements = [pairs.mean(axis=axis, dtype=float) for axis in (0, 1)]
    std_err = math.sqrt(sum(values.var(ddof=1) / len(values) for values in placements))
    auc = placements[0].mean()
    (interval,) = evaluation.auc_confidence_interval(spark, data_dir).collect()
    assert tuple(interval) == pytest.approx(
        (auc, auc - 1.959964 * std_err, auc + 1.959964 * std_err)
    )


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    estimates = quality.approx_cardinality(spark, data_dir).collect()
    assert len(estimates) == 7
    for name, non_null_count, estimate in estimates:
        expr = TITLE if name == "title" else name
        sql = f"SELECT count({expr}), count(DISTINCT {expr}) FROM passengers"
        expected_non_null, expected_distinct = (
            database(data_dir).execute(sql).fetchall()[0]
        )
        assert non_null_count == expected_non_null
        assert estimate == pytest.approx(expected_distinct, rel=0.05)


def test_quantiles_are_observed_values_within_rank_error(spark, data_dir):
    sql = """
        SELECT pclass, feature, list(value ORDER BY value)
        FROM (UNPIVOT passengers ON age, fare INTO NAME feature VALUE value)
        WHERE isfinite(value) GROUP BY ALL"""
    groups = {row[:2]: row[2] for row in database(data_dir).execute(sql).fetchall()}
    estimates = quality.approx_feature_quantiles(spark, data_dir).collect()
    assert len(estimates) == 5 * len(groups)
    for pclass, feature, percentile, count, value in estimates:
        values = np.array(groups[pclass, feature])
        ranks = np.flatnonzero(values == value) + 1
        assert count == len(values)
        assert np.abs(ranks - count * percentile / 100).min() <= 0.001 * count + 1


def test_random_split_is_complete_unbiased_and_deterministic(spark, data_dir):
    split_df = exploration.train_test_split(spark, data_dir)
    source = (
        database(data_dir)
        .execute("SELECT passenger_id, survived FROM passengers")
        .fetchall()
    )
    assert_rows(split_df.drop("side"), source)

    rows = split_df.toPandas()
    lower_half = rows[rows.passenger_id <= rows.passenger_id.median()]
    for group in (rows, rows[rows.survived == 0], rows[rows.survived == 1], lower_half):
        assert abs((group.side == "test").sum() - 0.2 * len(group)) <= 2 * math.sqrt(
            len(group)
        )

    with settings(spark, {"spark.sql.files.maxPartitionBytes": "16k"}):
        small_partition_rows = exploration.train_test_split(spark, data_dir).collect()
    assert_rows(split_df, small_partition_rows)
