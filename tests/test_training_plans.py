"""Tests that training plans match a brute-force NumPy reference fit on the same rows."""

import hashlib
from unittest.mock import patch

import numpy as np
import pytest

from tabflow.operators import backtest
from tabflow.passengers import FEATURES
from tabflow.plans import other_tables, training
from tabflow.plans.shared_sql import (
    BOOKED_PASSENGERS,
    DISTINCT_BOOKINGS,
    RAW_COLUMNS,
    SCORABLE,
    USABLE,
    encoded,
    with_category_index,
    impute_mean,
    side,
)
from tests.support import (
    assert_rows,
    fit_reference_coefficients,
    margins,
    mean_log_loss,
    pairwise_auc,
    probabilities,
    run_duckdb_query,
)

TERMS = ["intercept", *FEATURES.features]


@pytest.fixture
def usable(data_dir):
    df = run_duckdb_query(
        data_dir, f"SELECT * FROM {encoded('passengers', 'passengers')} WHERE {USABLE}"
    )
    df["digest"] = [
        hashlib.md5(f"42:{key}".encode()).hexdigest() for key in df.passenger_id
    ]
    return df


@pytest.fixture
def bookings(data_dir):
    encoded_sql = encoded(DISTINCT_BOOKINGS, "passengers")
    return run_duckdb_query(
        data_dir, f"SELECT * FROM {encoded_sql} WHERE {SCORABLE} ORDER BY booking_id"
    )


@pytest.fixture
def sides(usable):
    is_test = usable.digest < "33333334"
    return usable[~is_test], usable[is_test]


def fit(df, columns=FEATURES.encoded, penalty=0.0):
    return fit_reference_coefficients(df[columns], df.survived, penalty)


def loss(coefficients, df, columns=FEATURES.encoded):
    return mean_log_loss(coefficients, df[columns], df.survived)


def auc_and_loss(train, test, columns=FEATURES.encoded):
    coefficients = fit(train, columns)
    return pairwise_auc(margins(coefficients, test[columns]), test.survived), loss(
        coefficients, test, columns
    )


def test_loss_is_within_one_percent_of_optimum_in_ten_iterations(
    spark, data_dir, usable
):
    result = (
        training.logistic_fit(spark, data_dir).toPandas().set_index("term").loc[TERMS]
    )
    actual_loss = loss(result.coefficient.to_numpy(), usable)
    assert result.log_loss.tolist() == pytest.approx([actual_loss] * 9, rel=1e-9)
    assert actual_loss <= 1.01 * loss(fit(usable), usable)
    assert set(result.train_rows) == {len(usable)}
    assert 1 <= result.iterations.max() <= 10


def test_converged_fit_matches_reference_coefficients_and_standard_errors(
    spark, data_dir, usable
):
    coefficients = fit(usable)
    fitted_probs = probabilities(coefficients, usable[FEATURES.encoded])
    design = np.column_stack(
        [np.ones(len(usable)), usable[FEATURES.encoded].astype(float)]
    )
    std_errors = np.sqrt(
        np.diag(np.linalg.inv(design.T * (fitted_probs * (1 - fitted_probs)) @ design))
    )
    expected = zip(TERMS, coefficients, np.exp(coefficients), std_errors)
    assert_rows(training.logistic_fit_converged(spark, data_dir), expected)


def test_portable_model_scores_every_scorable_booking(
    spark, data_dir, usable, bookings
):
    result = (
        training.portable_model_scores(spark, data_dir)
        .toPandas()
        .sort_values("booking_id")
    )
    expected_probs = probabilities(fit(usable), bookings[FEATURES.encoded])
    assert result.booking_id.tolist() == bookings.booking_id.tolist()
    assert np.abs(result.probability - expected_probs).mean() <= 0.01
    assert (result.prediction == (result.margin > 0)).all()


def test_reloaded_model_scores_match_fitted_model(spark, data_dir, usable, bookings):
    result = (
        training.model_roundtrip(spark, data_dir).toPandas().sort_values("booking_id")
    )
    expected_probs = probabilities(fit(usable), bookings[FEATURES.encoded])
    assert result.booking_id.tolist() == bookings.booking_id.tolist()
    assert result.p_fitted.tolist() == result.p_loaded.tolist()
    assert np.abs(result.p_loaded - expected_probs).mean() <= 0.01
    assert (result.prediction == (result.p_loaded > 0.5)).all()


def test_cross_validation_reports_out_of_fold_metrics(spark, data_dir, usable):
    folds = usable.digest.map(lambda digest: int(digest[:8], 16) % 5)
    expected = []
    for fold in range(5):
        train = usable[folds != fold]
        test = usable[folds == fold]
        expected.append((fold, len(train), len(test), *auc_and_loss(train, test)))
    assert_rows(training.cross_validated_auc(spark, data_dir), expected)


def test_regularization_search_selects_lowest_test_loss(spark, data_dir, sides):
    train, test = sides
    losses = {
        p: loss(fit(train, penalty=p), test) for p in (0.0, 0.001, 0.01, 0.1, 1.0)
    }
    expected = [
        (p, test_loss, p == min(losses, key=losses.get))
        for p, test_loss in losses.items()
    ]
    assert_rows(training.regularization_search(spark, data_dir), expected)


def test_per_class_models_are_fitted_separately(spark, data_dir, sides):
    expected = []
    for pclass in (1, 2, 3):
        train, test = (df[df.pclass == pclass] for df in sides)
        metrics = auc_and_loss(train, test, FEATURES.encoded[1:])
        expected.append((pclass, len(train), len(test), *metrics))
    assert_rows(training.per_class_models(spark, data_dir), expected)


def test_ablation_refits_without_each_feature(spark, data_dir, sides):
    expected = [("none", *auc_and_loss(*sides))]
    for feature, dropped_column in zip(FEATURES.features, FEATURES.encoded):
        remaining_columns = [
            column for column in FEATURES.encoded if column != dropped_column
        ]
        expected.append((feature, *auc_and_loss(*sides, remaining_columns)))
    assert_rows(training.feature_ablation(spark, data_dir), expected)


@pytest.mark.parametrize("data_dir", ["sample"], indirect=True)
def test_learning_curve_trains_on_nested_subsets(spark, data_dir, sides):
    train, test = sides
    buckets = train.digest.map(lambda digest: int(digest[-8:], 16) % 100)
    subsets = {percent: train[buckets < percent] for percent in (10, 25, 50, 100)}
    expected = [
        (percent, len(df), loss(fit(df), test)) for percent, df in subsets.items()
    ]
    assert_rows(training.learning_curve(spark, data_dir), expected)


@pytest.mark.parametrize("data_dir", ["awkward"], indirect=True)
def test_learning_curve_handles_subsets_too_small_for_unique_fit(
    spark, data_dir, sides
):
    train, test = sides
    curve = (
        training.learning_curve(spark, data_dir).toPandas().set_index("train_percent")
    )
    assert np.isfinite(curve.test_log_loss).all()
    assert tuple(curve.loc[100]) == pytest.approx((len(train), loss(fit(train), test)))


def test_backtest_does_not_leak_data_from_test_month_or_later(spark, data_dir):
    booked_sql = f"{BOOKED_PASSENGERS} WHERE {USABLE}"
    month_expr = "date_trunc('month', booked_at)"
    expected = []
    for start in run_duckdb_query(
        data_dir, f"SELECT DISTINCT {month_expr} AS start FROM {booked_sql}"
    ).start:
        train_sql = f"""(
            SELECT * FROM passengers WHERE {USABLE} UNION ALL
            SELECT {RAW_COLUMNS} FROM {booked_sql} AND booked_at < '{start}' AND reported_at < '{start}'
        )"""
        test_sql = f"(SELECT * FROM {booked_sql} AND {month_expr} = '{start}')"
        train, test = (
            run_duckdb_query(data_dir, encoded(sql, train_sql))
            for sql in (train_sql, test_sql)
        )
        expected.append((start.date(), len(train), len(test), loss(fit(train), test)))
    fit_row_counts = []
    original_fit_jointly = backtest.fit_jointly

    def fit_jointly_spy(df, *args):
        fit_row_counts.append(df.count())
        return original_fit_jointly(df, *args)

    with patch.object(backtest, "fit_jointly", fit_jointly_spy):
        assert_rows(training.monthly_backtest(spark, data_dir), expected)
    # All monthly models are fitted from a single copy of the last month's training set.
    assert fit_row_counts == [max(train_rows for _, train_rows, *_ in expected)]


def test_retraining_compares_both_models_on_same_test_set(spark, sample_dir):
    current, challenger = training.retrain_and_promote(spark, sample_dir).collect()
    assert (current.role, challenger.role) == ("current", "challenger")
    assert current.test_rows == challenger.test_rows > 0
    assert current.is_live != challenger.is_live
    assert challenger.loss_gain == pytest.approx(
        current.test_log_loss - challenger.test_log_loss
    )
    assert challenger.test_auc > 0.7


def test_configured_training_job_supports_different_schema(spark, data_dir):
    indexed_sql = with_category_index(
        with_category_index("documents", "documents", "lang", "a"),
        "documents",
        "source",
        "b",
    )
    documents = run_duckdb_query(
        data_dir,
        f"""SELECT doc_id, {impute_mean("n_chars", "documents")} AS n, a, b, quality,
                   CASE WHEN quality IN (0, 1) THEN {side("doc_id")} ELSE 'unlabelled' END AS side
            FROM {indexed_sql} LEFT JOIN labels USING (doc_id) ORDER BY doc_id""",
    )
    train = documents[documents.side == "train"]
    columns = ["n", "a", "b"]
    expected_probs = probabilities(
        fit_reference_coefficients(train[columns], train.quality), documents[columns]
    )
    result = (
        other_tables.configured_training_job(spark, data_dir)
        .toPandas()
        .sort_values("doc_id")
    )
    assert result.side.tolist() == documents.side.tolist()
    assert (result.label.isna() == (result.side == "unlabelled")).all()
    assert result.probability.to_numpy() == pytest.approx(expected_probs, abs=0.002)
    assert (result.prediction == (result.probability > 0.5)).all()
