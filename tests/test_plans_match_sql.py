"""Tests that each plan expressible in SQL returns the same result as its reference query."""

import json

import pytest
from pyspark.sql.functions import from_json

from tabflow.plans import (
    evaluation,
    evaluation_sql,
    exploration,
    exploration_sql,
    monitoring,
    monitoring_sql,
    other_tables,
    other_tables_sql,
    preparation,
    preparation_sql,
    quality,
    quality_sql,
    scoring,
    scoring_sql,
    storage,
    storage_sql,
)
from tabflow.sources.tables import load_table
from tests.support import assert_matches_sql, assert_rows, database

PLANS = {
    evaluation.best_threshold: evaluation_sql.BEST_THRESHOLD,
    evaluation.calibration_table: evaluation_sql.CALIBRATION,
    evaluation.classification_metrics: evaluation_sql.CONFUSION_PER_MODEL,
    evaluation.decile_gains: evaluation_sql.DECILE_GAINS,
    evaluation.roc_auc: evaluation_sql.AUC_PER_MODEL,
    evaluation.roc_curve: evaluation_sql.THRESHOLD_CURVE,
    evaluation.segment_performance: evaluation_sql.SEGMENT_PERFORMANCE,
    evaluation.worst_predictions: evaluation_sql.TOP_MISCLASSIFICATIONS,
    exploration.feature_correlations: exploration_sql.CORRELATIONS,
    exploration.keyed_split: exploration_sql.SPLIT_BY_TICKET,
    exploration.split_balance_report: exploration_sql.SPLIT_BALANCE,
    exploration.survival_rates: exploration_sql.SURVIVAL_RATES,
    monitoring.feature_drift: monitoring_sql.POPULATION_STABILITY,
    monitoring.live_performance: monitoring_sql.MONTHLY_PERFORMANCE,
    monitoring.model_version_changes: monitoring_sql.VERSION_CHANGES,
    monitoring.unseen_categories: monitoring_sql.UNSEEN_CATEGORIES,
    other_tables.configured_preprocess_job: other_tables_sql.ENCODED_ORDERS,
    preparation.assemble_features: preparation_sql.VECTOR_ELEMENTS,
    preparation.category_index: preparation_sql.CATEGORY_INDICES,
    preparation.category_vocabulary: preparation_sql.VOCABULARIES,
    preparation.clean_passengers: preparation_sql.CLEANED_PASSENGERS,
    preparation.constant_fill: preparation_sql.FILLED_PORTS,
    preparation.encode_new_bookings: preparation_sql.ENCODED_BOOKINGS,
    preparation.mean_impute: preparation_sql.MEAN_FILLED,
    preparation.model_table_roundtrip: preparation_sql.MODEL_TABLE,
    preparation.readable_features: preparation_sql.READABLE_FEATURES,
    preparation.regex_feature: preparation_sql.TITLES,
    preparation.ticket_index: preparation_sql.TICKET_INDICES,
    preparation.train_only_features: preparation_sql.ENCODED_FROM_TRAIN_SPLIT,
    quality.column_profile: quality_sql.COLUMN_PROFILE,
    quality.constraint_report: quality_sql.RULE_VIOLATIONS,
    quality.csv_schema_inference: quality_sql.INFERRED_TYPES,
    quality.key_sequence_check: quality_sql.KEY_FINDINGS,
    quality.manifest_rejects: quality_sql.REJECTED_LINES,
    quality.quarantine_invalid_rows: quality_sql.INVALID_PASSENGERS,
    quality.required_columns: quality_sql.MISSING_HEADERS,
    scoring.incremental_scoring: scoring_sql.PREDICTIONS_BY_DAY,
    scoring.logistic_score: scoring_sql.PASSENGER_SCORES,
    scoring.point_in_time_scoring: scoring_sql.PREDICTIONS_AT_ARRIVAL,
    scoring.score_contributions: scoring_sql.TOP_FEATURE_CONTRIBUTIONS,
    scoring.ticket_forecast: scoring_sql.PARTY_FORECASTS,
    storage.export_job: storage_sql.EXPORTED_PASSENGERS,
    storage.nested_csv_export: storage_sql.EXPORTED_NESTED_COLUMNS,
    storage.stringify_complex: storage_sql.BOOKINGS_AS_TEXT,
    storage.table_write_formats: storage_sql.PASSENGERS_PER_FORMAT,
    storage.table_write_modes: storage_sql.COUNTS_AFTER_WRITES,
}


@pytest.mark.parametrize("plan", PLANS, ids=lambda plan: plan.__name__)
def test_plan_matches_reference_sql(spark, data_dir, plan):
    assert_matches_sql(plan(spark, data_dir), PLANS[plan], data_dir)


@pytest.mark.parametrize(
    "plan",
    [
        evaluation.best_threshold,
        evaluation.classification_metrics,
        evaluation.roc_auc,
        evaluation.roc_curve,
        monitoring.model_version_changes,
        quality.column_profile,
        quality.constraint_report,
        scoring.incremental_scoring,
    ],
    ids=lambda plan: plan.__name__,
)
def test_plan_matches_reference_sql_on_empty_input(spark, empty_dir, plan):
    assert_matches_sql(plan(spark, empty_dir), PLANS[plan], empty_dir)


def test_prediction_report_includes_raw_values_and_class_probabilities(spark, data_dir):
    report = scoring.prediction_report(spark, data_dir)
    assert_matches_sql(
        report.drop("probability"), scoring_sql.BOOKED_PASSENGER_REPORT, data_dir
    )
    for row in report.collect():
        assert " " not in row.probability
        assert json.loads(row.probability) == [1 - row.p1, row.p1]


def test_held_out_report_joins_one_score_per_id_to_raw_rows(spark, data_dir):
    report = scoring.held_out_report(spark, data_dir)
    parsed = report.withColumn(
        "probability", from_json("probability", "array<double>")[1]
    )
    assert_rows(
        parsed, database(data_dir).execute(scoring_sql.HELD_OUT_REPORT).fetchall()
    )
    passengers = load_table(spark, data_dir, "passengers")
    assert report.select(passengers.columns).exceptAll(passengers).count() == 0
