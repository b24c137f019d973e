"""Tests for physical plan properties that affect performance on large tables."""

import re

import pytest
from tabflow.plans import (
    evaluation,
    exploration,
    monitoring,
    preparation,
    quality,
    scoring,
)
from tests.support import physical_plan, settings

# The JVM does not JIT-compile methods above this size; interpreting them is many times slower.
MAX_JIT_METHOD_BYTES = 8_000

SHUFFLE_COUNTS = {
    preparation.readable_features: 0,
    preparation.train_only_features: 0,
    exploration.train_test_split: 0,
    exploration.keyed_split: 0,
    quality.constraint_report: 1,
    quality.approx_cardinality: 1,
    scoring.point_in_time_scoring: 1,
    evaluation.classification_metrics: 1,
    evaluation.calibration_table: 1,
    evaluation.roc_curve: 2,
    evaluation.worst_predictions: 2,
    exploration.survival_rates: 2,
    monitoring.model_version_changes: 2,
}


@pytest.fixture(autouse=True)
def final_plans(spark):
    conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.maxMetadataStringLength": "1000",
    }
    with settings(spark, conf):
        yield


@pytest.mark.parametrize("plan", SHUFFLE_COUNTS, ids=lambda plan: plan.__name__)
def test_plan_is_jit_compilable_with_expected_shuffle_count(
    spark, sample_dir, plan, capsys
):
    df = plan(spark, sample_dir)
    plan_text = physical_plan(df)
    assert len(re.findall(r"\bExchange ", plan_text)) == SHUFFLE_COUNTS[plan]
    assert not re.search("Python|UDF|CartesianProduct|NestedLoop", plan_text)
    assert plan_text.count("regexp_extract(") <= 1

    df.explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) <= MAX_JIT_METHOD_BYTES


def test_evaluation_pushes_down_filters_and_prunes_columns(spark, sample_dir):
    scan = re.search(
        "FileScan.*", physical_plan(evaluation.roc_auc(spark, sample_dir))
    ).group()
    assert "In(survived, [0,1])" in scan and "IsNotNull(pclass)" in scan
    assert not re.search("ticket|cabin|passenger_id", scan)


def test_worst_predictions_uses_partial_window_group_limit(spark, sample_dir):
    plan_text = physical_plan(evaluation.worst_predictions(spark, sample_dir))
    assert re.search("WindowGroupLimit.*Partial", plan_text)


def test_split_scans_and_hashes_once(spark, sample_dir):
    plan_text = physical_plan(exploration.train_test_split(spark, sample_dir))
    assert (plan_text.count("FileScan"), plan_text.count("md5(")) == (1, 1)
