"""Tests that metric functions accept unfiltered classifier output."""

import pytest

from tabflow.operators import metrics
from tabflow.sources.tables import create_local_table
from tests.support import assert_rows

METRIC_FUNCTIONS = [
    metrics.auc_interval,
    metrics.best_cut,
    metrics.calibration,
    metrics.confusion,
    metrics.evaluate,
    metrics.gains,
    metrics.threshold_curve,
]


@pytest.mark.parametrize(
    "measure", METRIC_FUNCTIONS, ids=lambda measure: measure.__name__
)
def test_metrics_ignore_null_scores(spark, measure):
    schema = "margin double, label int"
    scored = [(-2.0, 0), (-1.0, 1), (0.5, 0), (0.5, 1), (1.0, 1)]
    with_nulls_df = create_local_table(
        spark, [*scored, (None, 1), (None, 0), (None, 1)], schema
    )
    assert_rows(
        measure(with_nulls_df),
        measure(create_local_table(spark, scored, schema)).collect(),
    )
