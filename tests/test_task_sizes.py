"""Tests that training partitions stay within the size limit regardless of input partitioning."""

import pytest
from pyspark.sql.functions import col, lit, nullif

from tabflow.operators.classifier import fit_regression
from tabflow.operators.encoding import assemble
from tabflow.operators.sizes import measure_partitions
from tests.support import finished_stages, partition_row_counts, settings

# Limit partitions to 500 rows, each with two features, a key and a label.
SMALL_PARTITION_CONF = {"spark.sql.files.maxPartitionBytes": str(500 * 4 * 8)}


def make_training_table(ids_df):
    df = ids_df.selectExpr(
        "id % 7 AS a", "id % 5 AS b", "double(id % 7 + id % 4 > 4) AS label"
    )
    return assemble(df, ["a", "b"]).select("features", "label")


@pytest.mark.parametrize("described", [True, False])
def test_oversized_partition_is_repartitioned_before_fit(spark, described):
    df = make_training_table(spark.range(0, 40_000, 1, 4).filter("id < 10000"))
    df = df if described else df.withMetadata("features", {})
    _, expected = fit_regression(df)
    with settings(spark, SMALL_PARTITION_CONF):
        regression, coefficients = fit_regression(df)
    row_counts = partition_row_counts(regression.summary.predictions)
    assert max(row_counts) <= 500
    assert sum(row_counts) == coefficients.train_rows == 10_000
    assert coefficients.by_term("ab") == pytest.approx(expected.by_term("ab"), abs=1e-9)


def test_repartitioned_rows_are_counted_once_and_shuffled_once(spark):
    with settings(spark, SMALL_PARTITION_CONF), finished_stages(spark) as stages:
        fit_regression(make_training_table(spark.range(0, 10_000, 1, 1)))
    assert 10_000 <= sum(stage.shuffleWriteRecords() for stage in stages) < 11_000
    assert 20_000 <= sum(stage.inputRecords() for stage in stages) < 21_000


def test_measure_partitions_supports_multiple_conditions(spark):
    df = spark.range(0, 30, 1, 3).select(nullif("id", lit(0)).alias("id"))
    conditions = col("id") < 14, col("id") >= 14, col("id") < 0
    assert measure_partitions(df, *conditions) == [(13, 9), (16, 10), (0, 0)]
    assert measure_partitions(df.limit(0), *conditions) == [(0, 0)] * 3


def test_partitions_within_limit_are_not_repartitioned(spark):
    with settings(spark, SMALL_PARTITION_CONF):
        regression, _ = fit_regression(
            make_training_table(spark.range(0, 1_500, 1, 3).filter("id < 1100"))
        )
    assert partition_row_counts(regression.summary.predictions) == [100, 500, 500]
