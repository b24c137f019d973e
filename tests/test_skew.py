"""Tests that join and ordering operators spread hot keys across tasks without changing results."""

import random
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    lit,
    repeat,
    spark_partition_id,
    when,
)

from tabflow.operators import sizes
from tabflow.operators.joins import find_hot_keys, salted_join, join_lookup
from tabflow.operators.ordering import (
    add_group_stats,
    latest_per_key,
    add_row_numbers,
    add_running_totals,
)
from tabflow.sources.tables import create_local_table
from tests.support import assert_rows, physical_plan, settings

NO_AQE_OR_BROADCAST_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture
def skewed(spark):
    """Yield 600,000 rows, a third with key 0, with AQE and automatic broadcast joins disabled."""
    key = when(col("id") % 3 == 0, 0).otherwise(col("id")).alias("key")
    with settings(spark, NO_AQE_OR_BROADCAST_CONF):
        yield spark.range(0, 600_000, 1, 16).select(
            key, (col("id") % 1000 / 1000).alias("score")
        )


def max_hot_key_partition_share(df):
    partition_counts = df.groupBy(spark_partition_id()).agg(count_if(col("key") == 0))
    counts = [count for _, count in partition_counts.collect()]
    assert sum(counts) == 200_000
    return max(counts) / sum(counts)


def test_sampling_detects_only_the_hot_key(skewed):
    flagged = find_hot_keys(["key"], skewed).flag(skewed, "hot")
    assert flagged.filter(col("hot") != (col("key") == 0)).isEmpty()


def test_join_lookup_distributes_hot_key_for_large_table(skewed, monkeypatch):
    monkeypatch.setattr(sizes, "BROADCAST_BYTES", 1_000)
    lookup_df = skewed.sparkSession.range(1_000).select(col("id").alias("key"), "id")
    assert max_hot_key_partition_share(join_lookup(skewed, lookup_df, ["key"])) < 0.5


def test_salted_join_distributes_small_input_with_high_fanout(spark):
    df = spark.range(0, 6_000, 1, 1).select(
        (col("id") / 6_000).cast("int").alias("key"), "id"
    )
    joined = salted_join(df, df.withColumnRenamed("id", "other"), ["key"])
    counts = [
        count for _, count in joined.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(counts) == 6_000**2
    assert max(counts) / sum(counts) < 0.5


def test_add_group_stats_distributes_hot_key(skewed):
    assert (
        max_hot_key_partition_share(add_group_stats(skewed, "key", "score", "score"))
        < 0.5
    )


def test_join_lookup_broadcasts_by_byte_size_not_row_count(spark, monkeypatch):
    monkeypatch.setattr(sizes, "BROADCAST_BYTES", 10_000)
    keys = spark.range(10)
    with settings(spark, NO_AQE_OR_BROADCAST_CONF):
        for length, expect_broadcast in ((10, True), (2_000, False)):
            joined = join_lookup(
                keys, keys.withColumn("text", repeat(lit("x"), length)), ["id"]
            )
            assert ("BroadcastHashJoin" in physical_plan(joined)) == expect_broadcast


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spark, as_if_huge, how):
    key_counts = {
        1: (40, 30),
        2: (40, 1),
        3: (1, 40),
        4: (40, 0),
        5: (0, 40),
        6: (1, 1),
        None: (30, 30),
    }
    left_rows = [
        (key, n % 2) for key, (count, _) in key_counts.items() for n in range(count)
    ]
    right_rows = [
        (key, n) for key, (_, count) in key_counts.items() for n in range(count)
    ]
    left = create_local_table(spark, left_rows, "key int, a int")
    right = create_local_table(spark, right_rows, "key bigint, b int")
    assert_rows(
        salted_join(left, right, ["key"], how), left.join(right, "key", how).collect()
    )


def test_row_numbers_are_consecutive_across_range_partitions(spark, as_if_huge):
    values = random.Random(2).sample(range(10_000), 500)
    df = create_local_table(spark, [(value,) for value in values], "value int")
    expected = [
        (value, number) for number, value in enumerate(sorted(values, reverse=True))
    ]
    assert_rows(add_row_numbers(df, [desc("value")], "number"), expected)


def test_running_totals_span_range_partitions_and_reset_per_group(spark, as_if_huge):
    group_sizes = Counter({"a": 5, "b": 200, "c": 1})
    rows = [(group, n) for group, size in group_sizes.items() for n in range(size)]
    expected = [
        (group, n, preceding_sum, sum(range(size)))
        for group, size in group_sizes.items()
        for n, preceding_sum in zip(range(size), accumulate(range(size), initial=0))
    ]
    df = create_local_table(spark, rows, "group string, n int")
    totals = add_running_totals(df, order=["n"], values=["n"], by=["group"])
    assert_rows(totals.select("group", "n", "n_before", "n_total"), expected)


def test_latest_per_key_returns_entire_row_including_nulls(spark):
    rows = [(1, 5, 1, "old"), (1, 5, 2, None), (1, 4, 9, "older"), (2, 1, 3, "only")]
    df = create_local_table(spark, rows, "key int, time int, id int, value string")
    assert_rows(latest_per_key(df, "key", ["time", "id"]), [rows[1], rows[3]])
