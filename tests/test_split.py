"""Tests that train/test splits are complete, disjoint and deterministic."""

import pytest

from tabflow.operators import split
from tabflow.operators.split import Holdout
from tabflow.sources.tables import create_local_table


def ids(rows):
    return {row.id for row in rows.collect()}


def test_keyed_split_is_independent_of_partitioning_and_other_rows(spark):
    holdout = Holdout(share=0.3, seed=1)
    train, test = map(ids, holdout.split_by_key(spark.range(0, 4_000, 1, 2), "id"))
    _, subset_test_df = holdout.split_by_key(spark.range(0, 2_000, 1, 7), "id")
    assert sorted([*train, *test]) == list(range(4_000))
    assert len(test) == pytest.approx(1_200, abs=120)
    assert ids(subset_test_df) == {key for key in test if key < 2_000}


def test_different_seeds_produce_different_test_sets(spark):
    first, second = (
        ids(Holdout(seed=s).split_by_key(spark.range(1_000), "id")[1]) for s in (1, 2)
    )
    assert len(first & second) < len(first) / 2


def test_null_keys_are_assigned_to_training_set(spark):
    train, test = Holdout().split_by_key(
        create_local_table(spark, [(None,)], "id bigint"), "id"
    )
    assert (ids(train), ids(test)) == ({None}, set())


def test_random_split_is_complete_and_deterministic(spark):
    rows = spark.range(0, 4_000, 1, 4)
    train, test = map(ids, Holdout().split_at_random(rows))
    assert sorted([*train, *test]) == list(range(4_000))
    assert len(test) == pytest.approx(800, abs=100)
    assert ids(Holdout().split_at_random(rows.repartition(3))[1]) == test


def test_random_split_samples_duplicates_independently_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(split, "_COPIES_PER_TASK", 300)
    train, test = Holdout().split_at_random(spark.range(1_000).selectExpr("7 AS id"))
    assert train.count() + test.count() == 1_000
    assert test.count() == pytest.approx(200, abs=60)


@pytest.mark.parametrize("share", [0, 1, 20])
def test_holdout_rejects_out_of_range_share(share):
    with pytest.raises(ValueError, match="between 0 and 1"):
        Holdout(share)
