"""Tests that reusing inputs and splits across jobs in one application does not change results."""

from dataclasses import replace

import pytest

from tabflow.operators.split import Holdout
from tabflow.passengers import DATASET
from tabflow.sources.files import exists
from tabflow.sources.scratch import reusing_inputs
from tests.made_up_passengers import CSV_HEADERS, rows
from tests.support import write_csv_file

RANDOM_SPLIT_DATASET = replace(DATASET, split="random")


def test_inputs_are_not_reused_across_configs_or_after_context_exit(spark, tmp_path):
    path = write_csv_file(tmp_path / "in.csv", [CSV_HEADERS, *rows(range(100))])
    reseeded = replace(RANDOM_SPLIT_DATASET, holdout=Holdout(seed=7))
    with reusing_inputs():
        raw_df = RANDOM_SPLIT_DATASET.read(spark, path)
        assert set(RANDOM_SPLIT_DATASET.with_sides(raw_df).collect()) != set(
            reseeded.with_sides(raw_df).collect()
        )
        ids_df = replace(
            RANDOM_SPLIT_DATASET, layout=RANDOM_SPLIT_DATASET.layout[:1]
        ).read(spark, path)
        assert ids_df.columns == ["passenger_id"]
    write_csv_file(tmp_path / "in.csv", [CSV_HEADERS, *rows(range(3))])
    assert (
        RANDOM_SPLIT_DATASET.with_sides(RANDOM_SPLIT_DATASET.read(spark, path)).count()
        == 3
    )
