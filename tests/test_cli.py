"""End-to-end tests for the CLI commands."""

import json
import random
from pathlib import Path

import pytest

from tabflow.cli import main
from tabflow.sources.tables import read_table, table_path
from tests.made_up_passengers import CSV_HEADERS, rows
from tests.support import assert_rows, read_csv_file, write_csv_file

EXAMPLES = Path(__file__).parents[1] / "examples"
ORDERS = {
    "spec": {
        "key": "OrderId",
        "label": "Returned",
        "features": ["Price", "Items", "Channel", "Region"],
        "mean_fills": ["Price"],
        "constant_fills": {"Channel": "web"},
        "extractions": {"Region": {"source": "Postcode", "pattern": "^([A-Z]+)"}},
        "categories": {"Channel": "Channel_Index", "Region": "Region_Index"},
    },
    "holdout": {"share": 0.5, "seed": 1},
    "budget": {"max_iterations": 5},
}


@pytest.fixture
def tabflow(spark):
    return lambda *args: main([str(arg) for arg in args])


def read_single_csv(directory):
    (file,) = directory.glob("*.csv")
    return read_csv_file(file)


def test_daily_tasks_train_model_that_scores_input_files(
    spark, tabflow, tmp_path, capsys
):
    raw = write_csv_file(tmp_path / "in.csv", [CSV_HEADERS, *rows(range(120))])
    out = tmp_path / "out"
    assert tabflow("daily", "monday", raw, out, "--task", "train") == 1
    assert "train needs preprocess" in capsys.readouterr().err
    assert tabflow("daily", "monday", raw, out, "--task", "preprocess") == 0
    assert tabflow("daily", "monday", raw, out) == 0
    assert len(read_single_csv(out / "readable_csv")) == 121

    assert tabflow("score", out / "model", raw, out / "scores", out / "refused") == 0
    header, *scores = read_single_csv(out / "scores")
    assert header == ["source_file", "passenger_id", "probability", "prediction"]
    assert len(scores) == 120

    assert tabflow("ingest", raw, out / "table", out / "refused") == 0
    assert tabflow("export", out / "table", out / "table_csv") == 0
    assert len(read_single_csv(out / "table_csv")) == 121


def test_custom_dataset_runs_from_json_config(tabflow, tmp_path, capsys):
    rng = random.Random(5)
    columns = ["OrderId", "Returned", "Price", "Items", "Channel", "Postcode"]
    choices = [0, 1], [None, 9.5, 30], [1, 2, 5], [None, "shop"], ["AB1", "C22", "9"]
    orders = [[order_id, *map(rng.choice, choices)] for order_id in range(80)]
    raw = write_csv_file(tmp_path / "orders.csv", [columns, *orders])
    (tmp_path / "orders.json").write_text(json.dumps(ORDERS))

    assert (
        tabflow("run", raw, tmp_path / "out", "--dataset", tmp_path / "orders.json")
        == 0
    )
    header, *report = read_single_csv(tmp_path / "out" / "predictions_csv")
    assert header == [*columns, "prediction", "probability"]
    assert len(report) == pytest.approx(40, abs=15)
    assert "auc" in capsys.readouterr().out


def test_example_config_preserves_csv_headers(spark, tabflow, tmp_path):
    raw = write_csv_file(tmp_path / "in.csv", [CSV_HEADERS, *rows(range(60))])
    table, readable, model, report = (tmp_path / name for name in "abcd")
    dataset_args = "--dataset", EXAMPLES / "passengers_by_heading.json"
    assert tabflow("preprocess", raw, table, readable, *dataset_args) == 0
    assert tabflow("train", table, raw, model, report, *dataset_args) == 0

    def read_schema(path):
        return ", ".join(map(" ".join, read_table(spark, str(path)).dtypes))

    assert read_schema(table) == "PassengerId int, features vector, label double"
    assert read_schema(readable) == (
        "PassengerId int, Survived int, Pclass int, Sex_Index double, Age double, SibSp int,"
        " Parch int, Fare double, Embarked_Index double, Title_Index double"
    )
    assert read_table(spark, str(report)).columns == [
        *CSV_HEADERS,
        "prediction",
        "probability",
    ]


def test_batch_and_streaming_scores_match(spark, tabflow, awkward_dir, tmp_path):
    inputs = [table_path(awkward_dir, name) for name in ("saved_models", "bookings")]
    batch_dir = tmp_path / "scheduled"
    stream_dir = tmp_path / "streamed"
    assert (
        tabflow(
            "score-received", *inputs, batch_dir, "2024-01-01", "2025-01-01T01:00+01"
        )
        == 0
    )
    assert (
        tabflow(
            "stream-score", *inputs, stream_dir, "--checkpoint", tmp_path / "checkpoint"
        )
        == 0
    )

    def read_scores(path):
        return read_table(spark, str(path)).select("booking_id", "probability").dropna()

    assert_rows(read_scores(batch_dir), read_scores(stream_dir).collect())
    assert not read_scores(batch_dir).isEmpty()


def test_reports_are_listed_and_saved(tabflow, awkward_dir, tmp_path, capsys):
    assert tabflow("reports") == 0
    assert "constraint_report" in capsys.readouterr().out
    assert tabflow("report", "constraint_report", awkward_dir) == 0
    assert "age_range" in capsys.readouterr().out
    assert (
        tabflow(
            "report", "quarantine_invalid_rows", awkward_dir, "--output-dir", tmp_path
        )
        == 0
    )
    assert {path.name for path in tmp_path.iterdir()} == {
        "result",
        "valid",
        "quarantine",
    }
    assert tabflow("report", "no_such_report", awkward_dir) == 1
