"""Tests for batch job outputs, input validation and reruns."""

import json
from dataclasses import replace
from datetime import date

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql.functions import col, expr, substring_index, when

from tabflow.jobs.daily import DailyRun, Paths, UnfinishedTaskError, Workflow
from tabflow.jobs.ingest import ingest_deliveries, quarantine_invalid
from tabflow.jobs.preprocess import preprocess, excluded_rows_path
from tabflow.jobs.retrain import retrain_and_promote
from tabflow.jobs.train import (
    portable_path,
    audit_training_rows,
    train,
    train_and_score,
)
from tabflow.operators.classifier import Classifier, Coefficients
from tabflow.operators.registry import ModelVersion
from tabflow.passengers import COLUMNS, DATASET, FEATURES, PASSENGER_SCHEMA
from tabflow.plans.common import load_current_model
from tabflow.schema import MissingColumnsError
from tabflow.sources.tables import (
    load_table,
    read_table,
    create_local_table,
    write_table,
)
from tests.made_up_passengers import CSV_HEADERS, rows
from tests.support import (
    assert_rows,
    fit_reference_coefficients,
    finished_stages,
    margins,
    pairwise_auc,
    partition_row_counts,
    settings,
    write_csv_file,
)


@pytest.fixture(scope="module")
def model(spark, awkward_dir):
    return load_current_model(spark, awkward_dir)


@pytest.fixture
def out(tmp_path):
    return lambda name: str(tmp_path / "out" / name)


def test_preprocessing_and_training_account_for_every_row(spark, tmp_path, out):
    invalid_rows = rows([900], survived=2) + rows([901], survived=None, parch=None)
    raw = rows(range(200)) + rows(range(200), survived=None, age=99.0) + invalid_rows
    path = write_csv_file(tmp_path / "in.csv", [CSV_HEADERS, *raw])
    readable_df = preprocess(spark, path, out("table"), out("readable"))
    excluded_counts = (
        read_table(spark, excluded_rows_path(out("table"))).groupBy("lacking").count()
    )
    assert (readable_df.count(), read_table(spark, out("table")).count()) == (402, 200)
    assert_rows(excluded_counts, [("survived", 201), ("survived,parch", 1)])

    result = train(spark, out("table"), path, out("model"), out("report"))
    report_df = read_table(spark, out("report"))
    holdout_ids = {row.passenger_id for row in report_df.collect()}
    assert result.test_rows == len(holdout_ids) > 20
    assert_rows(
        report_df.select(COLUMNS), [row for row in raw if row[0] in holdout_ids]
    )

    usable_df = report_df.where(FEATURES.is_usable()).withColumnRenamed(
        "probability", "text"
    )
    for row in Classifier.load(spark, out("model")).score(usable_df).collect():
        assert json.loads(row.text) == pytest.approx(
            [1 - row.probability, row.probability]
        )


@pytest.mark.parametrize(
    ("lines", "problem"),
    [
        ([CSV_HEADERS[:-1], rows([1])[0][:-1]], "lacks required columns: Embarked"),
        ([CSV_HEADERS, *rows([1, 2], age=None)], "age .* no finite value"),
    ],
)
def test_failed_preprocessing_preserves_existing_outputs(
    spark, tmp_path, out, lines, problem
):
    write_table(spark.range(3), out("table"))
    with pytest.raises(ValueError, match=problem):
        preprocess(
            spark,
            write_csv_file(tmp_path / "in.csv", lines),
            out("table"),
            out("readable"),
        )
    assert read_table(spark, out("table")).count() == 3
    assert [path.name for path in (tmp_path / "out").iterdir()] == ["table"]


def test_train_only_statistics_exclude_holdout_rows(spark, out):
    age = when(DATASET.holdout.holds("passenger_id"), 90.0).otherwise(20.0)
    raw_df = create_local_table(spark, rows(range(100)), PASSENGER_SCHEMA).withColumn(
        "age", age
    )
    dataset = replace(DATASET, statistics_from="train")
    result = train_and_score(raw_df, dataset, out("model"), out("scores"))
    assert Classifier.load(spark, out("model")).encoder.means["age"] == 20
    assert result.predictions.count() == 100


@pytest.mark.parametrize("split", ["key", "random"])
def test_statistics_fit_evaluation_and_both_models_use_same_split(
    spark, tmp_path, out, split
):
    dataset = replace(DATASET, split=split, statistics_from="train")
    path = write_csv_file(
        tmp_path / "in.csv", [CSV_HEADERS, *rows(range(900)), *rows([1] * 100)]
    )
    preprocess(spark, path, out("table"), out("readable"), dataset)
    result = train(spark, out("table"), path, out("model"), out("report"), dataset)
    raw_df = dataset.read(spark, path)
    classifier = Classifier.load(spark, out("model"))

    audit = audit_training_rows(raw_df, dataset, classifier).toPandas()
    train_pdf = audit[audit.side == "train"]
    test_pdf = audit[audit.side == "test"]
    assert (
        audit[audit.passenger_id == 1].side.nunique() == {"key": 1, "random": 2}[split]
    )
    assert classifier.encoder.means["age"] == pytest.approx(train_pdf.age.mean())
    assert (classifier.coefficients.train_rows, result.test_rows) == (
        len(train_pdf),
        len(test_pdf),
    )
    assert result.auc == pytest.approx(
        pairwise_auc(test_pdf.probability, test_pdf.survived)
    )
    assert split == "key" or result.predictions.count() == len(test_pdf)

    features = [
        f"{n}_filled" if n in FEATURES.mean_fills else n for n in FEATURES.encoded
    ]
    ref_margins = margins(
        fit_reference_coefficients(train_pdf[features], train_pdf.survived),
        test_pdf[features],
    )
    assert result.auc == pytest.approx(
        pairwise_auc(ref_margins, test_pdf.survived), abs=0.01
    )

    portable_df = PipelineModel.load(portable_path(out("model"))).transform(raw_df)
    expected = classifier.score(raw_df).select("passenger_id", "probability").collect()
    assert_rows(
        portable_df.select("passenger_id", vector_to_array("probability")[1]), expected
    )


def test_oversized_holdout_partition_is_split_for_scoring(spark, out, monkeypatch):
    partition_sizes = []
    score_vectors = Coefficients.score_vectors

    def score_vectors_spy(coefficients, df):
        partition_sizes.extend(partition_row_counts(df))
        return score_vectors(coefficients, df)

    monkeypatch.setattr(Coefficients, "score_vectors", score_vectors_spy)
    raw_df = create_local_table(spark, rows(range(3_000)), PASSENGER_SCHEMA).coalesce(1)
    # Size partitions for 200 rows, each with eight features, a key and a label.
    with settings(spark, {"spark.sql.files.maxPartitionBytes": str(200 * 10 * 8)}):
        result = train_and_score(raw_df, DATASET, out("model"), out("scores"))
    assert max(partition_sizes) <= 200
    assert (
        sum(partition_sizes)
        == result.test_rows
        == result.predictions.where("side = 'test'").count()
    )


def test_training_scans_model_table_four_times(spark, tmp_path, out):
    # Synthetic passengers, including duplicates and null IDs.
    raw = (
        rows(range(3_000))
        + rows(range(100))
        + [(None, *row[1:]) for row in rows(range(50))]
    )
    path = write_csv_file(tmp_path / "in.csv", [CSV_HEADERS, *raw])
    preprocess(spark, path, out("table"), out("readable"))
    with finished_stages(spark) as stages:
        result = train(spark, out("table"), path, out("model"), out("report"))
    # One scan to count both splits, two for the Spark ML fit, and one to score the test split.
    assert sum(stage.inputRecords() for stage in stages) // len(raw) == 4

    keys_df = create_local_table(spark, [row[:1] for row in raw], "id bigint")
    holdout_ids = [
        row.id for row in DATASET.holdout.split_by_key(keys_df, "id")[1].collect()
    ]
    assert result.test_rows == len(holdout_ids)
    assert result.classifier.coefficients.train_rows == len(raw) - len(holdout_ids)
    expected = [row for key in holdout_ids for row in raw if row[0] == key]
    assert_rows(result.predictions.select(COLUMNS), expected)


def test_training_validates_model_table_columns(spark, out):
    write_table(spark.range(3).toDF("passenger_id"), out("table"))
    with pytest.raises(MissingColumnsError, match="features, label"):
        train(spark, out("table"), out("in.csv"), out("model"), out("report"))


class TestDailyRun:
    @pytest.fixture
    def ran(self, monkeypatch):
        tasks = []
        for task in ("preprocess", "train", "export"):
            monkeypatch.setattr(Workflow, task, lambda _, task=task: tasks.append(task))
        return tasks

    @pytest.fixture
    def day(self, spark, out, ran):
        workflow = Workflow(spark, Paths.under(out(""), out("in.csv")))
        return lambda run_id: DailyRun(workflow, run_id, out("progress.json"))

    def test_resumes_from_first_unfinished_task(self, day, ran):
        day("monday").run_task("preprocess")
        assert day("monday").resume() == ["train", "export"]
        assert day("monday").resume() == []
        assert ran == ["preprocess", "train", "export"]

    def test_previous_run_does_not_satisfy_dependencies(self, day):
        day("monday").resume()
        with pytest.raises(UnfinishedTaskError, match="train needs preprocess"):
            day("tuesday").run_task("train")

    def test_failed_rerun_marks_task_unfinished(self, day, monkeypatch):
        day("monday").resume()
        monkeypatch.setattr(Workflow, "train", lambda _: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            day("monday").run_task("train")
        with pytest.raises(UnfinishedTaskError, match="export needs train"):
            day("monday").run_task("export")
        assert day("monday").finished() == ["preprocess"]


def test_quarantine_reports_line_numbers_across_file_splits(spark, tmp_path, out):
    # Synthetic records, three of which are deliberately malformed.
    records = rows(range(300))
    records[148], records[298] = records[148][:5], rows([298], age="old")[0]
    write_csv_file(
        tmp_path / "in" / "good.csv", [CSV_HEADERS, *records, []], line_end="\r\n"
    )
    write_csv_file(
        tmp_path / "in" / "late" / "bad.csv", [CSV_HEADERS[1:], records[0][1:]]
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2k"}):
        valid_df, quarantine_df = ingest_deliveries(
            spark, str(tmp_path / "in"), out("a"), out("b")
        )
    errors_df = quarantine_df.select(
        substring_index("source_file", "/", -1), "line_no", "reason"
    )
    assert_rows(valid_df.select(COLUMNS), rows(set(range(300)) - {148, 298}))
    assert_rows(
        errors_df,
        [
            ("good.csv", 150, "shape"),
            ("good.csv", 300, "type"),
            ("bad.csv", 2, "header"),
        ],
    )


def test_union_of_valid_and_quarantined_rows_equals_input(spark, awkward_dir, out):
    passengers = load_table(spark, awkward_dir, "passengers")
    valid_df, quarantine_df = quarantine_invalid(
        passengers, out("valid"), out("quarantine")
    )
    assert_rows(
        valid_df.union(quarantine_df.drop("failed_rules")), passengers.collect()
    )


def test_challenger_is_promoted_on_win_but_not_on_tie(spark, model, out):
    passengers = create_local_table(spark, rows(range(600)), PASSENGER_SCHEMA)
    event_time = expr(
        "timestamp_ntz '2024-01-01' + make_dt_interval(int(passenger_id % 10))"
    )
    feed = create_local_table(
        spark, rows(range(500, 1_500)), PASSENGER_SCHEMA
    ).withColumns(
        {"booking_id": col("passenger_id"), "outcome_id": col("passenger_id")}
    )
    bookings = feed.drop("survived").withColumn("booked_at", event_time)
    outcomes = feed.withColumn("reported_at", event_time)
    write_table(model.to_entry(spark), out("registry"))

    def run_retraining():
        registry = read_table(spark, out("registry"))
        results = retrain_and_promote(
            passengers, bookings, outcomes, registry, out("registry")
        )
        return results.where("role = 'challenger'").first()

    first, second = run_retraining(), run_retraining()
    published = ModelVersion.current(read_table(spark, out("registry")), FEATURES)
    assert (first.is_live, second.is_live) == (True, False)
    assert published.model_id == first.model_id == model.model_id + 1
    # Twenty test passengers also appear in `passengers` and must be excluded from training.
    assert (first.test_rows, first.train_rows) == (200, 580 + 800)
