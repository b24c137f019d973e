"""Run preprocessing, training and export in order, as one application or as restartable tasks."""

from dataclasses import dataclass, fields
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from tabflow.dataset import Dataset
from tabflow.execution import run_concurrently
from tabflow.jobs.export import export_csv
from tabflow.jobs.preprocess import preprocess
from tabflow.jobs.train import TrainingResult, train
from tabflow.passengers import DATASET
from tabflow.schema import Layout
from tabflow.sources.csv_files import read_csv
from tabflow.sources.files import read_json, write_json
from tabflow.sources.scratch import scratch_scope
from tabflow.sources.tables import read_table, create_local_table

TASKS = ("preprocess", "train", "export")


class UnfinishedTaskError(RuntimeError):
    """Raised when a task starts before its upstream task has finished in the same run."""


@dataclass(frozen=True)
class Paths:
    """Paths to the raw CSV input and all workflow outputs."""

    input: str
    model_table: str
    readable: str
    model: str
    predictions: str
    readable_csv: str
    predictions_csv: str

    @classmethod
    def under(cls, output_dir: str, input_path: str) -> Self:
        """Build paths with each output in a subdirectory of ``output_dir`` named after it."""
        output_names = [field.name for field in fields(cls) if field.name != "input"]
        return cls(
            input_path, **{name: f"{output_dir}/{name}" for name in output_names}
        )


@dataclass(frozen=True)
class Workflow:
    """The preprocess, train and export steps for a set of paths. Steps share data only via files."""

    spark: SparkSession
    paths: Paths
    dataset: Dataset = DATASET
    single_file: bool = True

    def preprocess(self) -> DataFrame:
        """Preprocess the input, overwriting the model table and the readable table."""
        paths = self.paths
        return preprocess(
            self.spark, paths.input, paths.model_table, paths.readable, self.dataset
        )

    def train(self) -> TrainingResult:
        """Train a model, overwriting the saved model and the prediction report."""
        paths = self.paths
        return train(
            self.spark,
            paths.model_table,
            paths.input,
            paths.model,
            paths.predictions,
            self.dataset,
        )

    def export(self) -> list[Layout]:
        """Overwrite the CSV exports of the readable table and the prediction report."""
        spark, paths = self.spark, self.paths
        return run_concurrently(
            spark,
            lambda: export_csv(
                spark, paths.readable, paths.readable_csv, self.single_file
            ),
            lambda: export_csv(
                spark, paths.predictions, paths.predictions_csv, self.single_file
            ),
        )

    def run(self) -> DataFrame:
        """Run all three steps and return a one-row summary of row counts and AUC."""
        self.preprocess()
        training_result = self.train()
        readable_layout, report_layout = self.export()
        spark, paths = self.spark, self.paths
        with scratch_scope(spark):
            readable_count, model_table_count, report_count = run_concurrently(
                spark,
                lambda: read_csv(spark, paths.readable_csv, readable_layout).count(),
                lambda: read_table(spark, paths.model_table).count(),
                lambda: read_csv(spark, paths.predictions_csv, report_layout).count(),
            )
        return create_local_table(
            spark,
            [
                (
                    readable_count,
                    model_table_count,
                    training_result.test_rows,
                    report_count,
                    training_result.auc,
                )
            ],
            "readable_rows bigint, model_rows bigint, test_rows bigint, report_rows bigint,"
            " auc double",
        )


@dataclass(frozen=True)
class DailyRun:
    """A workflow run whose tasks are started by a scheduler, possibly in separate applications.

    All runs write to the same directories. The file at ``progress_path`` records which run owns
    the outputs and which tasks have finished. Before writing, a task marks itself and all downstream
    tasks as unfinished, so partial or stale outputs are never treated as complete.
    """

    workflow: Workflow
    run_id: str
    progress_path: str

    def finished(self) -> list[str]:
        """Return the completed tasks for this run."""
        progress = read_json(self.workflow.spark, self.progress_path) or {}
        return progress["finished"] if progress.get("run_id") == self.run_id else []

    def run_task(self, task: str) -> None:
        """Run one of ``TASKS``. Rerunning a task overwrites its outputs."""
        upstream_tasks = list(TASKS[: TASKS.index(task)])
        if self.finished()[: len(upstream_tasks)] != upstream_tasks:
            raise UnfinishedTaskError(
                f"{task} needs {upstream_tasks[-1]} to finish in run {self.run_id}"
            )
        self._record(upstream_tasks)
        getattr(self.workflow, task)()
        self._record([*upstream_tasks, task])

    def resume(self) -> list[str]:
        """Resume from the first unfinished task and return the tasks that ran."""
        remaining_tasks = list(TASKS[len(self.finished()) :])
        for task in remaining_tasks:
            self.run_task(task)
        return remaining_tasks

    def _record(self, finished_tasks: list[str]) -> None:
        progress = {"run_id": self.run_id, "finished": finished_tasks}
        write_json(self.workflow.spark, self.progress_path, progress)
