"""CLI commands for batch jobs and reports."""

import inspect
from argparse import Namespace
from datetime import datetime

from tabflow.cli.arguments import (
    CONF_OPTION,
    DATASET_OPTION,
    CommandGroup,
    dataset,
    option,
    get_spark_session,
)
from tabflow.jobs.daily import TASKS, DailyRun, Paths, Workflow
from tabflow.jobs.export import export_csv
from tabflow.jobs.ingest import ingest_deliveries
from tabflow.jobs.preprocess import preprocess
from tabflow.jobs.retrain import retrain_and_promote
from tabflow.jobs.score import score_deliveries, score_received
from tabflow.jobs.train import train
from tabflow.operators.classifier import Classifier
from tabflow.operators.registry import ModelVersion
from tabflow.passengers import FEATURES
from tabflow.plans.catalog import PLANS
from tabflow.sources.tables import read_table, write_table
from tabflow.streaming.scoring import current_predictions

commands = CommandGroup(CONF_OPTION)

_MANY_FILES_OPTION = option(
    "--many-files", action="store_true", help="write one CSV file per task"
)
_TASK_OPTION = option("--task", choices=TASKS, help="run only this task")
_OUTPUT_DIR_OPTION = option(
    "--output-dir", help="keep the whole result, and any tables or models, here"
)


@commands.declare("run input output_dir", DATASET_OPTION, _MANY_FILES_OPTION)
def _run(args: Namespace) -> None:
    """Preprocess, train and export in one application."""
    _build_workflow(args).run().show(truncate=False)


@commands.declare("preprocess input model_table readable", DATASET_OPTION)
def _preprocess(args: Namespace) -> None:
    """Build the model table and the readable feature table from a raw CSV."""
    preprocess(
        get_spark_session(args),
        args.input,
        args.model_table,
        args.readable,
        dataset(args),
    )


@commands.declare("train model_table input model predictions", DATASET_OPTION)
def _train(args: Namespace) -> None:
    """Train on a model table, then save the model and the holdout prediction report."""
    train(
        get_spark_session(args),
        args.model_table,
        args.input,
        args.model,
        args.predictions,
        dataset(args),
    )


@commands.declare("export table csv", _MANY_FILES_OPTION)
def _export(args: Namespace) -> None:
    """Export a Parquet table as CSV with a header row."""
    export_csv(
        get_spark_session(args), args.table, args.csv, single_file=not args.many_files
    )


@commands.declare(
    "daily run_id input output_dir", _TASK_OPTION, DATASET_OPTION, _MANY_FILES_OPTION
)
def _run_daily(args: Namespace) -> None:
    """Run one task of a scheduled run, or all of its unfinished tasks."""
    run = DailyRun(
        _build_workflow(args), args.run_id, f"{args.output_dir}/progress.json"
    )
    if args.task:
        run.run_task(args.task)
    else:
        run.resume()


@commands.declare("ingest deliveries table quarantine", DATASET_OPTION)
def _ingest(args: Namespace) -> None:
    """Load a directory of CSV deliveries into a typed table, quarantining invalid records."""
    layout = dataset(args).declared_layout()
    ingest_deliveries(
        get_spark_session(args), args.deliveries, args.table, args.quarantine, layout
    )


@commands.declare("score model deliveries csv quarantine", DATASET_OPTION)
def _score(args: Namespace) -> None:
    """Score a directory of CSV deliveries with a saved model and write the predictions as CSV."""
    spark = get_spark_session(args)
    layout = dataset(args).declared_layout()
    classifier = Classifier.load(spark, args.model)
    score_deliveries(
        spark, args.deliveries, classifier, args.csv, args.quarantine, layout
    )


@commands.declare("score-received registry bookings table start end")
def _score_received(args: Namespace) -> None:
    """Score bookings received in [start, end) (ISO timestamps, UTC) and add them to a table."""
    spark = get_spark_session(args)
    classifier = ModelVersion.current(
        read_table(spark, args.registry), FEATURES
    ).classifier
    start = datetime.fromisoformat(args.start)
    end = datetime.fromisoformat(args.end)
    score_received(read_table(spark, args.bookings), classifier, args.table, start, end)


@commands.declare("retrain passengers bookings outcomes registry")
def _retrain(args: Namespace) -> None:
    """Retrain with labelled bookings, and add the model to the registry if it is better."""
    paths = args.passengers, args.bookings, args.outcomes, args.registry
    tables = [read_table(get_spark_session(args), path) for path in paths]
    retrain_and_promote(*tables, publish_path=args.registry).show(truncate=False)


@commands.declare("snapshot-current table output")
def _snapshot_current(args: Namespace) -> None:
    """Snapshot the stream-current table as plain Parquet with one row per passenger."""
    write_table(
        current_predictions(args.table).read(get_spark_session(args)), args.output
    )


@commands.declare("report name data_dir", _OUTPUT_DIR_OPTION)
def _run_report(args: Namespace) -> None:
    """Run a built-in report on a directory of Parquet tables."""
    if args.name not in PLANS:
        raise ValueError(
            f"There is no report named {args.name}; `tabflow reports` lists them"
        )
    plan = PLANS[args.name]
    accepts_output_dir = "output_dir" in inspect.signature(plan).parameters
    options = {"output_dir": args.output_dir} if accepts_output_dir else {}
    result_df = plan(get_spark_session(args), args.data_dir, **options)
    if args.output_dir:
        write_table(result_df, f"{args.output_dir}/result")
    else:
        result_df.show(truncate=False)


@commands.declare("reports")
def _list_reports(_args: Namespace) -> None:
    """List the built-in reports."""
    print(
        "\n".join(
            f"{name:27}{plan.__doc__.splitlines()[0]}" for name, plan in PLANS.items()
        )
    )


def _build_workflow(args: Namespace) -> Workflow:
    paths = Paths.under(args.output_dir, args.input)
    return Workflow(
        get_spark_session(args), paths, dataset(args), single_file=not args.many_files
    )
