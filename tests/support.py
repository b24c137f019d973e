"""Test helpers: DuckDB result comparisons and brute-force reference statistics."""

import csv
import math
import uuid
from contextlib import contextmanager
from functools import cache
from pathlib import Path

import duckdb
import numpy as np

_SPARK_TYPES = {
    "INTEGER": "int",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "VARCHAR": "string",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


@cache
def database(data_dir):
    """Return a cached DuckDB connection with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def run_duckdb_query(data_dir, sql):
    """Run a DuckDB query and return the result as a pandas DataFrame."""
    return database(data_dir).execute(sql).df()


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session configuration."""
    original_conf = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def write_csv_file(path, rows, line_end="\n"):
    """Write rows with the standard library CSV writer and return the path as a string."""
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", newline="", encoding="utf-8") as file:
        csv.writer(file, lineterminator=line_end).writerows(rows)
    return str(path)


def read_csv_file(path):
    """Read all rows of a file with the standard library CSV reader."""
    with path.open(newline="", encoding="utf-8") as file:
        return list(csv.reader(file))


def physical_plan(df):
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def partition_row_counts(df):
    """Return the row counts of non-empty partitions in ascending order."""
    counts_df = df.selectExpr("spark_partition_id() AS part").groupBy("part").count()
    return sorted(row["count"] for row in counts_df.collect())


@contextmanager
def finished_stages(spark):
    """Yield a list that is populated on exit with metrics for the stages run in the block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    stages = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield stages
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    ids = {
        stage_id
        for job in jobs
        for stage_id in job.stageIds
        if tracker.getStageInfo(stage_id)
    }
    stages += [
        stage for stage in map(store.lastStageAttempt, ids) if stage.numCompleteTasks()
    ]


def assert_matches_sql(df, sql, data_dir):
    """Assert that the DataFrame's schema and rows match the result of a DuckDB query."""
    cursor = database(data_dir).execute(sql)
    types = [
        (name, _SPARK_TYPES.get(str(dtype), dtype))
        for name, dtype, *_ in cursor.description
    ]
    assert df.dtypes == types, f"{df.dtypes} != {types}"
    assert_rows(df, cursor.fetchall())


def assert_rows(df, expected_rows):
    """Assert row equality, ignoring order and comparing doubles to nine significant digits."""
    actual, expected = (
        sorted(map(tuple, rows), key=_row_sort_key)
        for rows in (df.collect(), expected_rows)
    )
    for row, expected_row in zip(actual, expected):
        matches = len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        )
        assert matches, f"{row} != {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, not {len(expected)}"


def _values_match(value, wanted):
    if isinstance(value, float) and isinstance(wanted, (int, float)):
        both_nan = math.isnan(value) and math.isnan(wanted)
        return both_nan or math.isclose(value, wanted, rel_tol=1e-9, abs_tol=1e-11)
    return value == wanted


def _row_sort_key(row):
    exact_key = [repr(None if isinstance(value, float) else value) for value in row]
    return exact_key, [
        f"{value + 0.0:.6e}" if isinstance(value, float) else "" for value in row
    ]


def probabilities(coefficients, features):
    """Compute each row's logistic probability. `coefficients` is the intercept, then weights."""
    return np.exp(-np.logaddexp(0, -margins(coefficients, features)))


def margins(coefficients, features):
    """Compute each row's margin, summing row-wise so that identical rows tie exactly."""
    return coefficients[0] + (np.asarray(features, dtype=float) * coefficients[1:]).sum(
        axis=1
    )


def mean_log_loss(coefficients, features, labels):
    """Compute the mean log loss using the natural logarithm."""
    signs = np.where(np.asarray(labels) == 1, -1, 1)
    return float(np.logaddexp(0, signs * margins(coefficients, features)).mean())


def fit_reference_coefficients(features, labels, penalty=0.0):
    """Fit the intercept and weights on all rows by iteratively reweighted least squares (IRLS)."""
    features = np.asarray(features, dtype=float)
    labels = np.asarray(labels, dtype=float)
    design = np.column_stack([np.ones(len(labels)), features])
    ridge = np.diag(np.sqrt(penalty * len(labels)) * design.std(axis=0, ddof=1))
    coefs = np.zeros(design.shape[1])
    for _ in range(30):
        fitted = probabilities(coefs, features)
        sqrt_weights = np.sqrt(np.maximum(fitted * (1 - fitted), 1e-12))
        target = sqrt_weights * (design @ coefs) + (labels - fitted) / sqrt_weights
        system = np.vstack([design * sqrt_weights[:, None], ridge])
        coefs = np.linalg.lstsq(system, np.concatenate([target, np.zeros(len(coefs))]))[
            0
        ]
    return coefs


def pair_outcomes(scores, labels):
    """Return a positives-by-negatives matrix: 1 if the positive is higher, 0.5 if tied, else 0."""
    scores = np.asarray(scores)
    labels = np.asarray(labels)
    positive = scores[labels == 1, None]
    negative = scores[None, labels == 0]
    return (positive > negative) + np.float32(0.5) * (positive == negative)


def pairwise_auc(scores, labels):
    """Compute the exact AUC by comparing every positive-negative pair."""
    return float(pair_outcomes(scores, labels).mean(dtype=float))
