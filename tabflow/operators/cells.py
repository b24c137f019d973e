"""A mergeable, binned summary of training data for fitting a classifier.

Each feature is discretised into log-scale bins, and rows with the same label and bins form a cell.
A cell stores its row count and feature sums. Its rows are similar enough to be approximated by
their mean. The summary is independent of model coefficients and row order, and it grows slowly
once the common bin combinations have been seen.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, greatest, least, lit, log2

from tabflow.operators.joint_fit import Candidate, FitResult, fit_jointly

BINS_PER_DOUBLING = 4
# Clipping bound: larger values affect the fit only by their sign, and could overflow when squared.
_MAX_MAGNITUDE = 1e20
# Weak regularisation keeps the coefficients finite while the data seen so far is separable.
_PULL = 0.1


def to_cells(df: DataFrame, features: Mapping[str, Column], label: Column) -> DataFrame:
    """Convert each row to a single-row cell, ready for ``merge_cells``."""
    sum_cols = [
        least(greatest(value, lit(-_MAX_MAGNITUDE)), lit(_MAX_MAGNITUDE)).alias(
            f"sum_{name}"
        )
        for name, value in features.items()
    ]
    cells_df = df.select(
        label.alias("label"), lit(1).cast("long").alias("rows"), *sum_cols
    )
    return cells_df.withColumns(
        {f"bin_{name}": _bin_index(col(f"sum_{name}")) for name in features}
    )


def merge_cells(cells_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Aggregate the row counts and feature sums of cells with the same label and bins."""
    totals = [
        F.sum(name).alias(name)
        for name in ["rows", *[f"sum_{name}" for name in features]]
    ]
    return cells_df.groupBy("label", *[f"bin_{name}" for name in features]).agg(*totals)


def fit_cells(cells_df: DataFrame, features: Sequence[str]) -> FitResult:
    """Fit a logistic regression to the cell means, weighted by row count."""
    means = {name: col(f"sum_{name}") / col("rows") for name in features}
    candidates = {"all rows": Candidate(pull=_PULL)}
    return fit_jointly(cells_df, means, col("label"), candidates, weight=col("rows"))[
        "all rows"
    ]


def _bin_index(value: Column) -> Column:
    """Return the log-scale bin: even for positive values, odd for negative, null for zero."""
    return 2 * floor(log2(F.abs(value)) * BINS_PER_DOUBLING) + (value < 0).cast("int")
