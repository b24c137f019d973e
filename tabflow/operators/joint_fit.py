"""Fit multiple logistic regressions to convergence in a few shared passes over a table.

Spark ML fits one model at a time and needs dozens of passes to converge. Cross-validation,
ablation and the like would multiply those passes by the number of models. Here one pass aggregates
the loss, gradient and information matrix of every candidate, and Newton's method converges in about
six passes. Only those aggregates are collected to the driver. Their size is quadratic in the number
of features, so this suits tens of features, not thousands.
"""

import logging
from collections.abc import Collection, Hashable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from tabflow.execution import cached
from tabflow.operators.classifier import Coefficients, StoppingCriteria

Name = TypeVar("Name", bound=Hashable)

# The tolerance bounds the last step's change in the margins; the residual error is about its square.
CONVERGENCE_BUDGET = StoppingCriteria(max_iterations=100, tolerance=1e-5)

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class FitResult:
    """Fitted ``terms`` (the intercept, then the weights) and their Fisher information matrix.

    If ``converged`` is false, the terms are the best found within the iteration limit.
    """

    terms: np.ndarray
    information: np.ndarray
    rows: int = 0
    iterations: int = 0
    converged: bool = False

    @property
    def coefficients(self) -> Coefficients:
        """The fitted terms as ``Coefficients``, for scoring."""
        intercept, *weights = self.terms.tolist()
        return Coefficients(intercept, weights, self.iterations, self.rows)

    @property
    def standard_errors(self) -> np.ndarray:
        """The standard error of each term, from the inverse of the Fisher information."""
        return np.sqrt(np.diag(_scaled_pseudo_inverse(self.information)))


@dataclass(frozen=True)
class FeatureMapping:
    """A candidate-specific encoding of a feature, derived from the shared input columns.

    Reads ``column``, optionally replaces nulls with ``fill``, and optionally uses the result as an
    index into the lookup ``table``.
    """

    column: str
    fill: float | None = None
    table: Sequence[float] | None = None


@dataclass(frozen=True)
class Candidate:
    """The configuration of one model to fit.

    Attributes:
        cohorts: The cohorts to train on; ``None`` means all rows.
        dropped: Features whose weight is fixed at zero.
        penalty: L2 regularisation strength. Adds ``penalty / 2`` times the squared standardised
            weights to the mean loss.
        pull: Gaussian prior precision. Adds ``pull / 2`` times the squared terms to the total
            loss, so its effect decreases as the row count grows.
        recodings: Candidate-specific encodings, keyed by feature name.
    """

    cohorts: Collection[int] | None = None
    dropped: Collection[str] = ()
    penalty: float = 0.0
    pull: float = 0.0
    recodings: Mapping[str, FeatureMapping] = field(default_factory=dict)


def fit_jointly(
    rows: DataFrame,
    features: Mapping[str, Column],
    label: Column,
    candidates: Mapping[Name, Candidate],
    cohort: Column | None = None,
    budget: StoppingCriteria = CONVERGENCE_BUDGET,
    weight: Column | None = None,
) -> dict[Name, FitResult]:
    """Fit every candidate to rows with finite features and labels 0 or 1. Each row is cached once.

    ``cohort`` is a low-cardinality integer expression, such as a fold ID, used to select each
    candidate's training rows. ``weight`` is each row's frequency weight. If the optimum is not
    unique, one of the optima is returned. Logs a warning if a fit does not converge within
    ``budget``.
    """
    source_cols = [
        mapping.column
        for candidate in candidates.values()
        for mapping in candidate.recodings.values()
    ]
    columns = {
        **features,
        **{name: col(name) for name in source_cols if name not in features},
    }
    solvers = {
        name: _NewtonSolver(candidate, [*features], [*columns])
        for name, candidate in candidates.items()
    }
    block_cols = [
        label,
        lit(1) if weight is None else weight,
        lit(1),
        *columns.values(),
    ]
    with cached(
        _pack_blocks(rows, block_cols, lit(0) if cohort is None else cohort)
    ) as blocks_df:
        for _ in range(budget.max_iterations):
            active_solvers = [
                solver for solver in solvers.values() if not solver.estimate.converged
            ]
            if not active_solvers:
                break
            for solver, stats in zip(
                active_solvers,
                _aggregate_blocks(blocks_df, len(block_cols), active_solvers),
            ):
                solver.advance(stats, budget.tolerance)
    if unconverged := [
        name for name, solver in solvers.items() if not solver.estimate.converged
    ]:
        _log.warning(
            "The fits %s did not converge in %d passes",
            unconverged,
            budget.max_iterations,
        )
    return {name: solver.estimate for name, solver in solvers.items()}


@dataclass(frozen=True)
class _NewtonStats:
    rows: int
    loss: float
    gradient: np.ndarray
    information: np.ndarray


class _NewtonSolver:
    """Newton's method for one candidate; backtracks to a quarter step if the loss increases."""

    def __init__(self, candidate: Candidate, features: list[str], columns: list[str]):
        num_terms = len(features) + 1
        self.candidate = candidate
        self.recodings = [
            (
                1 + features.index(name),
                1 + columns.index(mapping.column),
                mapping.fill,
                mapping.table,
            )
            for name, mapping in candidate.recodings.items()
        ]
        self.free = np.array(
            [True, *[name not in candidate.dropped for name in features]]
        )
        self.terms = np.zeros(num_terms)
        self.step = np.zeros(num_terms)
        self.pull = candidate.pull * np.eye(num_terms)
        self.estimate = FitResult(self.terms, self.pull)
        self.least_loss = np.inf
        self.passes = 0

    def advance(self, stats: _NewtonStats, tolerance: float) -> None:
        """Run one iteration using the statistics computed at the current terms."""
        self.passes += 1
        if stats.rows == 0:
            self.estimate = replace(self.estimate, converged=True)
            return
        if self.passes == 1:
            if not np.isfinite(stats.information).all():
                raise ValueError(
                    "Cannot fit: a feature is missing, infinite or too large"
                )
            self.pull = self.pull + self.candidate.penalty * stats.rows * np.diag(
                _variances(stats)
            )

        loss = stats.loss + self.terms @ self.pull @ self.terms / 2
        if not loss <= self.least_loss * (1 + 1e-12):
            self.step = self.step / 4
            self.terms = self.estimate.terms - self.step
            return

        gradient = stats.gradient + self.pull @ self.terms
        information = (stats.information + self.pull) * np.outer(self.free, self.free)
        self.step = (_scaled_pseudo_inverse(information) @ gradient) * self.free
        # When an extreme outlier dominates the curvature, steps are tiny even far from the optimum.
        # The curvature keeps decreasing in that case, which distinguishes it from convergence.
        curvature_stable = (
            np.diag(information) >= 0.8 * np.diag(self.estimate.information)
        ).all()
        threshold = tolerance**2 * stats.rows
        converged = bool(
            curvature_stable and gradient @ self.step <= threshold or loss <= threshold
        )
        accepted_terms, self.terms, self.least_loss = (
            self.terms,
            self.terms - self.step,
            loss,
        )
        best_terms = self.terms if converged else accepted_terms
        self.estimate = FitResult(
            best_terms, information, stats.rows, self.passes, converged
        )


def _variances(stats: _NewtonStats) -> np.ndarray:
    """Return the sample variance of each design matrix column.

    ``stats`` must be computed with all terms at zero, where every row has the same curvature.
    """
    moments = stats.information / stats.information[0, 0]
    population_variances = np.maximum(np.diag(moments) - moments[0] ** 2, 0.0)
    return population_variances * stats.rows / max(stats.rows - 1, 1)


def _scaled_pseudo_inverse(information: np.ndarray) -> np.ndarray:
    """Compute a pseudo-inverse that is robust to feature scale and collinear features."""
    scale = np.sqrt(np.diag(information))
    scale = np.where(scale > 0, scale, 1.0)
    scale_matrix = np.outer(scale, scale)
    return (
        np.linalg.pinv(information / scale_matrix, rcond=1e-13, hermitian=True)
        / scale_matrix
    )


def _pack_blocks(
    rows: DataFrame, columns: Sequence[Column], cohort: Column
) -> DataFrame:
    """Pack columns into a matrix per Arrow batch and cohort, so later passes skip row conversion."""

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cohorts, *values = [
                column.to_numpy(zero_copy_only=False) for column in batch.columns
            ]
            matrix = np.vstack(values)
            for cohort_id in np.unique(cohorts):
                block = matrix[:, cohorts == cohort_id].tobytes()
                yield pa.record_batch({"cohort": [int(cohort_id)], "block": [block]})

    double_cols = [
        column.cast("double").alias(f"x{i}") for i, column in enumerate(columns)
    ]
    projected_df = rows.select(cohort.cast("bigint").alias("cohort"), *double_cols)
    return projected_df.mapInArrow(pack_partition, "cohort bigint, block binary")


def _aggregate_blocks(
    blocks_df: DataFrame, num_columns: int, solvers: Sequence[_NewtonSolver]
) -> list[_NewtonStats]:
    """Aggregate the statistics for every solver in one pass.

    The task closures capture only plain values, so executors need only numpy and Arrow.
    """
    num_terms = len(solvers[0].terms)
    shape = (len(solvers), 2 + num_terms + num_terms * num_terms)
    solver_states = [
        (solver.candidate.cohorts, solver.recodings, solver.terms) for solver in solvers
    ]

    def build_design_matrix(
        columns: np.ndarray, recodings: Sequence[tuple]
    ) -> np.ndarray:
        design = columns[:num_terms].copy() if recodings else columns[:num_terms]
        for term_idx, source_idx, fill, table in recodings:
            values = (
                columns[source_idx]
                if fill is None
                else np.nan_to_num(columns[source_idx], nan=fill)
            )
            design[term_idx] = (
                values if table is None else np.take(table, values.astype(int))
            )
        return design

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(shape)
        for batch in batches:
            for cohort_id, block in zip(batch["cohort"].to_pylist(), batch["block"]):
                matrix = np.frombuffer(block.as_buffer()).reshape(num_columns, -1)
                labels, weights = matrix[:2]
                for total, (cohorts, recodings, terms) in zip(totals, solver_states):
                    if cohorts is not None and cohort_id not in cohorts:
                        continue
                    design = build_design_matrix(matrix[2:], recodings)
                    margins = terms @ design
                    odds = np.exp(-np.abs(margins))
                    max_class_prob = 1 / (1 + odds)
                    signs = 1 - 2 * labels
                    errors = signs * np.where(
                        signs * margins > 0, max_class_prob, odds * max_class_prob
                    )
                    total[0] += weights.sum()
                    total[1] += weights @ (
                        np.log1p(odds) + np.maximum(signs * margins, 0)
                    )
                    total[2 : 2 + num_terms] += design @ (weights * errors)
                    curvatures = weights * odds * max_class_prob**2
                    total[2 + num_terms :] += ((design * curvatures) @ design.T).ravel()
        yield pa.record_batch({"cell": np.arange(totals.size), "value": totals.ravel()})

    partial_sums_df = blocks_df.mapInArrow(sum_partition, "cell bigint, value double")
    totals = np.zeros(shape)
    for flat_idx, value in partial_sums_df.groupBy("cell").sum("value").collect():
        totals.flat[flat_idx] = value
    return [
        _NewtonStats(
            int(total[0]),
            total[1],
            total[2 : 2 + num_terms],
            total[2 + num_terms :].reshape(num_terms, num_terms),
        )
        for total in totals
    ]
