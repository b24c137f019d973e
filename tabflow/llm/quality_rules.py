"""Quality filtering with a learned decision list.

Sequential covering grows one conjunction of thresholds at a time on two thirds of the examples,
prunes it on the remaining third, and removes the covered examples. Aggregation runs in Spark; only
histograms with a few hundred bins per feature are collected to the driver. The result is a readable
``CASE`` expression that is applied in a single scan without a shuffle.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby, pairwise

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    floor,
    lit,
    log2,
    pmod,
    xxhash64,
)

from tabflow.functions.generators import stack_columns
from tabflow.llm.columns import restore_passthrough_columns, alias_passthrough_columns
from tabflow.llm.examples import sample_labelled_texts
from tabflow.llm.steps import materialize
from tabflow.llm.text_statistics import COUNTS, RATIOS, with_statistics
from tabflow.sources.scratch import scratch_scope

# Rejects texts that are too short or mostly repetition. Evaluated before the learned rules.
BASE_RULE = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"
FEATURES = ("n_words", *RATIOS)

_BINS_PER_DOUBLING = 8


@dataclass(frozen=True)
class DecisionList:
    """Ordered rules, each a conjunction of SQL conditions such as ``symbol_share > 0.04``."""

    rules: Sequence[Sequence[str]] = ()

    def to_sql(self) -> str:
        """Return SQL for the index of the first rule that rejects a row. The base rule is 0."""
        conditions = [BASE_RULE, *map(_conjunction, self.rules)]
        branches = [
            f"WHEN {condition} THEN {index}"
            for index, condition in enumerate(conditions)
        ]
        return "\n".join(["CASE", *branches, "END"])


def apply_rules(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Add count statistics for ``text``, plus ``base_failed``, ``rejected_by`` and ``kept``.

    Rows are evaluated independently, so ids may be null or duplicated. A null or empty text has no
    words and fails the base rule. Existing columns with the same names are overwritten.
    """
    rejected_by = expr(rules.to_sql())
    return restore_passthrough_columns(
        with_statistics(alias_passthrough_columns(docs, "text")),
        docs,
        **{name: col(name) for name in COUNTS},
        base_failed=expr(BASE_RULE),
        rejected_by=rejected_by,
        kept=rejected_by.isNull(),
    )


def learn_rules(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_examples: int = 20_000,
    max_rules: int = 12,
    max_conditions: int = 4,
    min_precision: float = 0.8,
    min_support: int = 3,
) -> DecisionList:
    """Learn rules that reject documents labelled 0, from up to ``max_examples`` labelled examples.

    Training stops at the first rule that rejects fewer than ``min_support`` bad examples, or whose
    precision is below ``min_precision`` on the pruning set or overall. Without usable labels the
    decision list is empty, and only the base rule applies.
    """
    rules: list[tuple[str, ...]] = []
    with scratch_scope(docs.sparkSession):
        sample_stats = with_statistics(
            sample_labelled_texts(docs, labels, label, max_examples)
        )
        examples = sample_stats.filter(f"NOT ({BASE_RULE})").select(
            *FEATURES,
            (col("label") == 0).alias("bad"),
            (pmod(xxhash64("text"), lit(3)) == 0).alias("for_pruning"),
        )
        # The sample is bounded and narrow, so aggregating one partition is faster than a shuffle.
        uncovered = materialize(examples).coalesce(1)
        while len(rules) < max_rules:
            unpruned = _grow_rule(uncovered.filter("NOT for_pruning"), max_conditions)
            rule = (
                _prune_rule(uncovered, unpruned, min_precision, min_support)
                if unpruned
                else ()
            )
            if not rule:
                break
            rules.append(rule)
            uncovered = uncovered.filter(f"NOT ({_conjunction(rule)})")
    return DecisionList(tuple(rules))


def _grow_rule(examples: DataFrame, max_conditions: int) -> tuple[str, ...]:
    """Greedily add the condition with the highest information gain while the gain is positive."""
    conditions: list[str] = []
    while len(conditions) < max_conditions:
        by_feature = groupby(_collect_histograms(examples), key=lambda row: row.feature)
        candidates = [
            split for _, bins in by_feature for split in _candidate_splits(list(bins))
        ]
        gain, _, condition = max(candidates, default=(0, 0, ""))
        if gain <= 0:
            break
        conditions.append(condition)
        examples = examples.filter(condition)
    return tuple(conditions)


def _collect_histograms(examples: DataFrame) -> list[Row]:
    feature_cols = {name: col(name).cast("double") for name in FEATURES}
    bins = (
        examples.select("bad", stack_columns(feature_cols, "feature", "value"))
        .groupBy("feature", floor(log2("value") * _BINS_PER_DOUBLING))
        .agg(
            F.min("value").alias("low"),
            F.max("value").alias("high"),
            count_if("bad").alias("bad"),
            count("*").alias("rows"),
        )
    )
    return sorted(bins.collect(), key=lambda row: (row.feature, row.low))


def _candidate_splits(bins: Sequence[Row]) -> Iterator[tuple[float, float, str]]:
    """Yield (FOIL gain, relative gap width, condition) for both sides of each split point."""
    all_bad = sum(bucket.bad for bucket in bins)
    all_rows = sum(bucket.rows for bucket in bins)
    bad_below = rows_below = 0
    for lower, upper in pairwise(bins):
        bad_below = bad_below + lower.bad
        rows_below = rows_below + lower.rows
        sides = {
            "<": (bad_below, rows_below),
            ">": (all_bad - bad_below, all_rows - rows_below),
        }
        threshold = _round_number_between(lower.high, upper.low)
        for operator, (n_bad, n_rows) in sides.items():
            if n_bad:
                gain = n_bad * math.log2(n_bad * all_rows / (n_rows * all_bad))
                yield gain, 1 - lower.high / upper.low, f"{lower.feature} {operator} {threshold}"


def _round_number_between(low: float, high: float) -> float:
    midpoint = (low + high) / 2
    rounded = (float(f"{midpoint:.{digits}g}") for digits in range(1, 18))
    return next(value for value in rounded if abs(value - midpoint) <= (high - low) / 4)


def _prune_rule(
    examples: DataFrame,
    unpruned: tuple[str, ...],
    min_precision: float,
    min_support: int,
) -> tuple[str, ...]:
    """Return the rule prefix that scores best on the pruning set.

    The result is empty if no prefix meets ``min_precision`` and ``min_support``.
    """
    prefixes = {
        str(n): expr(_conjunction(unpruned[:n])) for n in range(1, len(unpruned) + 1)
    }
    coverage = (
        examples.select(
            "bad", "for_pruning", stack_columns(prefixes, "length", "covered")
        )
        .filter("covered")
        .groupBy(col("length").cast("int").alias("length"))
        .agg(
            count("*").alias("rows"),
            count_if("bad").alias("bad"),
            count_if("for_pruning").alias("unseen"),
            count_if(col("bad") & col("for_pruning")).alias("unseen_bad"),
        )
    )
    eligible = [
        rule
        for rule in coverage.collect()
        if rule.bad >= max(min_support, min_precision * rule.rows)
        and rule.unseen_bad >= min_precision * rule.unseen
    ]
    if not eligible:
        return ()
    best = max(
        eligible,
        key=lambda rule: ((rule.unseen_bad + 1) / (rule.unseen + 2), -rule.length),
    )
    return unpruned[: best.length]


def _conjunction(conditions: Sequence[str]) -> str:
    return " AND ".join(conditions)
