"""Data quality checks for column values and keys."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    isnull,
    lead,
    lit,
    struct,
    try_subtract,
    when,
    xxhash64,
)

from tabflow.functions.numeric import is_finite
from tabflow.functions.text import concat_matching_names
from tabflow.operators.ordering import (
    RANGE_COL,
    assign_range_ids,
    repartition_by_range_id,
)
from tabflow.schema import require_columns, verbatim
from tabflow.sources.scratch import stored


@dataclass(frozen=True)
class ValidationRule:
    """A named predicate on one column. Nulls fail unless ``null_passes`` is set."""

    name: str
    column: str
    test: Callable[[Column], Column]
    null_passes: bool = False

    def is_broken(self) -> Column:
        """Return a non-null condition that is true for rows that violate the rule."""
        return ~coalesce(self.test(col(self.column)), lit(self.null_passes))


def one_of(*allowed: str | int) -> Callable[[Column], Column]:
    """Build a check that a value exactly matches one of the allowed values."""
    return lambda value: value.isin(*allowed)


def within(
    low: float = -math.inf, high: float = math.inf
) -> Callable[[Column], Column]:
    """Build a check that a value is finite and within the inclusive bounds."""
    return lambda value: is_finite(value) & value.between(low, high)


def contains_all(*substrings: str) -> Callable[[Column], Column]:
    """Build a check that a string contains all the given substrings."""
    return lambda text: reduce(
        and_, [text.contains(substring) for substring in substrings]
    )


def matches(pattern: str) -> Callable[[Column], Column]:
    """Build a check that the regex matches anywhere in a string."""
    return lambda text: text.rlike(pattern)


def count_violations(df: DataFrame, rules: Sequence[ValidationRule]) -> DataFrame:
    """Return one row per rule with total, null and non-null failure counts, in a single pass."""
    require_columns(df, [rule.column for rule in rules])
    rule_counts = [
        struct(
            lit(rule.name).alias("rule_name"),
            count("*").alias("total_rows"),
            count_if(isnull(rule.column)).alias("null_rows"),
            count_if(~rule.test(col(rule.column))).alias("failed_rows"),
        )
        for rule in rules
    ]
    return df.agg(array(*rule_counts).alias("findings")).select(inline("findings"))


def violates_any(rules: Sequence[ValidationRule]) -> Column:
    """Return a condition that is true for rows that violate at least one rule."""
    return reduce(lambda acc, rule: acc | rule.is_broken(), rules, lit(False))


def split_valid_invalid(
    df: DataFrame, rules: Sequence[ValidationRule]
) -> tuple[DataFrame, DataFrame]:
    """Split into valid and invalid rows; invalid rows list their violations in ``failed_rules``."""
    require_columns(df, [rule.column for rule in rules])
    is_invalid = violates_any(rules)
    failed_rules = concat_matching_names(
        {rule.name: rule.is_broken() for rule in rules}
    )
    return df.filter(~is_invalid), df.filter(is_invalid).withColumn(
        "failed_rules", failed_rules
    )


def find_key_anomalies(df: DataFrame, key: str) -> DataFrame:
    """Find gaps and duplicates in an integer key that should be sequential.

    Each ``finding`` is a ``gap`` (``amount`` missing ids from ``first_id`` to ``last_id``), a
    ``repeat`` (one id on ``amount`` identical rows) or a ``conflict`` (one id on differing rows).
    Rows are compared by a 64-bit hash, so only ids and hashes are shuffled.
    """
    value_cols = [verbatim(name) for name in df.columns if name != key]
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    row_hash = xxhash64(lit(0), *value_cols, *[isnull(column) for column in value_cols])
    id_counts_df = (
        df.filter(col(key).isNotNull())
        .groupBy(col(key).cast("bigint").alias("id"))
        .agg(
            count("*").alias("amount"),
            (F.min(row_hash) < F.max(row_hash)).alias("differ"),
        )
    )
    ids_df = stored(assign_range_ids(id_counts_df, ["id"]))

    duplicates_df = ids_df.filter(col("amount") > 1).select(
        when(col("differ"), "conflict").otherwise("repeat").alias("finding"),
        col("id").alias("first_id"),
        col("id").alias("last_id"),
        "amount",
    )
    next_in_range = lead("id").over(Window.partitionBy(RANGE_COL).orderBy("id"))
    bounds_df = ids_df.groupBy(RANGE_COL).agg(
        F.min("id").alias("first"), F.max("id").alias("id")
    )
    adjacent_ids_df = (
        repartition_by_range_id(ids_df)
        .select("id", next_in_range.alias("next"))
        .unionByName(
            bounds_df.select(
                "id", lead("first").over(Window.orderBy(RANGE_COL)).alias("next")
            )
        )
    )
    gaps_df = adjacent_ids_df.filter(col("next") - 1 > col("id")).select(
        lit("gap").alias("finding"),
        (col("id") + 1).alias("first_id"),
        (col("next") - 1).alias("last_id"),
        try_subtract(col("next") - 1, col("id")).alias("amount"),
    )
    return gaps_df.unionByName(duplicates_df)
