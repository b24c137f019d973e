"""Imputation means and category vocabularies, computed in a single pass over a table.

*Aggregates* hold ``row_count`` and ``total`` per ``feature`` and ``category``. They are additive,
so they can be stored per period or as streaming state. *Statistics* are derived from them:
``statistic`` is the mean of a numeric column (whose category is null) or the index of a category.
"""

from collections.abc import Sequence
from itertools import groupby

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    col,
    desc,
    get,
    lit,
    posexplode,
    try_divide,
    when,
)

from tabflow.functions.literals import array_literal
from tabflow.functions.numeric import finite_or_null
from tabflow.operators.features import FeatureSpec
from tabflow.operators.ordering import add_row_numbers
from tabflow.sources.scratch import stored
from tabflow.sources.tables import create_local_table

STATISTICS_SCHEMA = (
    "feature string, category string, row_count bigint, statistic double"
)
# Maximum number of statistics to collect and inline as literals; larger sets stay distributed.
INLINE_LIMIT = 1_000


def aggregate_features(
    rows: DataFrame, spec: FeatureSpec, by: Sequence[str] = ()
) -> DataFrame:
    """Count categories after imputation and sum each mean-imputed column. Supports streaming."""
    # Explode to one row per feature. Group by position instead of name, and use an empty string
    # instead of null for numeric features, because Spark aggregates on such keys much faster.
    numeric_values = array(*[finite_or_null(col(name)) for name in spec.mean_fills])
    string_values = array(
        *[lit("") for _ in spec.mean_fills], *map(spec.category, spec.categories)
    )
    exploded_df = spec.extract(rows).select(
        *by,
        numeric_values.cast("array<double>").alias("numbers"),
        posexplode(string_values.cast("array<string>")).alias("position", "text"),
    )
    numeric_value = get("numbers", "position")
    category = when(col("position") >= len(spec.mean_fills), col("text"))
    aggregates_df = exploded_df.groupBy(*by, "position", "text").agg(
        (F.count(category) + F.count(numeric_value)).alias("row_count"),
        F.sum(numeric_value).alias("total"),
    )
    feature_names = array_literal([*spec.mean_fills, *spec.categories], "array<string>")
    feature = get(feature_names, "position").alias("feature")
    return aggregates_df.select(
        *by, feature, category.alias("category"), "row_count", "total"
    )


def merge_aggregates(aggregates_df: DataFrame) -> DataFrame:
    """Merge partial aggregates computed over disjoint sets of rows."""
    return aggregates_df.groupBy("feature", "category").agg(
        F.sum("row_count").alias("row_count"), F.sum("total").alias("total")
    )


def to_statistics(aggregates_df: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Compute means and index categories by descending frequency, breaking ties in byte order."""
    local_rows = collect_if_small(aggregates_df)
    if local_rows is not None:
        return create_local_table(
            aggregates_df.sparkSession,
            _compute_local_statistics(local_rows, spec),
            STATISTICS_SCHEMA,
        )

    aggregates_df = stored(aggregates_df)
    mean = try_divide("total", "row_count")
    means_df = aggregates_df.filter(col("feature").isin(*spec.mean_fills)).withColumn(
        "statistic", mean
    )
    return stored(
        means_df.unionByName(rank_by_frequency(aggregates_df, by=["feature"])).drop(
            "total"
        )
    )


def fit_statistics(rows: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Compute a table's imputation means and category indices."""
    return to_statistics(aggregate_features(rows, spec), spec)


def rank_by_frequency(counts_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add each non-null category's frequency rank as ``statistic``, for vocabularies of any size."""
    non_null_df = counts_df.filter(col("category").isNotNull())
    ranked_df = add_row_numbers(
        non_null_df, [desc("row_count"), asc("category")], "statistic", by
    )
    return ranked_df.withColumn("statistic", col("statistic").cast("double"))


def collect_if_small(rows: DataFrame) -> list[Row] | None:
    """Collect all rows if there are at most ``INLINE_LIMIT``; otherwise return ``None``."""
    head = rows.take(INLINE_LIMIT + 1)
    return head if len(head) <= INLINE_LIMIT else None


def are_few(count: Column) -> Column:
    """Check whether a vocabulary of this size can be collected and inlined as a literal."""
    return count <= INLINE_LIMIT


def find_high_cardinality_features(stats_df: DataFrame) -> list[str]:
    """Return the features with more than ``INLINE_LIMIT`` categories."""
    cardinality_df = stats_df.groupBy("feature").count()
    return [
        row.feature for row in cardinality_df.filter(~are_few(col("count"))).collect()
    ]


def _compute_local_statistics(aggregates: list[Row], spec: FeatureSpec) -> list[tuple]:
    numeric_rows = {
        row.feature: row for row in aggregates if row.category is None and row.row_count
    }
    means = {
        name: (row.row_count, row.total / row.row_count)
        for name, row in numeric_rows.items()
    }
    statistics = [(name, None, *means.get(name, (0, None))) for name in spec.mean_fills]
    category_rows = [row for row in aggregates if row.category is not None]
    category_rows.sort(
        key=lambda row: (row.feature, -row.row_count, row.category.encode())
    )
    for feature, vocabulary in groupby(category_rows, key=lambda row: row.feature):
        for index, row in enumerate(vocabulary):
            statistics.append((feature, row.category, row.row_count, float(index)))
    return statistics
