"""Data profiling: column statistics, cardinality, quantiles, label rates and correlations."""

from collections.abc import Sequence
from itertools import combinations, combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    get,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    percentile_approx,
    posexplode,
    struct,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.types import DoubleType, FloatType, IntegralType, StructField

from tabflow.functions.generators import stack_columns
from tabflow.functions.numeric import finite_or_null, is_finite
from tabflow.functions.text import blank_to_null, concat_matching_names
from tabflow.schema import verbatim
from tabflow.sources.tables import create_local_table

# 2^14 registers give a distinct count with a standard error of 0.8%.
_SKETCH_BITS = 14


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute each column's missing-value counts, exact distinct count and range in one pass.

    NaN, infinities and empty strings are counted in ``void_rows`` and excluded from the value
    statistics. Counts are aggregated map-side, so a frequent value is shuffled only once per task.
    """
    unpivoted_df = df.select(
        inline(array(*[_to_typed_struct(field) for field in df.schema]))
    )
    column_names_df = create_local_table(
        df.sparkSession, [(name,) for name in df.columns], "column_name string"
    )
    value_counts_df = (
        unpivoted_df.groupBy(*unpivoted_df.columns)
        .count()
        .unionByName(column_names_df, allowMissingColumns=True)
    )

    count = col("count")
    numeric_value = coalesce(
        col("whole").cast("double"), finite_or_null(col("fraction"))
    )
    text_length = length(blank_to_null(col("text")))
    is_invalid = ~is_finite(col("fraction")) | (col("text") == "")
    is_null = isnull("whole") & isnull("fraction") & isnull("text")

    def count_rows_where(condition: Column) -> Column:
        return coalesce(F.sum(when(condition, count)), lit(0))

    return value_counts_df.groupBy("column_name").agg(
        count_rows_where(lit(True)).alias("total_rows"),
        count_rows_where(is_null).alias("null_rows"),
        count_rows_where(is_invalid).alias("void_rows"),
        (F.count(numeric_value) + F.count(text_length)).alias("distinct_values"),
        F.min(numeric_value).alias("min_value"),
        F.max(numeric_value).alias("max_value"),
        try_divide(
            F.sum(numeric_value * count), count_rows_where(numeric_value.isNotNull())
        ).alias("mean_value"),
        F.max(text_length).alias("max_length"),
    )


def estimate_cardinality(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's non-null count and a HyperLogLog estimate of its distinct count."""

    def estimate_column(name: str) -> Column:
        # Hash the values first, because the sketch ignores empty strings.
        hashed = when(isnotnull(name), xxhash64(name))
        return struct(
            lit(name).alias("column_name"),
            F.count(name).alias("filled_rows"),
            hll_sketch_estimate(hll_sketch_agg(hashed, _SKETCH_BITS)).alias(
                "approx_distinct"
            ),
        )

    return df.agg(array(*map(estimate_column, columns)).alias("columns")).select(
        inline("columns")
    )


def estimate_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    percentiles: Sequence[int],
    by: Sequence[str] = (),
    accuracy: int = 5_000,
) -> DataFrame:
    """Estimate quantiles of each column's finite values.

    The relative rank error is at most ``1 / accuracy``.
    """
    finite_cols = {name: finite_or_null(col(name)) for name in columns}
    probabilities = [percentile / 100 for percentile in percentiles]
    quantiles_df = (
        df.select(*by, stack_columns(finite_cols, "feature", "value"))
        .groupBy(*by, "feature")
        .agg(
            F.count("value").alias("value_count"),
            percentile_approx("value", probabilities, accuracy).alias("values"),
        )
    )
    return quantiles_df.select(
        "*", posexplode("values").alias("position", "approx_value")
    ).select(
        *by,
        "feature",
        get(lit(list(percentiles)), "position").alias("pct"),
        "value_count",
        "approx_value",
    )


def compute_label_rates(
    df: DataFrame, label_col: str, dimensions: Sequence[str]
) -> DataFrame:
    """Compute the ``rate`` of label 1 for every subset of the dimensions, named in ``grouped_by``.

    Rows are pre-aggregated at the finest grain, so the cube never replicates raw rows per subset.
    """
    aggregated_df = df.groupBy(*dimensions).agg(
        F.count("*").alias("row_count"),
        count_if(col(label_col) == 1).alias("positives"),
    )
    grouping_set = concat_matching_names(
        {name: grouping(name) == 0 for name in dimensions}
    )
    cube_df = aggregated_df.cube(*dimensions).agg(
        grouping_set.alias("subset"),
        F.sum("row_count").alias("row_count"),
        F.sum("positives").alias("positives"),
    )
    return cube_df.select(
        coalesce(blank_to_null(col("subset")), lit("all")).alias("grouped_by"),
        *dimensions,
        "row_count",
        "positives",
        (col("positives") / col("row_count")).alias("rate"),
    )


def compute_correlations(df: DataFrame) -> DataFrame:
    """Compute the Pearson correlation of every pair of columns, which must be numeric and non-null.

    The result is null if either column is constant. One aggregation sums all products. Values are
    shifted by the first row, which keeps the sums numerically stable for columns far from zero.
    """
    columns = df.columns
    offsets = df.first() or [0] * len(columns)
    shifted_cols = {
        name: verbatim(name).cast("double") - offset
        for name, offset in zip(columns, offsets)
    }
    column_pairs = list(combinations_with_replacement(columns, 2))
    count, *sums = df.agg(
        F.count("*"),
        *[F.sum(value) for value in shifted_cols.values()],
        *[F.sum(shifted_cols[a] * shifted_cols[b]) for a, b in column_pairs],
    ).first()
    totals = dict(zip([*columns, *column_pairs], sums))

    def comoment(a: str, b: str) -> float:
        return totals[a, b] - totals[a] * totals[b] / count if count else 0.0

    def correlation(a: str, b: str) -> float | None:
        if min(comoment(a, a), comoment(b, b)) <= 0:
            return None
        return comoment(a, b) / comoment(a, a) ** 0.5 / comoment(b, b) ** 0.5

    return create_local_table(
        df.sparkSession,
        [(a, b, correlation(a, b)) for a, b in combinations(columns, 2)],
        "variable_a string, variable_b string, correlation double",
    )


def _to_typed_struct(field: StructField) -> Column:
    """Wrap a column in a struct, with its value in the field that matches its data type.

    Integers have their own field, because casting to double would make large IDs collide.
    """
    field_types = {"whole": "bigint", "fraction": "double", "text": "string"}
    if isinstance(field.dataType, IntegralType):
        target_field = "whole"
    elif isinstance(field.dataType, (FloatType, DoubleType)):
        target_field = "fraction"
    else:
        target_field = "text"
    values = [
        (verbatim(field.name) if name == target_field else lit(None))
        .cast(data_type)
        .alias(name)
        for name, data_type in field_types.items()
    ]
    return struct(lit(field.name).alias("column_name"), *values)
