"""Expressions that generate rows."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, inline, lit, struct


def stack_columns(
    columns: Mapping[str, Column], name_col: str, value_col: str
) -> Column:
    """Unpivot columns of the same type into name/value rows, including nulls."""
    structs = [
        struct(lit(name).alias(name_col), column.alias(value_col))
        for name, column in columns.items()
    ]
    return inline(array(*structs))


def pushdown_barrier(expr: Column) -> Column:
    """Block predicate pushdown so Spark does not inline an expensive expression in each filter."""
    return explode(array(expr))
