"""Window expressions."""

from collections.abc import Sequence

from pyspark.sql import Column, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit


def exclusive_running_sum(
    value: Column | str, partition_by: Sequence[str], order_by: Sequence[Column | str]
) -> Column:
    """Sum a value over the preceding rows of a window partition; 0 for the first row."""
    window = (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce(F.sum(value).over(window), lit(0))
