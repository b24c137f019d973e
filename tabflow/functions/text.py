"""String cleaning and formatting expressions."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import concat, concat_ws, lit, nullif, when


def blank_to_null(text: Column) -> Column:
    """Replace empty strings with null. All other values, including whitespace, are unchanged."""
    return nullif(text, lit(""))


def format_probabilities(probability: Column) -> Column:
    """Format both class probabilities as ``[p0,p1]``, matching Spark's vector string format."""
    p0 = (1.0 - probability).cast("string")
    p1 = probability.cast("string")
    return concat(lit("["), p0, lit(","), p1, lit("]"))


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the names whose condition is true as a comma-separated string, in order."""
    return concat_ws(
        ",", *[when(condition, name) for name, condition in conditions.items()]
    )
