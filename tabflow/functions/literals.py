"""Helpers for embedding fitted values as query plan literals and looking up category indices."""

import json
from datetime import datetime
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import array_position, coalesce, from_json, lit, pmod, size
from pyspark.sql.types import ArrayType


def array_literal(values: list[Any], array_type: ArrayType | str) -> Column:
    """Build a single constant-foldable array from a list, which may contain nested records.

    ``lit`` would create one expression per element, which is slow to build and to plan.
    """
    values_json = json.dumps(values, default=datetime.isoformat)
    return from_json(lit(values_json), array_type, {"mode": "FAILFAST"})


def index_in(vocabulary: Column, category: Column) -> Column:
    """Return the zero-based category index as a double; the vocabulary size if null or unseen."""
    position = coalesce(array_position(vocabulary, category), lit(0)) - 1
    return pmod(position, size(vocabulary) + 1).cast("double")
