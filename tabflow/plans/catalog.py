"""Catalog of all plans, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tabflow.plans import (
    evaluation,
    exploration,
    monitoring,
    other_tables,
    preparation,
    quality,
    scoring,
    storage,
    training,
)

_MODULES = (
    quality,
    storage,
    preparation,
    exploration,
    training,
    scoring,
    evaluation,
    monitoring,
    other_tables,
)

PLANS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: plan
    for module in _MODULES
    for name, plan in vars(module).items()
    if inspect.isfunction(plan)
    and plan.__module__ == module.__name__
    and not name.startswith("_")
}
