"""Finite-value checks and logistic regression expressions."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import exp, greatest, lit, log1p, when

DECISION_THRESHOLD = 0.5


def is_finite(value: Column) -> Column:
    """Return false for NaN and infinities, and null for null. Spark orders NaN above infinity."""
    return F.abs(value.cast("double")) < math.inf


def finite_or_null(value: Column) -> Column:
    """Cast the value to double, replacing NaN and infinities with null."""
    return when(is_finite(value), value.cast("double"))


def sigmoid(margin: Column) -> Column:
    """Convert a margin (log-odds) to the probability of label 1."""
    return 1.0 / (1.0 + exp(-margin))


def predicted_class(probability: Column) -> Column:
    """Return 1.0 above the decision threshold, otherwise 0.0; null for a null probability."""
    return (probability > DECISION_THRESHOLD).cast("double")


def softplus(value: Column) -> Column:
    """Compute ``ln(1 + e^value)`` without overflowing or losing precision on small results."""
    return greatest(value, lit(0.0)) + log1p(exp(-F.abs(value)))


def log_loss(margin: Column, label: Column) -> Column:
    """Compute the negative log-likelihood of the true label; null unless the label is 0 or 1."""
    return softplus(when(label == 1, -margin).when(label == 0, margin))
