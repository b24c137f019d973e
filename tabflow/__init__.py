"""Tabular data preparation and binary classification as Spark jobs."""

__version__ = "0.2.0"
