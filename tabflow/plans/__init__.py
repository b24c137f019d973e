"""Predefined reports over a directory of Parquet tables.

Every plan is a function of ``(spark, data_dir)`` that returns a DataFrame. Plans that write tables
or models overwrite subdirectories of ``output_dir``, which defaults to a new scratch directory.
The ``*_sql`` modules provide equivalent DuckDB queries, which the tests use as a reference.
"""
