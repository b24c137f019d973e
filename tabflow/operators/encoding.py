"""Imputation and categorical encoding from fitted statistics, and the resulting feature tables."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from typing import Self

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit

from tabflow.functions.literals import array_literal, index_in
from tabflow.functions.numeric import finite_or_null
from tabflow.operators.features import FeatureSpec
from tabflow.operators.joins import join_lookup
from tabflow.operators.sizes import collect_model_part, measure
from tabflow.operators.split import SPLIT_COL
from tabflow.operators.statistics import (
    STATISTICS_SCHEMA,
    collect_if_small,
    fit_statistics,
    find_high_cardinality_features,
    rank_by_frequency,
)
from tabflow.sources.files import read_json, write_json
from tabflow.sources.scratch import stored
from tabflow.sources.tables import read_table, create_local_table, write_table

_SPEC_FILE = "_features.json"


@dataclass(frozen=True)
class FeatureEncoder:
    """A feature spec with its fitted statistics. Each row is encoded independently.

    Means and small vocabularies (``listed``, in index order) are inlined as literals, so encoding
    needs no join and works on streams. Larger vocabularies are joined from ``table``. Null and
    unseen categories get an index equal to the vocabulary size.
    """

    spec: FeatureSpec
    means: Mapping[str, float]
    listed: Mapping[str, Sequence[str]]
    table: DataFrame | None = None

    @classmethod
    def fit(cls, df: DataFrame, spec: FeatureSpec) -> Self:
        """Fit all means and vocabularies on the DataFrame."""
        return cls.from_statistics(fit_statistics(df, spec), spec)

    @classmethod
    def from_statistics(cls, stats_df: DataFrame, spec: FeatureSpec) -> Self:
        """Build an encoder from a statistics table, raising if a required mean is missing."""
        rows, high_cardinality_features = collect_if_small(stats_df), []
        if rows is None:
            high_cardinality_features = find_high_cardinality_features(stats_df)
            rows = stats_df.filter(
                ~col("feature").isin(high_cardinality_features)
            ).collect()
        else:
            stats_df = create_local_table(
                stats_df.sparkSession, rows, STATISTICS_SCHEMA
            )

        means = {
            row.feature: row.statistic for row in rows if row.feature in spec.mean_fills
        }
        for name in spec.mean_fills:
            if means.get(name) is None:
                raise ValueError(
                    f"Cannot fill {name} with its mean: it has no finite value"
                )
        vocabularies = {
            name: _ordered_categories([row for row in rows if row.feature == name])
            for name in spec.categories
            if name not in high_cardinality_features
        }
        return cls(spec, means, vocabularies, stats_df)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load an encoder written by ``save``. It remains valid if ``path`` is overwritten."""
        spec_dict = read_json(spark, f"{path}/{_SPEC_FILE}")
        if spec_dict is None:
            raise FileNotFoundError(
                f"No complete feature statistics are saved at {path}"
            )
        stats_df = read_table(spark, path, schema=STATISTICS_SCHEMA)
        encoder = cls.from_statistics(stats_df, FeatureSpec.from_dict(spec_dict))
        return (
            encoder
            if encoder.table.isLocal()
            else replace(encoder, table=stored(stats_df))
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the statistics and spec, overwriting the directory at ``path``."""
        stats_df = self.table
        if stats_df is None:
            rows = [(name, None, None, mean) for name, mean in self.means.items()]
            for name, values in self.listed.items():
                rows += [
                    (name, value, None, float(index))
                    for index, value in enumerate(values)
                ]
            stats_df = create_local_table(spark, rows, STATISTICS_SCHEMA)
        save_statistics(stats_df, self.spec, path)

    @cached_property
    def features(self) -> list[Column]:
        """The encoded features in vector order, as expressions over the output of ``prepare``."""
        return [self._encoded(name) for name in self.spec.features]

    def prepare(self, df: DataFrame) -> DataFrame:
        """Add extracted columns and high-cardinality indices, leaving raw values unchanged."""
        df = self.spec.extract(df)
        for name, index_col in self.spec.categories.items():
            if name not in self.listed:
                df = _join_index(
                    df, self.spec.category(name), self._vocabulary(name), index_col
                )
        return df

    def transform(self, df: DataFrame) -> DataFrame:
        """Impute columns in place and add the extracted and index columns. No rows are dropped."""
        spec = self.spec
        imputed = {
            name: self._filled(name)
            for name in (*spec.mean_fills, *spec.constant_fills)
        }
        indices = {
            index_col: self._encoded(name)
            for name, index_col in spec.categories.items()
        }
        return self.prepare(df).withColumns(imputed | indices)

    def knows(self, name: str) -> Column:
        """Check whether a categorical value is in its vocabulary. Apply after ``prepare``."""
        size = (
            len(self.listed[name])
            if name in self.listed
            else self._vocabulary(name).count()
        )
        return self._encoded(name) < size

    def categories(self, name: str) -> list[str]:
        """Return a column's vocabulary in index order, for model formats that hold it in memory."""
        if name in self.listed:
            return list(self.listed[name])
        return _ordered_categories(
            collect_model_part(self._vocabulary(name), f"The vocabulary of {name}")
        )

    def _vocabulary(self, name: str) -> DataFrame:
        return self.table.filter(col("feature") == name)

    def _filled(self, name: str) -> Column:
        if name in self.means:
            return coalesce(finite_or_null(col(name)), lit(self.means[name]))
        return self.spec.filled(name)

    def _encoded(self, name: str) -> Column:
        if name not in self.spec.categories:
            return self._filled(name)
        if name not in self.listed:
            return col(self.spec.categories[name])
        vocabulary = array_literal(list(self.listed[name]), "array<string>")
        return index_in(vocabulary, self.spec.category(name))


def save_statistics(stats_df: DataFrame, spec: FeatureSpec, path: str) -> None:
    """Save statistics for ``FeatureEncoder.load``, writing the spec last as a completion marker."""
    write_table(stats_df.coalesce(1) if stats_df.isLocal() else stats_df, path)
    write_json(stats_df.sparkSession, f"{path}/{_SPEC_FILE}", spec.to_dict())


def index_by_frequency(df: DataFrame, column: str, index_col: str) -> DataFrame:
    """Index a high-cardinality column by frequency without collecting its values to the driver."""
    category = col(column).cast("string")
    counts_df = df.groupBy(category.alias("category")).agg(
        count("*").alias("row_count")
    )
    return _join_index(df, category, rank_by_frequency(counts_df), index_col)


def to_readable_table(encoded_df: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Select every row's key, raw label and encoded features as scalar columns."""
    columns = [
        spec.key,
        spec.label,
        *spec.encoded,
        *spec.shown,
        *_split_column_if_present(encoded_df),
    ]
    return encoded_df.select(*dict.fromkeys(columns))


def model_table(encoded_df: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Build the Spark ML input from the usable rows: key, ``features`` vector and ``label``."""
    assembled_df = assemble(encoded_df.filter(spec.is_usable()), spec.encoded)
    label = spec.numeric_label().alias("label")
    return assembled_df.select(
        spec.key, "features", label, *_split_column_if_present(encoded_df)
    )


def estimate_model_row_bytes(df: DataFrame) -> int:
    """Estimate the in-memory size in bytes of a model table row: features, key and label."""
    num_features = df.schema["features"].metadata.get("ml_attr", {}).get("num_attrs")
    if num_features is None:
        num_features = sum(len(row.features) for row in df.select("features").take(1))
    return 8 * (num_features + 2)


def assemble(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Assemble numeric columns, in order, into a ``features`` vector. Fails on null or NaN."""
    return VectorAssembler(inputCols=list(columns), outputCol="features").transform(df)


def unpack_features(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Replace the ``features`` vector with one double column per element."""
    elements = {name: col("features")[index] for index, name in enumerate(names)}
    array_df = df.withColumn("features", vector_to_array(col("features")))
    return array_df.withColumns(elements).drop("features")


def _split_column_if_present(df: DataFrame) -> list[str]:
    return [SPLIT_COL] if SPLIT_COL in df.columns else []


def _ordered_categories(vocabulary: list[Row]) -> list[str]:
    return [row.category for row in sorted(vocabulary, key=lambda row: row.statistic)]


def _join_index(
    df: DataFrame, category: Column, vocabulary_df: DataFrame, index_col: str
) -> DataFrame:
    lookup_df = vocabulary_df.select("category", "statistic").toDF(
        "_category", "_index"
    )
    size = measure(lookup_df)
    joined_df = join_lookup(
        df.withColumn("_category", category), lookup_df, ["_category"], size
    )
    index = coalesce("_index", lit(float(size.rows)))
    return joined_df.withColumn(index_col, index).drop("_category", "_index")
