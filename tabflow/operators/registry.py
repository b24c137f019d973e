"""Model registry access and scoring with multiple model versions.

A registry is a table with one row per version: ``model_id``, ``saved_at``, ``intercept``,
``weights``, a ``<column>_fill`` per imputed column and a ``<column>_vocab`` per categorical column.
Weights, fill values and small vocabularies are inlined as a single literal in the query plan, so
scoring with all versions takes one scan and the generated code does not grow with the number of
versions. Large vocabularies stay distributed and need one join per column, shared by all versions.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import datetime
from itertools import pairwise
from typing import Self

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    get,
    isnull,
    lit,
    map_from_entries,
    posexplode,
    size,
    struct,
    when,
)
from pyspark.sql.types import ArrayType, LongType, StructType

from tabflow.functions.literals import array_literal, index_in
from tabflow.functions.numeric import finite_or_null, predicted_class, sigmoid
from tabflow.operators.classifier import Classifier, Coefficients, with_scores
from tabflow.operators.encoding import FeatureEncoder
from tabflow.operators.features import FeatureSpec
from tabflow.operators.joins import join_lookup
from tabflow.operators.statistics import STATISTICS_SCHEMA, are_few
from tabflow.sources.scratch import stored
from tabflow.sources.tables import create_local_table


@dataclass(frozen=True)
class ModelVersion:
    """A classifier and its registry metadata."""

    model_id: int
    saved_at: datetime
    classifier: Classifier

    @classmethod
    def current(cls, registry: DataFrame, spec: FeatureSpec) -> Self:
        """Load the version with the highest id without collecting other rows or large vocabularies."""
        latest_df = registry.orderBy(desc("model_id")).limit(1)
        vocab_cols = {name: f"{name}_vocab" for name in spec.categories}
        small_vocab_exprs = {
            c: when(are_few(size(c)), col(c)) for c in vocab_cols.values()
        }
        row = latest_df.withColumns(small_vocab_exprs).first()
        if row is None:
            raise ValueError("The registry holds no model")
        spec = replace(
            spec, constant_fills={n: row[f"{n}_fill"] for n in spec.constant_fills}
        )
        means = {name: row[f"{name}_fill"] for name in spec.mean_fills}
        inline_vocabs = {
            name: row[c] for name, c in vocab_cols.items() if row[c] is not None
        }
        stats_df = (
            None
            if len(inline_vocabs) == len(vocab_cols)
            else _to_encoder_statistics(latest_df, spec, means)
        )
        encoder = FeatureEncoder(spec, means, inline_vocabs, stats_df)
        classifier = Classifier(encoder, Coefficients(row.intercept, row.weights))
        return cls(row.model_id, row.saved_at, classifier)

    @property
    def id_column(self) -> Column:
        """The version id as a literal ``model_id`` column."""
        return lit(self.model_id).cast("bigint").alias("model_id")

    def to_entry(self, spark: SparkSession) -> DataFrame:
        """Return this version as a single-row DataFrame to append to a registry."""
        encoder = self.classifier.encoder
        coefficients = self.classifier.coefficients
        columns = {
            "model_id bigint": self.model_id,
            "saved_at timestamp_ntz": self.saved_at,
            "intercept double": coefficients.intercept,
            "weights array<double>": list(coefficients.weights),
        }
        for name, fill_value in sorted(
            {**encoder.means, **encoder.spec.constant_fills}.items()
        ):
            columns[
                f"{name}_fill {'string' if isinstance(fill_value, str) else 'double'}"
            ] = fill_value
        for name in encoder.spec.categories:
            columns[f"{name}_vocab array<string>"] = encoder.categories(name)
        return create_local_table(spark, [tuple(columns.values())], ", ".join(columns))


@dataclass(frozen=True)
class ModelHistory:
    """All versions in a registry, in ascending id order.

    Each version scores with its own fill values and vocabularies. For each column with large
    vocabularies, ``indices`` holds a lookup table mapping a category to its index in each version.
    """

    spec: FeatureSpec
    entries: Sequence[Row]
    schema: StructType
    indices: Mapping[str, DataFrame]

    @classmethod
    def of(cls, registry: DataFrame, spec: FeatureSpec) -> Self:
        """Collect model parameters and any vocabularies whose total size across versions is small."""
        vocab_sizes = [F.sum(size(f"{name}_vocab")) for name in spec.categories]
        version_count, *small_flags = registry.agg(
            count("*"), *map(are_few, vocab_sizes)
        ).first()
        if not version_count:
            raise ValueError("The registry holds no model")
        large_vocab_features = [
            name for name, is_small in zip(spec.categories, small_flags) if not is_small
        ]
        indices = {
            name: _indices_by_version(registry, name) for name in large_vocab_features
        }
        for name in large_vocab_features:
            vocabulary = col(f"{name}_vocab")
            fill_value = (
                col(f"{name}_fill") if name in spec.constant_fills else lit(None)
            )
            registry = registry.select(
                "*",
                size(vocabulary).alias(f"{name}_if_unlisted"),
                index_in(vocabulary, fill_value.cast("string")).alias(
                    f"{name}_if_null"
                ),
            ).drop(vocabulary)
        entries = sorted(registry.collect(), key=lambda entry: entry.model_id)
        return cls(spec, entries, registry.schema, indices)

    def score_with_each(self, df: DataFrame) -> DataFrame:
        """Return one row per scorable input row and version, with ``model_id`` and ``margin``."""
        model = col("_model")
        scorable_df = self._prepare(df.filter(self.spec.is_scorable()))
        return scorable_df.withColumn(
            "_model", explode(self._literal(self.entries))
        ).select(
            *df.columns,
            model["model_id"].alias("model_id"),
            self._margin(model).alias("margin"),
        )

    def score_as_of(self, df: DataFrame, timestamp_col: str) -> DataFrame:
        """Score each row with the latest version as of its timestamp, or nulls if none existed yet."""
        sorted_entries = sorted(
            self.entries, key=lambda entry: (entry.saved_at, entry.model_id)
        )
        models = self._literal(sorted_entries)
        available_count = size(
            F.filter(
                models["saved_at"], lambda saved_at: saved_at <= col(timestamp_col)
            )
        )
        model = get(models, col("_saved") - 1)
        assigned_df = self._prepare(df).withColumn("_saved", available_count)
        scored_df = with_scores(
            assigned_df, when(self.spec.is_scorable(), self._margin(model))
        )
        model_id = model["model_id"].alias("model_id")
        return scored_df.select(
            *df.columns, model_id, "margin", "probability", "prediction"
        )

    def changes(self, df: DataFrame, key: str) -> DataFrame:
        """Compare predictions of consecutive versions. Rows sharing a key must be exact duplicates."""
        spec = self.spec
        models = self._literal(self.entries)
        version_index = col("_step")
        deduplicated_df = (
            spec.extract(df.filter(spec.is_scorable()))
            .select(key, *spec.used)
            .distinct()
        )
        version_indices = array_literal(list(range(1, len(self.entries))), "array<int>")
        paired_df = (
            self._prepare(deduplicated_df)
            .withColumn("_step", explode(version_indices))
            .select(
                models[version_index]["model_id"].alias("model_id"),
                sigmoid(self._margin(models[version_index - 1])).alias("before"),
                sigmoid(self._margin(models[version_index])).alias("after"),
            )
        )
        before, after = col("before"), col("after")
        class_delta = predicted_class(after) - predicted_class(before)
        abs_change = F.abs(after - before)
        changes_df = paired_df.groupBy("model_id").agg(
            count("*").alias("row_count"),
            count_if(class_delta > 0).alias("flips_up"),
            count_if(class_delta < 0).alias("flips_down"),
            avg(abs_change).alias("mean_change"),
            F.max(abs_change).alias("max_change"),
        )
        id_pairs = [
            (entry.model_id, previous.model_id)
            for previous, entry in pairwise(self.entries)
        ]
        return _fill_missing_versions(
            changes_df, id_pairs, "model_id bigint, previous_model_id bigint"
        )

    def for_every_version(self, results_df: DataFrame) -> DataFrame:
        """Add a row with zero counts for each ``model_id`` missing from the results."""
        return _fill_missing_versions(
            results_df, [(entry.model_id,) for entry in self.entries], "model_id bigint"
        )

    def _prepare(self, df: DataFrame) -> DataFrame:
        df = self.spec.extract(df)
        for name, lookup_df in self.indices.items():
            keyed_df = df.withColumn("_category", col(name).cast("string"))
            df = join_lookup(keyed_df, lookup_df, ["_category"]).drop("_category")
        return df

    def _literal(self, entries: Sequence[Row]) -> Column:
        return array_literal(
            [entry.asDict() for entry in entries], ArrayType(self.schema)
        )

    def _margin(self, model: Column) -> Column:
        spec, margin = self.spec, model["intercept"]
        for position, name in enumerate(spec.features):
            value = finite_or_null(col(name)) if name in spec.mean_fills else col(name)
            if name in spec.mean_fills or name in spec.constant_fills:
                value = coalesce(value, model[f"{name}_fill"])
            if name in self.indices:
                index = col(f"_{name}_indices")[model["model_id"]]
                null_index = when(isnull(name), model[f"{name}_if_null"])
                value = coalesce(index, null_index, model[f"{name}_if_unlisted"])
            elif name in spec.categories:
                value = index_in(model[f"{name}_vocab"], value.cast("string"))
            margin += value * model["weights"][position]
        return margin


def _to_encoder_statistics(
    version_df: DataFrame, spec: FeatureSpec, means: Mapping[str, float]
) -> DataFrame:
    """Convert a single registry row to an encoder statistics table."""
    mean_rows = [(name, None, None, mean) for name, mean in means.items()]
    stats_df = create_local_table(version_df.sparkSession, mean_rows, STATISTICS_SCHEMA)
    for name in spec.categories:
        entries = posexplode(f"{name}_vocab").alias("statistic", "category")
        vocab_df = version_df.select(lit(name).alias("feature"), entries)
        stats_df = stats_df.unionByName(vocab_df, allowMissingColumns=True)
    return stored(stats_df)


def _indices_by_version(registry: DataFrame, name: str) -> DataFrame:
    vocab_df = registry.select(
        "model_id", posexplode(f"{name}_vocab").alias("index", "_category")
    )
    index_by_version = map_from_entries(collect_list(struct("model_id", "index")))
    return stored(
        vocab_df.groupBy("_category").agg(index_by_version.alias(f"_{name}_indices"))
    )


def _fill_missing_versions(
    results_df: DataFrame, ids: Sequence[tuple[int, ...]], schema: str
) -> DataFrame:
    count_cols = [
        field.name for field in results_df.schema if field.dataType == LongType()
    ]
    versions_df = create_local_table(results_df.sparkSession, ids, schema)
    # Safe to broadcast: with one row per version, the results are no larger than the collected entries.
    return versions_df.join(broadcast(results_df), "model_id", "left").fillna(
        0, count_cols
    )
