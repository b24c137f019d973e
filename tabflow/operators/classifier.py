"""Logistic regression classifiers: fitting with Spark ML, scoring raw rows, saving and loading."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from typing import Self

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from tabflow.execution import cached, with_shared_shuffles
from tabflow.functions.numeric import predicted_class, sigmoid
from tabflow.operators.encoding import (
    FeatureEncoder,
    estimate_model_row_bytes,
    model_table,
    unpack_features,
)
from tabflow.operators.features import FeatureSpec
from tabflow.operators.sizes import PartitionSizes, limit_partition_size
from tabflow.sources.files import read_json, write_json

_COEFFICIENTS_FILE = "_coefficients.json"


@dataclass(frozen=True)
class StoppingCriteria:
    """Stop fitting after ``max_iterations``, or once the improvement is below ``tolerance``."""

    max_iterations: int = 10
    tolerance: float = 1e-6

    def regression(self) -> LogisticRegression:
        """Create an unregularised logistic regression with an intercept and these criteria."""
        return LogisticRegression(maxIter=self.max_iterations, tol=self.tolerance)


@dataclass(frozen=True)
class Coefficients:
    """The intercept and one weight per unscaled feature, with optional training metrics."""

    intercept: float
    weights: Sequence[float]
    iterations: int | None = None
    train_rows: int | None = None
    train_log_loss: float | None = None

    def margin(self, features: Sequence[Column]) -> Column:
        """Return the log-odds of label 1, summed in a fixed order so identical rows tie exactly."""
        terms = zip(self.weights, features, strict=True)
        return sum((feature * weight for weight, feature in terms), lit(self.intercept))

    def score_vectors(self, df: DataFrame) -> DataFrame:
        """Replace the ``features`` vector of a model table with score columns."""
        element_cols = [f"_element_{index}" for index in range(len(self.weights))]
        margin = self.margin([col(name) for name in element_cols])
        return with_scores(unpack_features(df, element_cols), margin).drop(
            *element_cols
        )

    def by_term(self, features: Sequence[str]) -> dict[str, float]:
        """Return the coefficients keyed by name, with ``intercept`` first."""
        return {
            "intercept": self.intercept,
            **dict(zip(features, self.weights, strict=True)),
        }


def fit_regression(
    df: DataFrame,
    criteria: StoppingCriteria = StoppingCriteria(),
    sizes: PartitionSizes | None = None,
) -> tuple[LogisticRegressionModel, Coefficients]:
    """Fit a logistic regression to a model table; return the Spark ML model and its coefficients.

    Pass precomputed partition ``sizes`` to avoid an extra scan.
    """
    # Spark ML caches each partition uncompressed, and one task reads it in every iteration.
    df, row_count = limit_partition_size(df, estimate_model_row_bytes(df), sizes)
    if not row_count:
        raise ValueError("Cannot fit a classifier: there are no usable training rows")
    # Spark ML plans its input four times, and each plan would otherwise rerun upstream shuffles.
    model = criteria.regression().fit(
        with_shared_shuffles(df.select("features", "label"))
    )
    weights = model.coefficients.toArray().tolist()
    summary = model.summary
    return model, Coefficients(
        model.intercept,
        weights,
        summary.totalIterations,
        row_count,
        summary.objectiveHistory[-1],
    )


def with_scores(df: DataFrame, margin: Column) -> DataFrame:
    """Add the ``margin``, ``probability`` (of label 1) and ``prediction`` columns."""
    return (
        df.withColumn("margin", margin)
        .withColumn("probability", sigmoid(col("margin")))
        .withColumn("prediction", predicted_class(col("probability")))
    )


@dataclass(frozen=True)
class Classifier:
    """Fitted coefficients and their feature encoder, for scoring raw rows.

    Scoring is one arithmetic expression inside whole-stage code generation: it builds no vectors
    and calls no UDF.
    """

    encoder: FeatureEncoder
    coefficients: Coefficients

    @classmethod
    def fit(
        cls,
        raw_df: DataFrame,
        spec: FeatureSpec,
        criteria: StoppingCriteria = StoppingCriteria(),
    ) -> Self:
        """Fit the encoder on all rows and the coefficients on usable rows, in one source scan."""
        with cached(spec.narrow(raw_df)) as projected_df:
            encoder = FeatureEncoder.fit(projected_df, spec)
            _, coefficients = fit_regression(
                model_table(encoder.transform(projected_df), spec), criteria
            )
        return cls(encoder, coefficients)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a classifier written by ``save``."""
        coefficients = read_json(spark, f"{path}/{_COEFFICIENTS_FILE}")
        if coefficients is None:
            raise FileNotFoundError(f"No complete classifier is saved at {path}")
        return cls(FeatureEncoder.load(spark, path), Coefficients(**coefficients))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the classifier, overwriting the directory at ``path``.

        The coefficients are written last, so an interrupted save cannot leave them paired with
        mismatched statistics.
        """
        self.encoder.save(spark, path)
        write_json(spark, f"{path}/{_COEFFICIENTS_FILE}", asdict(self.coefficients))

    @property
    def spec(self) -> FeatureSpec:
        """The feature spec of this classifier's input."""
        return self.encoder.spec

    def margin(self) -> Column:
        """Return the margin expression for the output of ``FeatureEncoder.prepare``."""
        return self.coefficients.margin(self.encoder.features)

    def score(self, df: DataFrame) -> DataFrame:
        """Add score columns, leaving raw values unimputed. Unscorable rows get null scores."""
        margin = when(self.spec.is_scorable(), self.margin())
        scored_df = with_scores(self.encoder.prepare(df), margin)
        return scored_df.select(
            *dict.fromkeys([*df.columns, "margin", "probability", "prediction"])
        )
