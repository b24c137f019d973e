"""Export feature preprocessing and the classifier as one standard Spark ML pipeline model.

The pipeline uses only built-in stages, so any Spark application, in any language, can load it with
``PipelineModel.load`` and score raw rows without this library. Its scores match ``Classifier``, but
it outputs Spark ML's vector columns and drops rows that it cannot score.
"""

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.feature import SQLTransformer, StringIndexerModel, VectorAssembler
from pyspark.sql import DataFrame

from tabflow.execution import cached
from tabflow.operators.classifier import StoppingCriteria, fit_regression
from tabflow.operators.encoding import FeatureEncoder, model_table
from tabflow.operators.features import FeatureSpec
from tabflow.schema import quote_identifier


def fit_portable_model(
    raw_df: DataFrame,
    spec: FeatureSpec,
    stopping_criteria: StoppingCriteria = StoppingCriteria(),
) -> PipelineModel:
    """Fit the encoder on all raw rows and the classifier on those valid for training."""
    with cached(spec.narrow(raw_df)) as projected_df:
        encoder = FeatureEncoder.fit(projected_df, spec)
        lr_model, _ = fit_regression(
            model_table(encoder.transform(projected_df), spec), stopping_criteria
        )
    return build_portable_model(encoder, lr_model)


def build_portable_model(
    encoder: FeatureEncoder, lr_model: LogisticRegressionModel
) -> PipelineModel:
    """Prepend the stages that build ``features`` to a fitted model. Raw columns are unchanged."""
    spec = encoder.spec
    prepared_cols = {name: f"{name}_prepared" for name in spec.used}
    select_exprs = [
        f"{_preprocessing_sql(encoder, name)} AS {quote_identifier(alias)}"
        for name, alias in prepared_cols.items()
    ]
    preprocessor = SQLTransformer(
        statement=f"SELECT *, {', '.join(select_exprs)} FROM __THIS__"
    )
    indexers = [
        StringIndexerModel.from_labels(
            encoder.categories(name), prepared_cols[name], index_col, "keep"
        )
        for name, index_col in spec.categories.items()
    ]
    feature_cols = [
        spec.categories.get(name, prepared_cols[name]) for name in spec.features
    ]
    assembler = VectorAssembler(
        inputCols=feature_cols, outputCol="features", handleInvalid="skip"
    )
    return PipelineModel([preprocessor, *indexers, assembler, lr_model])


def _preprocessing_sql(encoder: FeatureEncoder, name: str) -> str:
    """Build the Spark SQL expression that applies regex extraction and imputation to a column."""
    spec, expr = encoder.spec, quote_identifier(name)
    if extraction := spec.extractions.get(name):
        expr = f"regexp_extract({quote_identifier(extraction.source)}, {_literal(extraction.pattern)}, 1)"
    if name in spec.constant_fills:
        expr = f"coalesce({expr}, {_literal(spec.constant_fills[name])})"
    if name in spec.categories:
        return f"string({expr})"
    fill_value = _literal(encoder.means[name]) if name in encoder.means else "NULL"
    return f"if(abs(double({expr})) < double('Infinity'), double({expr}), {fill_value})"


def _literal(value: str | float) -> str:
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return f"double('{value!r}')" if isinstance(value, float) else repr(value)
