"""Train, tune and evaluate the survival classifier."""

from functools import partial

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, greatest

from tabflow.execution import run_concurrently
from tabflow.functions.dates import month_start
from tabflow.jobs import retrain
from tabflow.operators.backtest import backtest
from tabflow.operators.classifier import Classifier
from tabflow.operators.experiments import Study
from tabflow.operators.portable import fit_portable_model
from tabflow.passengers import FEATURES, booked_features
from tabflow.plans.common import resolve_output_dir
from tabflow.sources.tables import load_table, create_local_table


def logistic_fit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit the classifier for up to ten iterations, save it, and return coefficients and loss."""
    classifier = Classifier.fit(load_table(spark, data_dir, "passengers"), FEATURES)
    classifier.save(spark, f"{resolve_output_dir(spark, output_dir)}/model")
    fit = classifier.coefficients
    return create_local_table(
        spark,
        [
            (term, coefficient, fit.train_rows, fit.iterations, fit.train_log_loss)
            for term, coefficient in fit.by_term(FEATURES.features).items()
        ],
        "term string, coefficient double, train_rows bigint, iterations int, log_loss double",
    )


def logistic_fit_converged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit to convergence and return each feature's odds ratio and standard error."""
    return _build_study(spark, data_dir).effects()


def model_roundtrip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score raw bookings with a fitted classifier, and again with its saved and reloaded copy."""
    classifier = Classifier.fit(load_table(spark, data_dir, "passengers"), FEATURES)
    path = f"{resolve_output_dir(spark, output_dir)}/model"
    classifier.save(spark, path)
    bookings = load_table(spark, data_dir, "bookings").filter(FEATURES.is_scorable())
    scored_df = classifier.score(bookings).withColumnRenamed("probability", "p_fitted")
    rescored_df = (
        Classifier.load(spark, path)
        .score(scored_df)
        .withColumnRenamed("probability", "p_loaded")
    )
    columns = ["booking_id", "passenger_id", "p_fitted", "p_loaded", "prediction"]
    return rescored_df.select(columns).distinct()


def portable_model_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the classifier as a standard ``PipelineModel`` and score bookings with Spark ML only."""
    path = f"{resolve_output_dir(spark, output_dir)}/portable_model"
    model = fit_portable_model(load_table(spark, data_dir, "passengers"), FEATURES)
    model.write().overwrite().save(path)
    scored_df = PipelineModel.load(path).transform(
        load_table(spark, data_dir, "bookings")
    )
    return scored_df.select(
        "booking_id",
        "passenger_id",
        vector_to_array(col("rawPrediction"))[1].alias("margin"),
        vector_to_array(col("probability"))[1].alias("probability"),
        "prediction",
    ).distinct()


def cross_validated_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run five-fold cross-validation, which gives a more stable estimate than a single split."""
    return _build_study(spark, data_dir).cross_validate(folds=5)


def regularization_search(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare L2 regularization strengths on the holdout set and save the best model."""
    results, best_model = _build_study(spark, data_dir).search_penalty(
        [0, 0.001, 0.01, 0.1, 1]
    )
    best_model.save(spark, f"{resolve_output_dir(spark, output_dir)}/model")
    return results


def per_class_models(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit, evaluate and save one classifier per passenger class."""
    results, models = _build_study(spark, data_dir).fit_per_segment("pclass", [1, 2, 3])
    base_dir = resolve_output_dir(spark, output_dir)
    save_tasks = [
        partial(model.save, spark, f"{base_dir}/class-{pclass}")
        for pclass, model in models.items()
    ]
    run_concurrently(spark, *save_tasks)
    return results


def feature_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's importance by refitting without it."""
    return _build_study(spark, data_dir).ablate_features()


def learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute holdout loss for increasing training set sizes."""
    return _build_study(spark, data_dir).learning_curve([10, 25, 50, 100])


def monthly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each month's bookings with a model trained on data labelled before that month."""
    tables = [load_table(spark, data_dir, name) for name in ("bookings", "outcomes")]
    bookings = (
        booked_features(*tables)
        .withColumn("period", month_start("booked_at"))
        .withColumn("known_in", month_start(greatest("booked_at", "reported_at")))
    )
    passengers = FEATURES.narrow(load_table(spark, data_dir, "passengers"))
    history_df = passengers.unionByName(bookings, allowMissingColumns=True)
    return backtest(history_df, FEATURES).withColumnRenamed("period", "month_start")


def retrain_and_promote(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Retrain with labelled bookings and promote the model if it outperforms the current one."""
    table_names = ("passengers", "bookings", "outcomes", "saved_models")
    tables = [load_table(spark, data_dir, name) for name in table_names]
    return retrain.retrain_and_promote(
        *tables, f"{resolve_output_dir(spark, output_dir)}/registry"
    )


def _build_study(spark: SparkSession, data_dir: str) -> Study:
    return Study.of(load_table(spark, data_dir, "passengers"), FEATURES)
