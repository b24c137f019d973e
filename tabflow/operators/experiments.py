"""Experiments that fit several classifiers and compare them on held-out data.

All models in an experiment share the same data scans, for both training and evaluation.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, coalesce, col, exp, when, zeroifnull

from tabflow.functions.generators import stack_columns
from tabflow.functions.hashing import fold_number, percent_bucket
from tabflow.functions.numeric import log_loss
from tabflow.operators.classifier import Classifier, StoppingCriteria
from tabflow.operators.encoding import FeatureEncoder
from tabflow.operators.features import FeatureSpec
from tabflow.operators.joint_fit import (
    CONVERGENCE_BUDGET,
    Candidate,
    FitResult,
    fit_jointly,
)
from tabflow.operators.metrics import evaluate
from tabflow.operators.split import Holdout
from tabflow.sources.tables import create_local_table


@dataclass(frozen=True)
class Study:
    """Experiments on a table's usable rows, encoded with statistics fitted on all of its rows."""

    encoder: FeatureEncoder
    rows: DataFrame
    holdout: Holdout = Holdout()

    @classmethod
    def of(
        cls, raw_df: DataFrame, spec: FeatureSpec, holdout: Holdout = Holdout()
    ) -> Self:
        """Fit the encoder and create a study. Each experiment adds two scans: train and test."""
        encoder = FeatureEncoder.fit(raw_df, spec)
        return cls(encoder, encoder.transform(raw_df.filter(spec.is_usable())), holdout)

    @property
    def spec(self) -> FeatureSpec:
        """The feature spec of the dataset."""
        return self.encoder.spec

    def effects(self) -> DataFrame:
        """Fit on all rows and return each term's MLE coefficient, odds ratio and standard error."""
        # Standard errors are computed before the final step, so use a tolerance that keeps it tiny.
        budget = StoppingCriteria(CONVERGENCE_BUDGET.max_iterations, tolerance=1e-9)
        fit_result = self._fit(self.rows, {"all": Candidate()}, budget=budget)["all"]
        terms = fit_result.coefficients.by_term(self.spec.features)
        effects_df = self._table(
            zip(terms, terms.values(), fit_result.standard_errors.tolist()),
            "term string, coefficient double, std_error double",
        )
        odds_ratio = exp("coefficient").alias("odds_ratio")
        return effects_df.select("term", "coefficient", odds_ratio, "std_error")

    def cross_validate(self, folds: int = 5) -> DataFrame:
        """Run k-fold cross-validation, assigning rows with the same key to the same fold."""
        df = self.rows.withColumn(
            "fold", fold_number(self._key, folds, self.holdout.seed)
        )
        candidates = {
            fold: Candidate(set(range(folds)) - {fold}) for fold in range(folds)
        }
        return self._test_by_cohort(df, "fold", self._fit(df, candidates, col("fold")))

    def fit_per_segment(
        self, feature: str, segments: Sequence[int]
    ) -> tuple[DataFrame, dict[int, Classifier]]:
        """Fit one model per given value of an integer feature; return test metrics and models."""
        segments_df = self.rows.filter(col(feature).isin(*segments))
        train_df, test_df = self.holdout.split_by_key(segments_df, self._key)
        candidates = {
            segment: Candidate({segment}, dropped=[feature]) for segment in segments
        }
        fit_results = self._fit(train_df, candidates, col(feature))
        models = {
            name: self._classifier(fit) for name, fit in fit_results.items() if fit.rows
        }
        return self._test_by_cohort(test_df, feature, fit_results), models

    def search_penalty(
        self, penalties: Sequence[float]
    ) -> tuple[DataFrame, Classifier]:
        """Compare ridge penalties by test loss; return the results and the best model.

        Ties are broken in favour of the smaller penalty.
        """
        train_df, test_df = self.holdout.split_by_key(self.rows, self._key)
        fit_results = self._fit(
            train_df, {float(p): Candidate(penalty=p) for p in sorted(penalties)}
        )
        losses = self._test_losses(test_df, fit_results)
        best_penalty = min(losses, key=lambda penalty: losses[penalty] or 0.0)
        results_df = self._table(
            [
                (penalty, loss, penalty == best_penalty)
                for penalty, loss in losses.items()
            ],
            "penalty double, test_log_loss double, is_best boolean",
        )
        return results_df, self._classifier(fit_results[best_penalty])

    def ablate_features(self) -> DataFrame:
        """Run leave-one-feature-out ablation, reporting the full-model baseline as ``none``."""
        train_df, test_df = self.holdout.split_by_key(self.rows, self._key)
        candidates = {name: Candidate(dropped=[name]) for name in self.spec.features}
        margins = self._margins(self._fit(train_df, candidates | {"none": Candidate()}))
        scored_df = test_df.select(
            self._label, stack_columns(margins, "dropped_feature", "margin")
        )
        models_df = self._table([(name,) for name in margins], "dropped_feature string")
        return models_df.join(
            evaluate(scored_df, ["dropped_feature"]), "dropped_feature", "left"
        ).select(
            "dropped_feature",
            col("auc").alias("test_auc"),
            col("log_loss").alias("test_log_loss"),
        )

    def learning_curve(self, percents: Sequence[int]) -> DataFrame:
        """Evaluate models trained on nested subsets of the training keys."""
        train_df, test_df = self.holdout.split_by_key(self.rows, self._key)
        train_df = train_df.withColumn(
            "_draw", percent_bucket(self._key, self.holdout.seed)
        )
        sorted_percents = sorted(percents)
        first_subset = sum(
            (col("_draw") >= percent).cast("int") for percent in sorted_percents
        )
        candidates = {
            percent: Candidate(range(i + 1))
            for i, percent in enumerate(sorted_percents)
        }
        fit_results = self._fit(train_df, candidates, first_subset)
        losses = self._test_losses(test_df, fit_results)
        return self._table(
            [
                (percent, fit_results[percent].rows, losses[percent])
                for percent in sorted_percents
            ],
            "train_percent int, train_rows bigint, test_log_loss double",
        )

    @property
    def _key(self) -> Column:
        return col(self.spec.key)

    @property
    def _label(self) -> Column:
        return self.spec.numeric_label().alias("label")

    def _table(self, rows: Iterable[tuple], schema: str) -> DataFrame:
        return create_local_table(self.rows.sparkSession, rows, schema)

    def _classifier(self, fit_result: FitResult) -> Classifier:
        return Classifier(self.encoder, fit_result.coefficients)

    def _fit(
        self,
        df: DataFrame,
        candidates: Mapping[Any, Candidate],
        cohort: Column | None = None,
        budget: StoppingCriteria = CONVERGENCE_BUDGET,
    ) -> dict[Any, FitResult]:
        features = dict(zip(self.spec.features, map(col, self.spec.encoded)))
        return fit_jointly(
            df, features, self.spec.numeric_label(), candidates, cohort, budget
        )

    def _margins(self, fit_results: Mapping[Any, FitResult]) -> dict[Any, Column]:
        features = [col(name) for name in self.spec.encoded]
        return {
            name: fit.coefficients.margin(features) for name, fit in fit_results.items()
        }

    def _test_losses(
        self, test_df: DataFrame, fit_results: Mapping[Any, FitResult]
    ) -> dict:
        label = self.spec.numeric_label()
        losses = [
            avg(log_loss(margin, label))
            for margin in self._margins(fit_results).values()
        ]
        return dict(zip(fit_results, test_df.agg(*losses).first()))

    def _test_by_cohort(
        self, test_df: DataFrame, cohort: str, fit_results: Mapping[int, FitResult]
    ) -> DataFrame:
        margins = self._margins(fit_results).items()
        cohort_margin = coalesce(
            *[when(col(cohort) == name, value) for name, value in margins]
        )
        metrics_df = evaluate(
            test_df.select(cohort, self._label, cohort_margin.alias("margin")), [cohort]
        )
        train_counts = [(name, fit.rows) for name, fit in fit_results.items()]
        models_df = self._table(train_counts, f"{cohort} int, train_rows bigint")
        return models_df.join(metrics_df, cohort, "left").select(
            cohort,
            "train_rows",
            zeroifnull("rows").alias("test_rows"),
            col("auc").alias("test_auc"),
            col("log_loss").alias("test_log_loss"),
        )
