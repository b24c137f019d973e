"""Dataset configuration for batch jobs."""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any, Literal, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from tabflow.operators.classifier import StoppingCriteria
from tabflow.operators.encoding import FeatureEncoder
from tabflow.operators.features import FeatureSpec
from tabflow.operators.split import SPLIT_COL, Holdout
from tabflow.schema import Field, Layout
from tabflow.sources.csv_files import read_csv
from tabflow.sources.scratch import get_or_compute


@dataclass(frozen=True)
class Dataset:
    """Configuration for reading, featurizing, splitting and training on a raw CSV table.

    Without a ``layout``, the schema is inferred. See ``read_csv`` for ``line_breaks``.
    ``split`` selects a key-based or random row-level holdout. With ``statistics_from="train"``,
    holdout rows are also excluded when fitting imputation values and vocabularies.
    """

    spec: FeatureSpec
    layout: Layout | None = None
    line_breaks: bool = True
    holdout: Holdout = Holdout()
    budget: StoppingCriteria = StoppingCriteria()
    split: Literal["key", "random"] = "key"
    statistics_from: Literal["all", "train"] = "all"

    def __post_init__(self) -> None:
        if self.split not in ("key", "random") or self.statistics_from not in (
            "all",
            "train",
        ):
            raise ValueError(
                "The split is key or random, and statistics come from all or train"
            )

    @classmethod
    def from_dict(cls, config: Mapping[str, Any]) -> Self:
        """Build the configuration from parsed JSON. Only ``spec`` is required."""
        parsed_fields = {
            "spec": FeatureSpec.from_dict(config["spec"]),
            "layout": tuple(Field(**field) for field in config.get("layout", ()))
            or None,
            "holdout": Holdout(**config.get("holdout", {})),
            "budget": StoppingCriteria(**config.get("budget", {})),
        }
        return cls(**{**config, **parsed_fields})

    def declared_layout(self) -> Layout:
        """Return the explicit layout, required by jobs whose files differ too much to infer one."""
        if self.layout is None:
            raise ValueError("This job needs a dataset with a layout")
        return self.layout

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        """Read the raw CSV at ``path``."""
        cache_key = spark, path, tuple(self.layout or ()), self.line_breaks
        return get_or_compute(
            cache_key, lambda: read_csv(spark, path, self.layout, self.line_breaks)
        )

    def with_sides(self, raw_df: DataFrame) -> DataFrame:
        """Add the train/test assignment as ``SPLIT_COL``. Deterministic for the same input."""
        if self.split == "random":
            return get_or_compute(
                (raw_df, self.holdout),
                lambda: self.holdout.draw_sides(raw_df),
                store=True,
            )
        return raw_df.withColumn(SPLIT_COL, self.holdout.side(self.spec.key))

    def narrow(self, raw_df: DataFrame) -> DataFrame:
        """Select the columns needed for fitting, plus ``SPLIT_COL`` unless splitting by key."""
        if self.split == "key":
            return self.spec.narrow(raw_df)
        return self.spec.narrow(self.with_sides(raw_df), SPLIT_COL)

    def side(self) -> Column:
        """Return the train/test expression for ``narrow`` output and tables derived from it."""
        return (
            self.holdout.side(self.spec.key) if self.split == "key" else col(SPLIT_COL)
        )

    def fit_encoder(self, projected_df: DataFrame) -> FeatureEncoder:
        """Fit imputation values and vocabularies on the rows selected by ``statistics_from``."""
        fit_df = (
            projected_df
            if self.statistics_from == "all"
            else projected_df.filter(self.side() == "train")
        )
        return FeatureEncoder.fit(fit_df, self.spec)
