"""Specification of how raw columns are transformed into model features."""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field
from functools import reduce
from operator import and_
from typing import Any, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, regexp_extract

from tabflow.functions.numeric import is_finite
from tabflow.functions.text import concat_matching_names
from tabflow.schema import require_columns


@dataclass(frozen=True)
class RegexExtraction:
    """A column derived from the first capture group of a regex's first match in a string column.

    Non-matching values yield an empty string, and nulls stay null.
    """

    source: str
    pattern: str


@dataclass(frozen=True)
class FeatureSpec:
    """Data-independent configuration of a table's key, label and feature preprocessing.

    Attributes:
        key: The column that identifies an entity. It need not be unique.
        label: The column to predict. Only 0 and 1 are valid labels.
        features: Raw or extracted columns, in feature vector order.
        mean_fills: Numeric columns whose null, NaN and infinite values are imputed with the mean.
        constant_fills: Replacement values for nulls, keyed by column.
        extractions: Regex extractions, keyed by output column.
        categories: Columns to encode by frequency rank, mapped to their index column names.
        shown: Additional columns to pass through to the readable table.
    """

    key: str
    label: str
    features: Sequence[str]
    mean_fills: Sequence[str] = ()
    constant_fills: Mapping[str, str | float] = field(default_factory=dict)
    extractions: Mapping[str, RegexExtraction] = field(default_factory=dict)
    categories: Mapping[str, str] = field(default_factory=dict)
    shown: Sequence[str] = ()

    def __post_init__(self) -> None:
        for name in ("features", "mean_fills", "shown"):
            object.__setattr__(self, name, tuple(getattr(self, name)))
        if not self.features or len(set(self.features)) < len(self.features):
            raise ValueError("Features must be one or more different columns")
        if self.label in self.features:
            raise ValueError(f"The label {self.label} cannot be a feature too")
        if conflicts := set(self.mean_fills) & {*self.constant_fills, *self.categories}:
            raise ValueError(
                f"Mean-filled columns take no other treatment: {sorted(conflicts)}"
            )
        if sources := {regex.source for regex in self.extractions.values()} & set(
            self.extractions
        ):
            raise ValueError(
                f"Extractions must be cut from raw columns: {sorted(sources)}"
            )
        columns = [self.key, self.label, *self.inputs, *self.encoded, *self.shown]
        if dotted := [name for name in columns if "." in name]:
            raise ValueError(
                f"Spark ML cannot use names with dots; rename in a layout: {dotted}"
            )

    @classmethod
    def from_dict(cls, config: Mapping[str, Any]) -> Self:
        """Deserialise a spec from a JSON-compatible dict."""
        extractions = {
            name: RegexExtraction(**params)
            for name, params in config.get("extractions", {}).items()
        }
        return cls(**{**config, "extractions": extractions})

    def to_dict(self) -> dict[str, Any]:
        """Serialise the spec to a JSON-compatible dict."""
        return asdict(self)

    @property
    def used(self) -> list[str]:
        """The raw and extracted columns that are used as features, imputed or encoded."""
        columns = [
            *self.features,
            *self.mean_fills,
            *self.constant_fills,
            *self.categories,
        ]
        return list(dict.fromkeys(columns))

    @property
    def inputs(self) -> list[str]:
        """The raw columns required for feature preprocessing."""
        raw_cols = [name for name in self.used if name not in self.extractions]
        return list(
            dict.fromkeys(
                [*raw_cols, *[regex.source for regex in self.extractions.values()]]
            )
        )

    @property
    def encoded(self) -> list[str]:
        """The feature names, with categorical columns replaced by their index columns."""
        return [self.categories.get(name, name) for name in self.features]

    def extract(self, df: DataFrame) -> DataFrame:
        """Validate input columns and add any extracted columns not already added by ``narrow``."""
        pending = {
            name: regex
            for name, regex in self.extractions.items()
            if regex.source in df.columns or name not in df.columns
        }
        sources = [regex.source for regex in pending.values()]
        require_columns(
            df, [*[name for name in self.used if name not in pending], *sources]
        )
        return df.withColumns(
            {
                name: regexp_extract(regex.source, regex.pattern, 1)
                for name, regex in pending.items()
            }
        )

    def narrow(self, df: DataFrame, *extra_cols: str) -> DataFrame:
        """Select only the columns needed for fitting, replacing long text with extracted values.

        Cache this projection when the data is read several times.
        """
        extracted_df = self.extract(df)
        columns = [
            self.key,
            self.label,
            *self.used,
            *self.extractions,
            *self.shown,
            *extra_cols,
        ]
        require_columns(extracted_df, columns)
        return extracted_df.select(*dict.fromkeys(columns))

    def filled(self, name: str) -> Column:
        """Return the column with nulls replaced by its constant fill value, if configured."""
        if name in self.constant_fills:
            return coalesce(name, lit(self.constant_fills[name]))
        return col(name)

    def category(self, name: str) -> Column:
        """Return a categorical column, imputed and cast to string for counting and lookup."""
        return self.filled(name).cast("string")

    def numeric_label(self) -> Column:
        """Cast the numeric, boolean or string label to double."""
        return col(self.label).cast("double")

    def is_labelled(self) -> Column:
        """Return a non-null condition that is true where the label is 0 or 1."""
        label = self.numeric_label()
        return label.isNotNull() & label.isin(0, 1)

    def is_scorable(self) -> Column:
        """Return a non-null condition that is true where every unimputed feature has a value."""
        return reduce(and_, self._presence().values(), lit(True))

    def is_usable(self) -> Column:
        """Return a condition that is true for rows valid for training or evaluation."""
        return self.is_labelled() & self.is_scorable()

    def lacking(self, with_label: bool = True) -> Column:
        """Return the comma-separated names of the columns that make a row unusable."""
        label_check = {self.label: self.is_labelled()} if with_label else {}
        return concat_matching_names(
            {
                name: ~is_valid
                for name, is_valid in (label_check | self._presence()).items()
            }
        )

    def _presence(self) -> dict[str, Column]:
        always_present = {*self.mean_fills, *self.categories}
        values = {
            name: self.filled(name)
            for name in self.features
            if name not in always_present
        }
        return {
            name: value.isNotNull() & is_finite(value) for name, value in values.items()
        }
