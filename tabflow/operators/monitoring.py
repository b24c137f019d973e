"""Production model monitoring: data drift, unknown categories and feature contributions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    floor,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    log,
    posexplode,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from tabflow.functions.generators import stack_columns
from tabflow.functions.numeric import is_finite
from tabflow.operators.classifier import Classifier
from tabflow.operators.encoding import FeatureEncoder
from tabflow.operators.joins import join_lookup
from tabflow.sources.scratch import stored

# Lower bound on bin proportions, so the PSI stays finite when a bin is missing on one side.
MIN_BIN_PROPORTION = 0.0001


def equal_width_bin(value: Column, width: float, last: int) -> Column:
    """Return the bin index, clamped between 0 and ``last``, or null if the value is not finite."""
    clamped = least(greatest(value / width, lit(0.0)), lit(float(last)))
    return when(is_finite(value), floor(clamped))


def compute_psi(
    baseline_df: DataFrame,
    current_df: DataFrame,
    period_col: str,
    features: Sequence[str],
) -> DataFrame:
    """Compute the population stability index ``psi`` against the baseline, per period and feature.

    Each distinct feature value is a bin, including null. The calculation starts from the PSI a
    period would have if every baseline bin were missing, then adds a correction for each observed
    bin. This accounts for missing bins without a cross join of periods and bins.
    """
    unpivoted = stack_columns(
        {name: col(name).cast("string") for name in features}, "feature", "bin"
    )

    def count_bins(df: DataFrame, *by: str) -> DataFrame:
        bin_counts_df = df.select(*by, unpivoted).groupBy(*by, "feature", "bin").count()
        return bin_counts_df.withColumn("in_baseline", lit(not by))

    combined_df = count_bins(baseline_df).unionByName(
        count_bins(current_df, period_col), allowMissingColumns=True
    )
    counts_df = stored(combined_df)

    def compute_proportions(df: DataFrame, *by: str) -> DataFrame:
        totals_df = df.groupBy(*by).agg(F.sum("count").alias("total"))
        proportion = greatest(col("count") / col("total"), lit(MIN_BIN_PROPORTION))
        # Wrap the bin in a struct to make it a null-safe join key.
        return join_lookup(df, totals_df, by).select(
            *by, struct("bin").alias("bin"), proportion.alias("share")
        )

    def psi_term(actual: Column, expected: Column) -> Column:
        return (actual - expected) * log(actual / expected)

    min_proportion = lit(MIN_BIN_PROPORTION)
    expected = col("expected")
    expected_df = compute_proportions(
        counts_df.filter("in_baseline"), "feature"
    ).withColumnRenamed("share", "expected")
    missing_bin_term = psi_term(min_proportion, expected)
    initial_psi_df = expected_df.groupBy("feature").agg(
        count("*").alias("usual_bins"), F.sum(missing_bin_term).alias("start")
    )
    correction = psi_term(
        col("share"), coalesce(expected, min_proportion)
    ) - zeroifnull(missing_bin_term)
    corrections_df = (
        compute_proportions(counts_df.filter("not in_baseline"), period_col, "feature")
        .join(expected_df, ["feature", "bin"], "left")
        .groupBy(period_col, "feature")
        .agg(
            count_if(expected.isNull()).alias("new_bins"),
            F.sum(correction).alias("correction"),
        )
    )
    return corrections_df.join(initial_psi_df, "feature", "left").select(
        period_col,
        "feature",
        (zeroifnull("usual_bins") + col("new_bins")).alias("bin_count"),
        greatest(zeroifnull("start") + col("correction"), lit(0.0)).alias("psi"),
    )


def find_unknown_categories(df: DataFrame, encoder: FeatureEncoder) -> DataFrame:
    """Return a row per input row and ``feature`` with a non-null, out-of-vocabulary ``category``."""
    spec = encoder.spec
    unknown_categories = {
        name: when(~encoder.knows(name), spec.category(name))
        for name in spec.categories
    }
    unpivoted = stack_columns(unknown_categories, "feature", "category")
    return (
        encoder.prepare(df).select(*df.columns, unpivoted).filter(isnotnull("category"))
    )


def top_feature_contributions(
    df: DataFrame, classifier: Classifier, key: str, top: int = 3
) -> DataFrame:
    """Return the ``top`` features per key, ranked by absolute contribution to the margin.

    A feature's ``contribution`` is its weight times its deviation from the mean over all scorable
    keys. Ties are broken by feature order. Rows that share a key must be exact duplicates.
    """
    spec = classifier.spec
    scorable_df = classifier.encoder.transform(df.filter(spec.is_scorable()))
    encoded_df = stored(scorable_df.select(key, *spec.encoded).distinct())
    means = encoded_df.agg(*[avg(name) for name in spec.encoded]).first()

    contributions = []
    for position, (name, weight) in enumerate(
        zip(spec.encoded, classifier.coefficients.weights)
    ):
        contribution = (col(name) - means[position]) * weight
        sort_keys = [
            (-F.abs(contribution)).alias("size"),
            lit(position).alias("position"),
        ]
        contributions.append(struct(*sort_keys, contribution.alias("contribution")))
    top_contributions = posexplode(F.slice(sort_array(array(*contributions)), 1, top))
    return encoded_df.select(key, top_contributions.alias("place", "reason")).select(
        key,
        (col("place") + 1).alias("reason_rank"),
        get(lit(list(spec.features)), "reason.position").alias("feature"),
        "reason.contribution",
    )
