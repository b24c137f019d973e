"""Evaluation metrics for binary classifiers.

Every operator takes scored rows with a ``margin`` and a ``label`` column. Rows with a null margin
are ignored, and labels other than 0 and 1 are treated as missing. Ranking metrics first aggregate
to one row per distinct margin, so any number of ties costs one row, and then process the margins
in range partitions.
"""

from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    max_by,
    rint,
    row_number,
    sequence,
    sqrt,
    struct,
    try_divide,
    when,
)

from tabflow.functions.generators import pushdown_barrier
from tabflow.functions.numeric import log_loss, predicted_class, sigmoid, softplus
from tabflow.functions.windows import exclusive_running_sum
from tabflow.operators.ordering import (
    RANGE_COL,
    assign_range_ids,
    add_running_totals,
    repartition_by_range_id,
)
from tabflow.sources.scratch import stored


def evaluate(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute counts, ``predicted_rate``, ``accuracy``, ``log_loss`` and exact ``auc`` per group.

    The AUC is the fraction of positive-negative pairs in which the positive has the greater margin,
    with ties counting as half; it is null unless both labels occur. Concordant pairs are counted
    within each range, then the pairs its positives form with negatives in lower ranges are added.
    """
    margin = col("margin")
    positives = col("positives")
    negatives = col("negatives")
    predicted_positive = _is_predicted_positive()
    range_keys = [*by, RANGE_COL]
    per_margin_df = repartition_by_range_id(
        assign_range_ids(_count_labels_by_margin(scored, by), [*by, "margin"])
    ).withColumns(
        {
            "wins": _concordant_pairs(range_keys, "margin"),
            "flagged": when(predicted_positive, col("rows")).otherwise(0),
            "correct": when(predicted_positive, positives).otherwise(negatives),
            "loss": _weight_by_count(positives, softplus(-margin))
            + _weight_by_count(negatives, softplus(margin)),
        }
    )
    sum_exprs = _sum_columns(
        "rows", "positives", "negatives", "wins", "flagged", "correct", "loss"
    )
    cross_range_pairs = positives.cast("double") * exclusive_running_sum(
        negatives, by, [RANGE_COL]
    )
    per_range_df = (
        per_margin_df.groupBy(*range_keys)
        .agg(*sum_exprs)
        .withColumn("wins", col("wins") + cross_range_pairs)
    )
    return (
        per_range_df.groupBy(*by)
        .agg(*sum_exprs)
        .select(
            *by,
            "rows",
            "positives",
            "negatives",
            try_divide("flagged", "rows").alias("predicted_rate"),
            try_divide("correct", positives + negatives).alias("accuracy"),
            try_divide("loss", positives + negatives).alias("log_loss"),
            try_divide("wins", positives.cast("double") * negatives).alias("auc"),
        )
    )


def confusion(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``tp``, ``fp``, ``tn``, ``fn``, ``accuracy``, ``f1`` and ``log_loss`` per group."""
    tp = col("tp")
    fp = col("fp")
    tn = col("tn")
    fn = col("fn")
    predicted_positive = _is_predicted_positive()
    actual_positive = col("label") == 1
    actual_negative = col("label") == 0
    counts_df = scored.groupBy(*by).agg(
        count_if(predicted_positive & actual_positive).alias("tp"),
        count_if(predicted_positive & actual_negative).alias("fp"),
        count_if(~predicted_positive & actual_negative).alias("tn"),
        count_if(~predicted_positive & actual_positive).alias("fn"),
        avg(log_loss(col("margin"), col("label"))).alias("log_loss"),
    )
    return counts_df.select(
        *by,
        tp,
        fp,
        tn,
        fn,
        try_divide(tp + tn, tp + fp + tn + fn).alias("accuracy"),
        _f1(tp, fp, fn).alias("f1"),
        "log_loss",
    )


def binned_auc(
    scored: DataFrame, by: Sequence[str], bins: int = 1_000, max_error: float = 0.001
) -> DataFrame:
    """Compute ``rows`` and an ``auc`` guaranteed to be within ``max_error``, per non-null group.

    Probabilities are counted in equal-width bins, so only the counts are shuffled. Pairs within a
    bin count as half, which bounds the error. Groups whose scores are too concentrated to meet
    ``max_error`` fall back to exact evaluation.
    """
    margin = col("margin")
    positives = col("positives")
    negatives = col("negatives")
    histogram_df = scored.groupBy(*by, _probability_bin(bins).alias("bin")).agg(
        *_label_counts(), (F.min(margin) < F.max(margin)).alias("mixed")
    )
    num_pairs = positives.cast("double") * negatives
    estimates_df = stored(
        histogram_df.withColumn("wins", _concordant_pairs(by, "bin"))
        .withColumn("doubt", when(col("mixed"), num_pairs / 2))
        .groupBy(*by)
        .agg(*_sum_columns("rows", "positives", "negatives", "wins", "doubt"))
        .withColumn("auc", try_divide("wins", num_pairs))
        .withColumn("certain", col("doubt") <= max_error * num_pairs)
    )
    within_tolerance_df = estimates_df.filter("certain").select(*by, "rows", "auc")
    fallback_groups_df = estimates_df.filter("not certain").select(*by)
    if fallback_groups_df.isEmpty():
        return within_tolerance_df
    exact_df = evaluate(scored.join(fallback_groups_df, list(by), "left_semi"), by)
    return within_tolerance_df.unionByName(exact_df.select(within_tolerance_df.columns))


def auc_interval(scored: DataFrame, confidence: float = 0.95) -> DataFrame:
    """Return one row with the exact ``auc`` and its confidence bounds, ``auc_low`` and ``auc_high``.

    All three are null if either class has fewer than two rows. The standard error follows DeLong,
    DeLong and Clarke-Pearson (1988). It needs each row's placement value (the fraction of the other
    class ranked below it), which is computed from running totals without enumerating pairs.
    """
    cumulative_df = add_running_totals(
        _count_labels_by_margin(scored), ["margin"], ["positives", "negatives"]
    )

    def compute_placement_stats(
        class_col: str, other_col: str
    ) -> tuple[Column, Column, Column]:
        ranked_below = col(f"{other_col}_before") + col(other_col) / 2
        placement = try_divide(ranked_below, col(f"{other_col}_total"))
        count = F.sum(class_col)
        mean = try_divide(F.sum(col(class_col) * placement), count)
        variance = (
            try_divide(F.sum(col(class_col) * placement * placement), count)
            - mean * mean
        )
        return count, mean, try_divide(greatest(variance, lit(0.0)), count - 1)

    positives, auc, positive_variance = compute_placement_stats(
        "positives", "negatives"
    )
    negatives, _, negative_variance = compute_placement_stats("negatives", "positives")
    standard_error = sqrt(positive_variance + negative_variance)
    half_width = NormalDist().inv_cdf(0.5 + confidence / 2) * standard_error
    has_enough_samples = least(positives, negatives) >= 2
    return cumulative_df.agg(
        when(has_enough_samples, auc).alias("auc"),
        when(has_enough_samples, auc - half_width).alias("auc_low"),
        when(has_enough_samples, auc + half_width).alias("auc_high"),
    )


def threshold_curve(scored: DataFrame, steps: int = 100) -> DataFrame:
    """Compute ``tp``, ``fp``, ``tpr``, ``fpr`` and ``ppv`` for each ``step`` from 0 to ``steps``.

    A row is predicted positive if its probability exceeds ``step / steps``. Each row is counted
    once, at the highest such step, and only those counts are accumulated into the lower steps.
    """
    probability = sigmoid(col("margin"))
    nearest_step = rint(probability * steps).cast("int")
    last_step = when(probability > nearest_step / steps, nearest_step).otherwise(
        nearest_step - 1
    )
    histogram_df = scored.groupBy(last_step.alias("last_step")).agg(*_label_counts())
    bins = collect_list(struct("last_step", "positives", "negatives")).alias("bins")
    per_step_df = histogram_df.agg(
        bins, *_sum_columns("positives", "negatives")
    ).withColumn("step", explode(sequence(lit(0), lit(steps))))

    def count_above_threshold(class_col: str) -> Column:
        bins_above = F.filter("bins", lambda counts: counts["last_step"] >= col("step"))
        return aggregate(
            bins_above,
            lit(0).cast("bigint"),
            lambda acc, counts: acc + counts[class_col],
        )

    counts_df = per_step_df.withColumns(
        {
            "tp": count_above_threshold("positives"),
            "fp": count_above_threshold("negatives"),
        }
    )
    return counts_df.select(
        "step",
        "tp",
        "fp",
        try_divide("tp", "positives").alias("tpr"),
        try_divide("fp", "negatives").alias("fpr"),
        try_divide("tp", col("tp") + col("fp")).alias("ppv"),
    )


def best_cut(scored: DataFrame) -> DataFrame:
    """Return the threshold that maximises F1 over all distinct margins, and ``average_precision``.

    Rows at or above the threshold are predicted positive, and F1 ties are broken by the highest
    threshold. The result is empty if there are no positive rows.
    """
    cumulative_df = add_running_totals(
        _count_labels_by_margin(scored), [desc("margin")], ["positives", "negatives"]
    )
    tp = col("positives_before") + col("positives")
    fp = col("negatives_before") + col("negatives")
    fn = col("positives_total") - tp
    threshold_metrics = struct(
        _f1(tp, fp, fn).alias("f1"),
        "margin",
        tp.alias("tp"),
        fp.alias("fp"),
        fn.alias("fn"),
    )
    weighted_precision_sum = F.sum(col("positives") * try_divide(tp, tp + fp))
    summary_df = cumulative_df.agg(
        F.max(threshold_metrics).alias("best"),
        try_divide(weighted_precision_sum, F.sum("positives")).alias(
            "average_precision"
        ),
    )
    return summary_df.filter(col("average_precision").isNotNull()).select(
        sigmoid(col("best.margin")).alias("threshold"),
        *[f"best.{name}" for name in ("tp", "fp", "fn", "f1")],
        "average_precision",
    )


def gains(scored: DataFrame, tiers: int = 10) -> DataFrame:
    """Compute ``rows``, ``positives``, ``captured_share`` and ``lift`` per ``tier``.

    Tiers are ordered by descending margin and equal in size, except that tied rows are all assigned
    to the first tier they span.
    """
    cumulative_df = add_running_totals(
        _count_labels_by_margin(scored), [desc("margin")], ["rows", "positives"]
    )
    tier = expr(f"1 + {tiers} * rows_before div rows_total").cast("int").alias("tier")
    sum_exprs = _sum_columns("rows", "positives")
    per_tier_df = cumulative_df.groupBy(tier, "rows_total", "positives_total").agg(
        *sum_exprs
    )
    cumulative_positives = col("positives") + exclusive_running_sum(
        "positives", [], ["tier"]
    )
    overall_rate = col("positives_total") / col("rows_total")
    return per_tier_df.select(
        "tier",
        "rows",
        "positives",
        try_divide(cumulative_positives, col("positives_total")).alias(
            "captured_share"
        ),
        try_divide(col("positives") / col("rows"), overall_rate).alias("lift"),
    )


def calibration(scored: DataFrame, by: Sequence[str] = (), bins: int = 10) -> DataFrame:
    """Compute the mean predicted probability and observed rate per group and probability bin."""
    counts_df = scored.groupBy(*by, _probability_bin(bins).alias("bin_no")).agg(
        *_label_counts(), avg(sigmoid(col("margin"))).alias("mean_probability")
    )
    return counts_df.filter(col("rows") > 0).select(
        *by,
        "bin_no",
        col("rows").alias("row_count"),
        "mean_probability",
        try_divide("positives", col("positives") + col("negatives")).alias(
            "observed_rate"
        ),
    )


def top_misclassifications(scored: DataFrame, key: str, top: int = 100) -> DataFrame:
    """Return the ``top`` most confidently misclassified keys per label, with their ``error_rank``.

    Spark applies the rank limit inside each task before the last shuffle, so the final ranking
    processes ``top`` rows per task and label rather than all misclassifications.
    """
    margin, label = col("margin"), col("label")
    is_misclassified = label.isin(0, 1) & (predicted_class(sigmoid(margin)) != label)
    misclassified_df = scored.select(
        "label", key, pushdown_barrier(margin).alias("margin")
    ).filter(is_misclassified)
    worst_per_key_df = misclassified_df.groupBy("label", key).agg(
        max_by(margin, F.abs(margin)).alias("margin")
    )
    rank_window = Window.partitionBy("label").orderBy(F.abs(margin).desc(), key)
    ranked_df = worst_per_key_df.withColumn(
        "error_rank", row_number().over(rank_window)
    )
    return ranked_df.filter(col("error_rank") <= top).select(
        "label", "error_rank", key, sigmoid(margin).alias("probability")
    )


def _is_predicted_positive() -> Column:
    return predicted_class(sigmoid(col("margin"))) == 1


def _count_labels_by_margin(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return scored.groupBy(*by, "margin").agg(*_label_counts()).filter(col("rows") > 0)


def _label_counts() -> list[Column]:
    # Counting margins excludes unscored rows. A filter would make Spark score every row twice.
    margin, label = col("margin"), col("label")
    return [
        F.count(margin).alias("rows"),
        F.count(when(label == 1, margin)).alias("positives"),
        F.count(when(label == 0, margin)).alias("negatives"),
    ]


def _concordant_pairs(by: Sequence[str], order_col: str) -> Column:
    """Count the concordant pairs a row's positives form within their group; ties count as half."""
    return col("positives") * (
        exclusive_running_sum("negatives", by, [order_col]) + col("negatives") / 2
    )


def _sum_columns(*names: str) -> list[Column]:
    return [coalesce(F.sum(name), lit(0)).alias(name) for name in names]


def _weight_by_count(count: Column, value: Column) -> Column:
    """Return ``count * value``, or 0 when the count is zero, even if the value is infinite."""
    return when(count > 0, count * value).otherwise(0.0)


def _probability_bin(bins: int) -> Column:
    return least(floor(sigmoid(col("margin")) * bins), lit(bins - 1)).cast("int")


def _f1(tp: Column, fp: Column, fn: Column) -> Column:
    return try_divide(2 * tp, 2 * tp + fp + fn)
