"""DuckDB reference queries for ``tabflow.plans.evaluation``."""

from tabflow.plans.shared_sql import (
    AUC_OF_MIDRANKS,
    NEGATIVES,
    POSITIVES,
    USABLE,
    with_scores,
    with_midranks,
)

_LABELLED = f"(SELECT * FROM passengers WHERE {USABLE})"
SCORED_BY_CURRENT = with_scores(_LABELLED)
_SCORED_BY_ALL_MODELS = with_scores(_LABELLED, "saved_models")

AUC_PER_MODEL = f"""
SELECT model_id, {POSITIVES} AS positives, {NEGATIVES} AS negatives, {AUC_OF_MIDRANKS} AS auc
FROM saved_models LEFT JOIN {with_midranks(_SCORED_BY_ALL_MODELS, "model_id")} USING (model_id)
GROUP BY model_id
"""

CONFUSION_PER_MODEL = f"""
SELECT model_id, tp, fp, tn, fn, (tp + tn) / nullif(tp + fp + tn + fn, 0) AS accuracy,
       2 * tp / nullif(2 * tp + fp + fn, 0) AS f1, log_loss
FROM (
    SELECT model_id,
           count(*) FILTER (prediction = 1 AND survived = 1) AS tp,
           count(*) FILTER (prediction = 1 AND survived = 0) AS fp,
           count(*) FILTER (prediction = 0 AND survived = 0) AS tn,
           count(*) FILTER (prediction = 0 AND survived = 1) AS fn,
           avg(ln(1 + exp(-abs(margin))) + greatest(margin, 0) - survived * margin) AS log_loss
    FROM saved_models LEFT JOIN {_SCORED_BY_ALL_MODELS} USING (model_id) GROUP BY model_id
)
"""

CALIBRATION = f"""
SELECT model_id, least(floor(10 * probability), 9)::INT AS bin_no, count(*) AS row_count,
       avg(probability) AS mean_probability, avg(survived) AS observed_rate
FROM {_SCORED_BY_ALL_MODELS} GROUP BY model_id, bin_no
"""

THRESHOLD_CURVE = f"""
SELECT threshold_pct::INT AS threshold_pct, tp, fp, tp / nullif(positives, 0) AS tpr,
       fp / nullif(negatives, 0) AS fpr, tp / nullif(tp + fp, 0) AS ppv
FROM (
    SELECT threshold_pct, {POSITIVES} AS positives, {NEGATIVES} AS negatives,
           count(*) FILTER (probability > threshold_pct / 100 AND survived = 1) AS tp,
           count(*) FILTER (probability > threshold_pct / 100 AND survived = 0) AS fp
    FROM range(101) AS thresholds (threshold_pct) LEFT JOIN {SCORED_BY_CURRENT} ON true
    GROUP BY threshold_pct
)
"""

BEST_THRESHOLD = f"""
WITH cuts AS (
    SELECT margin, probability, survived, {POSITIVES} OVER flagged AS tp,
           {NEGATIVES} OVER flagged AS fp, {POSITIVES} OVER () - tp AS fn
    FROM {SCORED_BY_CURRENT} WINDOW flagged AS (ORDER BY margin DESC)
)
SELECT probability AS threshold, tp, fp, fn, 2 * tp / (2 * tp + fp + fn) AS f1,
       (SELECT avg(tp / (tp + fp)) FROM cuts WHERE survived = 1) AS average_precision
FROM cuts WHERE tp + fn > 0 ORDER BY f1 DESC, margin DESC LIMIT 1
"""

DECILE_GAINS = f"""
WITH deciles AS (
    SELECT decile, count(*) AS row_count, {POSITIVES} AS survivors
    FROM (
        SELECT survived, rank() OVER (ORDER BY margin DESC) - 1 AS higher,
               (1 + 10 * higher // count(*) OVER ())::INT AS decile
        FROM {SCORED_BY_CURRENT}
    )
    GROUP BY decile
)
SELECT *,
       sum(survivors) OVER (ORDER BY decile) / nullif(sum(survivors) OVER (), 0) AS captured_share,
       survivors / row_count * sum(row_count) OVER () / nullif(sum(survivors) OVER (), 0) AS lift
FROM deciles
"""

_SEGMENTS = f"""(
    SELECT *, unnest(['sex', 'pclass', 'embarked']) AS dimension,
           unnest([sex, pclass::VARCHAR, embarked]) AS segment
    FROM {SCORED_BY_CURRENT}
)"""
SEGMENT_PERFORMANCE = f"""
SELECT dimension, segment, count(*) AS row_count, avg(prediction) AS predicted_rate,
       avg((prediction = survived)::INT) AS accuracy, {AUC_OF_MIDRANKS} AS auc
FROM {with_midranks(_SEGMENTS, "dimension, segment")} GROUP BY dimension, segment
"""

TOP_MISCLASSIFICATIONS = f"""
SELECT survived, (row_number() OVER (
           PARTITION BY survived ORDER BY max(abs(margin)) DESC, passenger_id))::INT AS error_rank,
       passenger_id, arg_max(probability, abs(margin)) AS probability
FROM {SCORED_BY_CURRENT} WHERE prediction <> survived
GROUP BY survived, passenger_id QUALIFY error_rank <= 100
"""
