"""DuckDB reference queries for ``tabflow.plans.monitoring``."""

from tabflow.plans.shared_sql import (
    AUC_OF_MIDRANKS,
    BOOKED_PASSENGERS,
    CURRENT_MODEL,
    DISTINCT_BOOKINGS,
    SCORABLE,
    TITLE,
    with_scores,
    with_midranks,
)

_MONTH = "date_trunc('month', booked_at)::DATE AS month_start"

_MONTHLY = (
    f"(SELECT *, {_MONTH} FROM {with_scores(BOOKED_PASSENGERS)} WHERE {SCORABLE})"
)
MONTHLY_PERFORMANCE = f"""
SELECT month_start, count(*) AS scored_rows, count(*) FILTER (survived IN (0, 1)) AS labelled_rows,
       avg((prediction = survived)::INT) FILTER (survived IN (0, 1)) AS accuracy,
       {AUC_OF_MIDRANKS} AS auc
FROM {with_midranks(_MONTHLY, "month_start")} GROUP BY month_start
"""


def _bin_by_tens(column: str) -> str:
    bin_index = f"least(greatest(floor({column} / 10), 0), 10)::INT"
    return f"CASE WHEN isfinite({column}) THEN {bin_index} END"


_BINS = f"""
    unnest(['pclass', 'sex', 'age', 'sibsp', 'parch', 'fare', 'embarked', 'title']) AS feature,
    unnest([pclass::VARCHAR, sex, {_bin_by_tens("age")}::VARCHAR, sibsp::VARCHAR, parch::VARCHAR,
            {_bin_by_tens("fare")}::VARCHAR, embarked, {TITLE}]) AS bin"""
POPULATION_STABILITY = f"""
WITH counts AS (
    SELECT month_start, feature, bin, sum(booked) AS booked, sum(listed) AS listed
    FROM (
        SELECT {_MONTH}, {_BINS}, 1 AS booked, 0 AS listed FROM {DISTINCT_BOOKINGS}
        UNION ALL
        SELECT month_start, {_BINS}, 0, 1 FROM passengers, (SELECT DISTINCT {_MONTH} FROM bookings)
    )
    GROUP BY month_start, feature, bin
)
SELECT month_start, feature, count(*) AS bin_count, sum((a - b) * ln(a / b)) AS psi
FROM (
    SELECT *, greatest(booked / sum(booked) OVER whole, 0.0001) AS a,
           greatest(listed / nullif(sum(listed) OVER whole, 0), 0.0001) AS b
    FROM counts WINDOW whole AS (PARTITION BY month_start, feature)
)
GROUP BY month_start, feature
"""

UNSEEN_CATEGORIES = f"""
SELECT feature, category, count(*) AS booking_count,
       count(DISTINCT passenger_id) AS passenger_count, min(booked_at)::DATE AS first_day
FROM (
    SELECT passenger_id, booked_at, unnest(['sex', 'embarked', 'title']) AS feature,
           unnest([sex, coalesce(embarked, embarked_fill), {TITLE}]) AS category,
           unnest([sex_vocab, embarked_vocab, title_vocab]) AS known
    FROM {DISTINCT_BOOKINGS}, {CURRENT_MODEL}
)
WHERE category IS NOT NULL AND NOT list_contains(known, category) GROUP BY feature, category
"""

VERSION_CHANGES = f"""
WITH scores AS (SELECT * FROM {with_scores(DISTINCT_BOOKINGS, "saved_models")} WHERE {SCORABLE})
SELECT steps.model_id, previous_model_id, count(later.booking_id) AS row_count,
       count(*) FILTER (later.prediction > earlier.prediction) AS flips_up,
       count(*) FILTER (later.prediction < earlier.prediction) AS flips_down,
       avg(abs(later.probability - earlier.probability)) AS mean_change,
       max(abs(later.probability - earlier.probability)) AS max_change
FROM (
    SELECT model_id, lag(model_id) OVER (ORDER BY model_id) AS previous_model_id FROM saved_models
) steps
LEFT JOIN scores later USING (model_id)
LEFT JOIN scores earlier
    ON earlier.model_id = previous_model_id AND earlier.booking_id = later.booking_id
WHERE previous_model_id IS NOT NULL GROUP BY steps.model_id, previous_model_id
"""
