"""DuckDB reference queries for ``tabflow.plans.scoring``.

The two reports format probabilities as strings whose trailing digits are engine-dependent, so
their queries return the numeric column ``p1`` instead.
"""

from tabflow.plans.shared_sql import (
    BOOKED_PASSENGERS,
    CURRENT_MODEL,
    DISTINCT_BOOKINGS,
    MODEL_FEATURES,
    RAW_COLUMNS,
    SCORABLE,
    USABLE,
    with_scores,
    side,
)

PASSENGER_SCORES = f"""
SELECT passenger_id, model_id, margin, 1 - probability AS p0, probability AS p1, prediction
FROM {with_scores("passengers")} WHERE {SCORABLE}
"""

HELD_OUT_REPORT = f"""
SELECT {RAW_COLUMNS}, (p1 > 0.5)::DOUBLE AS prediction, p1
FROM (
    SELECT passenger_id, avg(probability) AS p1 FROM {with_scores("passengers")}
    WHERE {USABLE} AND {side("passenger_id")} = 'test' GROUP BY passenger_id
) LEFT JOIN passengers USING (passenger_id)
"""

BOOKED_PASSENGER_REPORT = f"""
SELECT {RAW_COLUMNS}, prediction, probability AS p1
FROM {with_scores(BOOKED_PASSENGERS)} WHERE {SCORABLE}
"""

PREDICTIONS_BY_DAY = f"""
SELECT booking_id, passenger_id, booked_at::DATE AS booked_day, probability, prediction
FROM {with_scores(DISTINCT_BOOKINGS)} WHERE {SCORABLE}
"""

PREDICTIONS_AT_ARRIVAL = f"""
SELECT booking_id, passenger_id, model_id, probability, prediction
FROM {DISTINCT_BOOKINGS} LEFT JOIN (
    SELECT booking_id, model_id, probability, prediction
    FROM {with_scores(DISTINCT_BOOKINGS, "saved_models")} WHERE saved_at <= received_at
    QUALIFY row_number() OVER (PARTITION BY booking_id ORDER BY saved_at DESC, model_id DESC) = 1
) USING (booking_id)
"""

TOP_FEATURE_CONTRIBUTIONS = f"""
WITH cells AS (
    SELECT booking_id, unnest({list(MODEL_FEATURES)}) AS feature, unnest(range(8)) AS position,
           unnest([{", ".join(MODEL_FEATURES.values())}]) AS value, unnest(weights) AS weight
    FROM {DISTINCT_BOOKINGS}, {CURRENT_MODEL} WHERE {SCORABLE}
)
SELECT booking_id, (row_number() OVER (
           PARTITION BY booking_id ORDER BY abs(contribution) DESC, position))::INT AS reason_rank,
       feature, contribution
FROM (
    SELECT *, weight * (value - avg(value) OVER (PARTITION BY feature)) AS contribution FROM cells
)
QUALIFY reason_rank <= 3
"""

PARTY_FORECASTS = f"""
SELECT passenger_id, ticket, probability, count(*) OVER party AS party_size,
       sum(probability) OVER party AS expected_survivors,
       rank() OVER (party ORDER BY margin DESC) AS party_rank
FROM (
    SELECT *, CASE WHEN coalesce(ticket, '') = '' THEN row_number() OVER () END AS alone
    FROM {with_scores("passengers")} WHERE {SCORABLE}
)
WINDOW party AS (PARTITION BY ticket, alone)
"""
