"""DuckDB reference queries for ``tabflow.plans.exploration``."""

from itertools import combinations

from tabflow.plans.shared_sql import (
    POSITIVES,
    USABLE,
    with_cleaned_features,
    encoded,
    finite_or_null,
    side,
)

_TICKET_GROUP_KEY = "coalesce(nullif(ticket, ''), passenger_id::VARCHAR)"
SPLIT_BY_TICKET = (
    f"SELECT passenger_id, ticket, {side(_TICKET_GROUP_KEY)} AS side FROM passengers"
)

SPLIT_BALANCE = f"""
SELECT side, count(*) AS row_count, count(*) FILTER (survived IN (0, 1)) AS labelled_rows,
       avg(survived) FILTER (survived IN (0, 1)) AS survival_rate,
       avg({finite_or_null("age")}) AS mean_age, avg({finite_or_null("fare")}) AS mean_fare,
       count(*) FILTER (ticket <> '' AND sides = 2) AS shared_ticket_rows
FROM (
    SELECT *, count(DISTINCT side) OVER (PARTITION BY ticket) AS sides
    FROM (SELECT *, {side("passenger_id")} AS side FROM passengers)
)
GROUP BY side
"""

_DIMENSIONS = ("pclass", "sex", "embarked", "title")
_GROUPED_DIMENSIONS = ", ".join(
    f"CASE WHEN grouping({name}) = 0 THEN '{name}' END" for name in _DIMENSIONS
)
SURVIVAL_RATES = f"""
SELECT coalesce(nullif(concat_ws(',', {_GROUPED_DIMENSIONS}), ''), 'all') AS grouped_by,
       pclass, sex, embarked, title, count(*) AS row_count, {POSITIVES} AS survivors,
       avg(survived) AS survival_rate
FROM {with_cleaned_features("passengers", "passengers")} WHERE survived IN (0, 1)
GROUP BY CUBE (pclass, sex, embarked, title) HAVING count(*) > 0
"""

_VARIABLES = {
    "age": "age",
    "embarked": "embarked_index",
    "fare": "fare",
    "parch": "parch",
    "pclass": "pclass",
    "sex": "sex_index",
    "sibsp": "sibsp",
    "survived": "survived",
    "title": "title_index",
}
_PAIRS = ", ".join(
    f"{{variable_a: '{a}', variable_b: '{b}', correlation: nullif(corr({x}, {y}), 'NaN')}}"
    for (a, x), (b, y) in combinations(_VARIABLES.items(), 2)
)
CORRELATIONS = f"""
SELECT unnest([{_PAIRS}], recursive := true)
FROM {encoded("passengers", "passengers")} WHERE {USABLE}
"""
