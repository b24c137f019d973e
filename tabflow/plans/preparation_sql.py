"""DuckDB reference queries for ``tabflow.plans.preparation``."""

from tabflow.plans.shared_sql import (
    DISTINCT_BOOKINGS,
    ENCODED_COLUMNS,
    SCORABLE,
    TITLE,
    USABLE,
    with_cleaned_features,
    encoded,
    finite_or_null,
    with_category_index,
    side,
    vocabulary,
)

_CLEANED = with_cleaned_features("passengers", "passengers")
_ENCODED = encoded("passengers", "passengers")
_ELEMENTS = ", ".join(
    f"{column}::DOUBLE AS f{index}"
    for index, column in enumerate(ENCODED_COLUMNS.split(", "))
)

MEAN_FILLED = f"SELECT passenger_id, age, fare FROM {_CLEANED}"

FILLED_PORTS = f"SELECT passenger_id, embarked FROM {_CLEANED}"

TITLES = f"SELECT passenger_id, full_name, {TITLE} AS title FROM passengers"

CATEGORY_INDICES = f"""
SELECT passenger_id, sex, embarked, title, sex_index, embarked_index, title_index FROM {_ENCODED}
"""

VECTOR_ELEMENTS = f"SELECT passenger_id, {_ELEMENTS} FROM {_ENCODED} WHERE {SCORABLE}"

READABLE_FEATURES = f"SELECT passenger_id, survived, {ENCODED_COLUMNS} FROM {_ENCODED}"

_WITH_MISSING_COUNTS = f"""(
    SELECT *, ({finite_or_null("age")} IS NULL)::INT + ({finite_or_null("fare")} IS NULL)::INT
              + (embarked IS NULL)::INT AS filled_count
    FROM passengers
)"""
CLEANED_PASSENGERS = f"""
SELECT passenger_id, age, fare, embarked, title, filled_count
FROM {with_cleaned_features(_WITH_MISSING_COUNTS, "passengers")}
"""

VOCABULARIES = " UNION ALL ".join(
    f"SELECT '{feature}' AS feature, * FROM {vocabulary(_CLEANED, feature)}"
    for feature in ("sex", "embarked", "title")
)

TICKET_INDICES = f"""
SELECT passenger_id, ticket, ticket_index
FROM {with_category_index("passengers", "passengers", "ticket", "ticket_index")}
"""

MODEL_TABLE = f"""
SELECT passenger_id, survived::DOUBLE AS label, {_ELEMENTS} FROM {_ENCODED} WHERE {USABLE}
"""

ENCODED_BOOKINGS = f"""
SELECT booking_id, passenger_id, {ENCODED_COLUMNS} FROM {encoded(DISTINCT_BOOKINGS, "passengers")}
"""

_TRAIN_SPLIT = f"(SELECT * FROM passengers WHERE {side('passenger_id')} = 'train')"
ENCODED_FROM_TRAIN_SPLIT = f"""
SELECT passenger_id, {side("passenger_id")} AS side, survived, {ENCODED_COLUMNS}
FROM {encoded("passengers", _TRAIN_SPLIT)}
"""
