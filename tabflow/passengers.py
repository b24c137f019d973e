"""Schemas, validation rules and survival features for the ship passenger tables.

Dataset-specific configuration lives here; the operators are dataset-agnostic.
"""

from pyspark.sql import DataFrame

from tabflow.dataset import Dataset
from tabflow.operators.checks import (
    ValidationRule,
    contains_all,
    matches,
    one_of,
    within,
)
from tabflow.operators.features import RegexExtraction, FeatureSpec
from tabflow.operators.ordering import latest_per_key
from tabflow.schema import Field, to_ddl

# The twelve passenger columns, with their header names in the source CSV files.
LAYOUT = (
    Field("passenger_id", "bigint", "PassengerId"),
    Field("survived", "int", "Survived"),
    Field("pclass", "int", "Pclass"),
    Field("full_name", "string", "Name"),
    Field("sex", "string", "Sex"),
    Field("age", "double", "Age"),
    Field("sibsp", "int", "SibSp"),
    Field("parch", "int", "Parch"),
    Field("ticket", "string", "Ticket"),
    Field("fare", "double", "Fare"),
    Field("cabin", "string", "Cabin"),
    Field("embarked", "string", "Embarked"),
)
COLUMNS = [field.name for field in LAYOUT]

PASSENGER_SCHEMA = to_ddl(LAYOUT)
BOOKING_SCHEMA = (
    f"booking_id bigint, {to_ddl([field for field in LAYOUT if field.name != 'survived'])},"
    " booked_at timestamp_ntz, received_at timestamp_ntz"
)
OUTCOME_SCHEMA = (
    "outcome_id bigint, passenger_id bigint, survived int,"
    " reported_at timestamp_ntz, received_at timestamp_ntz"
)

# A title is the first run of ASCII letters directly before a dot, as in ([A-Za-z]+)\. This pattern
# matches the same titles by scanning to each dot and backtracking. It is several times faster and
# runs in linear time even on very long words.
TITLE_PATTERN = r"(?:\A|\.)[^.]*(?<!\p{Alpha})(\p{Alpha}++)\."

# The eight features in vector order. A missing port is imputed with the most common value, S.
FEATURES = FeatureSpec(
    key="passenger_id",
    label="survived",
    features=("pclass", "sex", "age", "sibsp", "parch", "fare", "embarked", "title"),
    mean_fills=("age", "fare"),
    constant_fills={"embarked": "S"},
    extractions={"title": RegexExtraction("full_name", TITLE_PATTERN)},
    categories={
        "sex": "sex_index",
        "embarked": "embarked_index",
        "title": "title_index",
    },
)

DATASET = Dataset(FEATURES, LAYOUT)

# Validation rules that apply before a record's outcome is known.
BOOKING_RULES = (
    ValidationRule("pclass_domain", "pclass", one_of(1, 2, 3)),
    ValidationRule("sex_domain", "sex", one_of("male", "female")),
    ValidationRule("age_range", "age", within(0, 100), null_passes=True),
    ValidationRule("fare_range", "fare", within(0)),
    ValidationRule("sibsp_range", "sibsp", within(0)),
    ValidationRule("parch_range", "parch", within(0)),
    ValidationRule("name_format", "full_name", contains_all(",", ".")),
)
PASSENGER_RULES = (
    ValidationRule("survived_domain", "survived", one_of(0, 1)),
    *BOOKING_RULES,
)
# Other titles are valid, so violations of this rule are reported without rejecting rows.
COMMON_TITLE_RULE = ValidationRule("name_title", "full_name", matches("Mr|Mrs|Miss"))


def booked_passengers(bookings: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return each passenger's latest booking with the latest ``survived`` and ``reported_at``.

    Amendments and corrections supersede earlier records; timestamp ties go to the highest id. Both
    feeds are deduplicated to one row per passenger before the join.
    """
    reports = outcomes.select("passenger_id", "survived", "reported_at", "outcome_id")
    latest_outcomes = latest_per_key(
        reports, "passenger_id", ["reported_at", "outcome_id"]
    )
    latest_bookings = latest_per_key(
        bookings, "passenger_id", ["booked_at", "booking_id"]
    )
    return latest_bookings.join(
        latest_outcomes.drop("outcome_id"), "passenger_id", "left"
    )


def booked_features(bookings: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return ``booked_passengers`` pruned to the model's columns to avoid shuffling long strings."""
    columns = ["passenger_id", "booking_id", "booked_at", *FEATURES.used]
    return booked_passengers(FEATURES.extract(bookings).select(columns), outcomes)
