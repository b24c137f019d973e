"""DuckDB SQL fragments shared by the reference queries in the ``*_sql`` modules.

Relations are passed and returned as SQL strings: a table name or a parenthesized subquery.
"""

TITLE = r"regexp_extract(full_name, '([A-Za-z]+)\.', 1)"
SCORABLE = "pclass IS NOT NULL AND sibsp IS NOT NULL AND parch IS NOT NULL"
USABLE = f"{SCORABLE} AND survived IN (0, 1)"
RAW_COLUMNS = (
    "passenger_id, survived, pclass, full_name, sex, age, sibsp, parch, ticket, fare, cabin,"
    " embarked"
)
ENCODED_COLUMNS = (
    "pclass, sex_index, age, sibsp, parch, fare, embarked_index, title_index"
)

CURRENT_MODEL = "(SELECT * FROM saved_models ORDER BY model_id DESC LIMIT 1)"
DISTINCT_BOOKINGS = "(SELECT DISTINCT * FROM bookings)"

PASSENGERS_AFTER_CSV_ROUNDTRIP = """(
    SELECT * REPLACE (
        nullif(full_name, '') AS full_name, nullif(sex, '') AS sex, nullif(ticket, '') AS ticket,
        nullif(cabin, '') AS cabin, nullif(embarked, '') AS embarked)
    FROM passengers
)"""

BOOKED_PASSENGERS = """(
    SELECT b.*, o.survived, o.reported_at
    FROM (
        SELECT * FROM bookings QUALIFY row_number() OVER (
            PARTITION BY passenger_id ORDER BY booked_at DESC, booking_id DESC) = 1
    ) b LEFT JOIN (
        SELECT * FROM outcomes QUALIFY row_number() OVER (
            PARTITION BY passenger_id ORDER BY reported_at DESC, outcome_id DESC) = 1
    ) o USING (passenger_id)
)"""


def side(key: str) -> str:
    """Build an expression assigning a key to 'train' or 'test' under the default split."""
    return f"CASE WHEN md5('42:' || {key}) < '33333334' THEN 'test' ELSE 'train' END"


def finite_or_null(column: str) -> str:
    """Build an expression replacing NaN and infinite values with null."""
    return f"CASE WHEN isfinite({column}) THEN {column} END"


def impute_mean(column: str, fit_relation: str) -> str:
    """Build an expression imputing null and non-finite values with the mean in ``fit_relation``."""
    return f"coalesce({finite_or_null(column)}, (SELECT avg({finite_or_null(column)}) FROM {fit_relation}))"


def vocabulary(relation: str, expr: str) -> str:
    """Build a subquery of distinct non-null ``expr`` values with counts and frequency ranks."""
    return f"""(
        SELECT category, count(*) AS row_count,
               (row_number() OVER (ORDER BY count(*) DESC, category) - 1)::DOUBLE AS category_index
        FROM (SELECT {expr} AS category FROM {relation}) WHERE category IS NOT NULL GROUP BY category
    )"""


def with_category_index(
    relation: str, fit_relation: str, expr: str, output_col: str
) -> str:
    """Add a category index for ``expr``, ordered by frequency in ``fit_relation``."""
    return f"""(
        WITH known AS {vocabulary(fit_relation, expr)}
        SELECT r.*, coalesce(category_index, (SELECT count(*) FROM known)) AS {output_col}
        FROM {relation} r LEFT JOIN known ON category = {expr}
    )"""


def with_cleaned_features(relation: str, fit_relation: str) -> str:
    """Impute age, fare and port and extract the title for each passenger record."""
    return f"""(
        SELECT * REPLACE (
            {impute_mean("age", fit_relation)} AS age, {impute_mean("fare", fit_relation)} AS fare,
            coalesce(embarked, 'S') AS embarked), {TITLE} AS title
        FROM {relation}
    )"""


def encoded(relation: str, fit_relation: str) -> str:
    """Clean passenger records and add category indices for sex, port and title."""
    query = with_cleaned_features(relation, fit_relation)
    for name, expr in (
        ("sex", "sex"),
        ("embarked", "coalesce(embarked, 'S')"),
        ("title", TITLE),
    ):
        query = with_category_index(query, fit_relation, expr, f"{name}_index")
    return query


def _position(vocab_col: str, expr: str) -> str:
    return f"coalesce(list_position({vocab_col}, {expr}) - 1, len({vocab_col}))"


# SQL expressions for the eight features, evaluated on a passenger record joined to a saved model.
MODEL_FEATURES = {
    "pclass": "pclass",
    "sex": _position("sex_vocab", "sex"),
    "age": f"coalesce({finite_or_null('age')}, age_fill)",
    "sibsp": "sibsp",
    "parch": "parch",
    "fare": f"coalesce({finite_or_null('fare')}, fare_fill)",
    "embarked": _position("embarked_vocab", "coalesce(embarked, embarked_fill)"),
    "title": _position("title_vocab", TITLE),
}


def with_scores(relation: str, models: str = CURRENT_MODEL) -> str:
    """Cross join passenger records with models and add margin, probability and prediction."""
    terms = [
        f"weights[{index}] * {expr}"
        for index, expr in enumerate(MODEL_FEATURES.values(), 1)
    ]
    return f"""(
        SELECT r.*, model_id, saved_at, intercept + {" + ".join(terms)} AS margin,
               1 / (1 + exp(-margin)) AS probability, (probability > 0.5)::DOUBLE AS prediction
        FROM {relation} r, {models} m
    )"""


def with_midranks(relation: str, group_by: str) -> str:
    """Rank margins per group, averaging ties. Labelled and unlabelled rows rank separately."""
    partition_by = f"{group_by}, coalesce(survived IN (0, 1), false)"
    return f"""(
        SELECT *, rank() OVER (PARTITION BY {partition_by} ORDER BY margin)
                  + (count(*) OVER (PARTITION BY {partition_by}, margin) - 1) / 2 AS midrank
        FROM {relation}
    )"""


POSITIVES = "count(*) FILTER (survived = 1)"
NEGATIVES = "count(*) FILTER (survived = 0)"
AUC_OF_MIDRANKS = f"""(sum(midrank) FILTER (survived = 1) - {POSITIVES} * ({POSITIVES} + 1) / 2)
    / nullif({POSITIVES} * {NEGATIVES}, 0)"""
