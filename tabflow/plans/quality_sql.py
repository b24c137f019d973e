"""DuckDB reference queries for ``tabflow.plans.quality``."""

from tabflow.passengers import LAYOUT

# Maps each rule name to its column and the predicate that non-null values must satisfy.
RULES = {
    "survived_domain": ("survived", "survived IN (0, 1)"),
    "pclass_domain": ("pclass", "pclass IN (1, 2, 3)"),
    "sex_domain": ("sex", "sex IN ('male', 'female')"),
    "age_range": ("age", "age BETWEEN 0 AND 100"),
    "fare_range": ("fare", "isfinite(fare) AND fare >= 0"),
    "sibsp_range": ("sibsp", "sibsp >= 0"),
    "parch_range": ("parch", "parch >= 0"),
    "name_format": (
        "full_name",
        "contains(full_name, ',') AND contains(full_name, '.')",
    ),
}
_TITLE_RULE = {
    "name_title": ("full_name", "full_name LIKE '%Mr%' OR full_name LIKE '%Miss%'")
}


def violates_rule(rule: str) -> str:
    """Build a predicate matching rows that violate the rule. Nulls fail except for age."""
    column, predicate = RULES[rule]
    return f"NOT coalesce({predicate}, {column == 'age'})"


RULE_VIOLATIONS = " UNION ALL ".join(
    f"""SELECT '{rule}' AS rule_name, count(*) AS total_rows,
               count(*) - count({column}) AS null_rows,
               count(*) FILTER (NOT ({predicate})) AS failed_rows
        FROM passengers"""
    for rule, (column, predicate) in (RULES | _TITLE_RULE).items()
)

_VIOLATED_RULES = ", ".join(
    f"CASE WHEN {violates_rule(rule)} THEN '{rule}' END" for rule in RULES
)
INVALID_PASSENGERS = f"""
SELECT *, concat_ws(',', {_VIOLATED_RULES}) AS failed_rules FROM passengers WHERE failed_rules <> ''
"""

KEY_FINDINGS = """
WITH ids AS (
    SELECT passenger_id AS id, count(*) AS amount, lead(passenger_id) OVER (ORDER BY id) AS next_id
    FROM passengers GROUP BY passenger_id
), variants AS (
    SELECT passenger_id AS id, count(*) AS kinds FROM (SELECT DISTINCT * FROM passengers) GROUP BY 1
)
SELECT 'gap' AS finding, id + 1 AS first_id, next_id - 1 AS last_id, next_id - 1 - id AS amount
FROM ids WHERE next_id - 1 > id
UNION ALL
SELECT CASE WHEN kinds > 1 THEN 'conflict' ELSE 'repeat' END, id, id, amount
FROM ids JOIN variants USING (id) WHERE amount > 1
"""


def _profile_column(column: str, is_string: bool) -> str:
    is_valid = f"{column} <> ''" if is_string else f"isfinite({column}::DOUBLE)"
    numeric_expr, length_expr = (
        ("NULL::DOUBLE", "length(kept)") if is_string else ("kept::DOUBLE", "NULL")
    )
    return f"""
        SELECT '{column}' AS column_name, count(*) AS total_rows,
               count(*) - count({column}) AS null_rows, count({column}) - count(kept) AS void_rows,
               count(DISTINCT kept) AS distinct_values, min({numeric_expr}) AS min_value,
               max({numeric_expr}) AS max_value, avg({numeric_expr}) AS mean_value,
               max({length_expr})::INT AS max_length
        FROM (SELECT {column}, CASE WHEN {is_valid} THEN {column} END AS kept FROM passengers)"""


COLUMN_PROFILE = " UNION ALL ".join(
    _profile_column(f.name, f.type == "string") for f in LAYOUT
)

_FIELD = '(?:"(?:[^"]|"")*"|[^",]*)'
_SPLIT_LINES = f"""(
    SELECT *, CASE WHEN regexp_full_match(raw_line, '{_FIELD}(?:,{_FIELD})*') THEN list_transform(
        regexp_extract_all(raw_line || ',', '({_FIELD}),', 1),
        lambda field: CASE WHEN field[1] = '"' THEN replace(field[2:-2], '""', '"') ELSE field END
    ) END AS fields
    FROM manifest_lines
)"""
_HEADERS = f"(SELECT file_id, fields AS names FROM {_SPLIT_LINES} WHERE line_no = 1)"
_RECORDS = f"""(
    SELECT * FROM {_SPLIT_LINES} LEFT JOIN {_HEADERS} USING (file_id)
    WHERE line_no <> 1 AND raw_line <> ''
)"""


def _parse_value(expr: str, type_name: str) -> str:
    if type_name == "string":
        return f"nullif({expr}, '')"
    pattern = r"(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?" if type_name == "double" else r"\d+"
    cast_expr = f"try_cast({expr} AS {type_name})"
    is_valid = (
        f"regexp_full_match({expr}, '[+-]?{pattern}') AND isfinite({cast_expr}::DOUBLE)"
    )
    return f"CASE WHEN {is_valid} THEN {cast_expr} END"


def validate_records(ignored_columns: tuple[str, ...] = ()) -> str:
    """Build a subquery of CSV records with typed columns and a rejection reason, null if valid."""
    schema = [field for field in LAYOUT if field.name not in ignored_columns]
    raw_exprs = {
        field: f"fields[list_position(names, '{field.heading}')]" for field in schema
    }
    typed_columns = ", ".join(
        f"{_parse_value(expr, f.type)} AS {f.name}" for f, expr in raw_exprs.items()
    )
    type_mismatch = " OR ".join(
        f"({f.name} IS NULL AND {expr} <> '')" for f, expr in raw_exprs.items()
    )
    return f"""(
        SELECT *, CASE
            WHEN names IS NULL OR NOT list_has_all(names, {[f.heading for f in schema]})
            THEN 'header'
            WHEN fields IS NULL OR len(fields) <> len(names) THEN 'shape'
            WHEN {type_mismatch} THEN 'type' END AS reason
        FROM (SELECT *, {typed_columns} FROM {_RECORDS})
    )"""


MISSING_HEADERS = f"""
SELECT file_id, len(missing) = 0 AS is_valid, len(missing)::INT AS missing_count,
       coalesce(array_to_string(missing, ','), '') AS missing_columns
FROM (
    SELECT file_id, list_filter(
        {[field.heading for field in LAYOUT]},
        lambda heading: names IS NULL OR NOT list_contains(names, heading)) AS missing
    FROM (SELECT DISTINCT file_id FROM manifest_lines) LEFT JOIN {_HEADERS} USING (file_id)
)
"""

INFERRED_TYPES = f"""
SELECT file_id, column_no::INT AS column_no, column_name,
       CASE WHEN count(value) = 0 THEN 'string'
            WHEN count(value) = count({_parse_value("value", "int")}) THEN 'int'
            WHEN count(value) = count({_parse_value("value", "bigint")}) THEN 'bigint'
            WHEN count(value) = count({_parse_value("value", "double")}) THEN 'double'
            ELSE 'string' END AS inferred_type,
       count(value) AS filled_values
FROM (
    SELECT file_id, unnest(names) AS column_name, generate_subscripts(names, 1) AS column_no
    FROM {_HEADERS}
) LEFT JOIN (
    SELECT file_id, nullif(unnest(fields), '') AS value, generate_subscripts(fields, 1) AS column_no
    FROM {_RECORDS} WHERE len(fields) = len(names)
) USING (file_id, column_no)
GROUP BY file_id, column_no, column_name
"""

REJECTED_LINES = f"""
SELECT line_id, file_id, line_no, raw_line, reason FROM {validate_records()} WHERE reason IS NOT NULL
"""
