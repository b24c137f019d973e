"""Strict parsing of individual CSV records.

``from_csv`` needs one schema for all lines and silently repairs malformed quoting. Deliveries have
varying columns and must be rejected when malformed, so lines are split with a regex instead.
All quantifiers are possessive: matching is linear and long fields cannot overflow the stack.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    octet_length,
    regexp_extract_all,
    replace,
    size,
    try_element_at,
    when,
)

from tabflow.functions.numeric import finite_or_null

# Matches a quoted or unquoted field and its trailing comma, anchored to the previous match's end.
_NEXT_FIELD = r'\G("?+)((?<=")[^"]*+(?:""[^"]*+)*+|[^",]*+)\1,'
_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",\r\n]*+)'
# Lines never contain a newline, so it is a safe end-of-line sentinel.
_END_MARKER = "\n"
_INTEGER = r"\A[+-]?\d++\z"
_DECIMAL = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"

# Ordered narrowest to widest: text that parses as one type also parses as every later type.
FIELD_TYPES = ("int", "bigint", "double", "string")


def split_fields(line: Column) -> Column:
    """Split a line into fields without their outer quotes, followed by an end marker.

    Splitting stops at malformed quoting, so the marker is present only for well-formed lines.
    """
    return regexp_extract_all(
        concat(line, lit(f",{_END_MARKER},")), lit(_NEXT_FIELD), 2
    )


def field_count(fields: Column) -> Column:
    """Count the fields returned by ``split_fields``; null if the line's quoting is malformed."""
    return when(try_element_at(fields, lit(-1)) == _END_MARKER, size(fields) - 1)


def is_record(text: Column, num_fields: int | None = None) -> Column:
    """Check that the text is a well-formed CSV record, with ``num_fields`` fields if given."""
    quantifier = "*" if num_fields is None else f"{{{num_fields - 1}}}"
    return text.rlike(rf"\A{_FIELD}(?:,{_FIELD}){quantifier}+\z")


def is_header_of(text: Column, column_names: Sequence[str]) -> Column:
    """Check whether the record is the header row for ``column_names``.

    An empty header field matches Spark's default column name, ``_c<position>``.
    """
    header_patterns = [
        "(?:"
        + re.escape(name.replace('"', '""'))
        + (")?" if name == f"_c{position}" else ")")
        for position, name in enumerate(column_names)
    ]
    return text.rlike(
        r"\A"
        + ",".join(f'(?:"{pattern}"|{pattern})' for pattern in header_patterns)
        + r"\z"
    )


def has_odd_quotes(line: Column) -> Column:
    """Check for an odd number of quotes, meaning the line opens or closes a multiline field."""
    return (octet_length(line) - octet_length(replace(line, lit('"')))) % 2 == 1


def field_text(field: Column) -> Column:
    """Unescape doubled quotes in a field."""
    return replace(field, lit('""'), lit('"'))


def parse_as(field: Column, type_name: str) -> Column:
    """Parse the field as one of ``FIELD_TYPES``; null if it is empty or invalid for that type.

    A plain cast is too lenient: it accepts surrounding spaces, ``NaN``, ``1d`` and hex floats.
    """
    if type_name == "string":
        return when(field != "", field_text(field))
    if type_name == "double":
        return when(field.rlike(_DECIMAL), finite_or_null(field.try_cast("double")))
    if type_name in FIELD_TYPES:
        return when(field.rlike(_INTEGER), field.try_cast(type_name))
    raise ValueError(
        f"Deliveries can hold {', '.join(FIELD_TYPES)}, but not {type_name}"
    )


def narrowest_type(field: Column) -> Column:
    """Return the ``FIELD_TYPES`` index of the field's narrowest valid type; null if it is empty."""
    type_indices = [
        when(parse_as(field, name).isNotNull(), index)
        for index, name in enumerate(FIELD_TYPES)
    ]
    return coalesce(*type_indices)
