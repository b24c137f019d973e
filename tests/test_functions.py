"""Test column expressions against plain Python on all short strings of edge-case characters."""

import hashlib
import math
import re
from itertools import product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, regexp_extract, transform

from tabflow.functions.csv_fields import field_count, field_text, parse_as, split_fields
from tabflow.functions.hashing import fold_number, is_held_out, percent_bucket
from tabflow.functions.literals import array_literal, index_in
from tabflow.functions.numeric import log_loss, predicted_class, sigmoid
from tabflow.passengers import TITLE_PATTERN
from tabflow.sources.tables import create_local_table
from tests.support import assert_rows

VALUE = "value"


def all_texts(alphabet, max_length):
    return [
        "".join(chars)
        for n in range(max_length + 1)
        for chars in product(alphabet, repeat=n)
    ]


def apply(spark, values, value_type, *expressions):
    df = create_local_table(
        spark, [(value,) for value in values], f"{VALUE} {value_type}"
    )
    return df.select(VALUE, *expressions)


def parse_csv_strictly(line):
    fields, pending = [], None
    for token in line.split(","):
        pending = token if pending is None else f"{pending},{token}"
        if pending.count('"') % 2:
            continue
        if '"' in pending:
            if (
                pending[0] != '"'
                or pending[-1] != '"'
                or '"' in pending[1:-1].replace('""', "")
            ):
                return None
            pending = pending[1:-1].replace('""', '"')
        fields.append(pending)
        pending = None
    return fields if pending is None else None


def test_split_fields_matches_strict_csv_parser(spark):
    lines = all_texts('a",', 8) + all_texts(' \\ ",', 4)
    fields = split_fields(col(VALUE))
    field_values = transform(F.slice(fields, 1, field_count(fields)), field_text)
    expected = [(line, parse_csv_strictly(line)) for line in lines]
    assert_rows(apply(spark, lines, "string", field_values), expected)


def test_title_pattern_extracts_first_word_followed_by_dot(spark):
    names = all_texts("aB .é\n", 5)
    expected = [
        (name, (re.findall(r"([A-Za-z]+)\.", name) or [""])[0]) for name in names
    ]
    assert_rows(
        apply(spark, names, "string", regexp_extract(VALUE, TITLE_PATTERN, 1)), expected
    )


def test_title_pattern_handles_very_long_names(spark):
    names = [filler * 500_000 + " Dr." for filler in ("abcd", "ab, ", "a .1")]
    titles = apply(
        spark, names, "string", regexp_extract(VALUE, TITLE_PATTERN, 1)
    ).drop(VALUE)
    assert_rows(titles, [("Dr",)] * 3)


@pytest.mark.parametrize(
    ("type_name", "parsed"),
    [
        (
            "int",
            {
                "+7": 7,
                "-007": -7,
                "2.0": None,
                " 1": None,
                "2147483648": None,
                "": None,
            },
        ),
        (
            "bigint",
            {"2147483648": 2**31, "9223372036854775808": None, "1e3": None, "５": None},
        ),
        (
            "double",
            {
                ".5": 0.5,
                "5.": 5.0,
                "-1E-2": -0.01,
                "NaN": None,
                "1d": None,
                "1e999": None,
            },
        ),
        ("string", {"": None, " ": " ", 'a""b': 'a"b'}),
    ],
)
def test_fields_are_parsed_strictly(spark, type_name, parsed):
    assert_rows(
        apply(spark, parsed, "string", parse_as(col(VALUE), type_name)), parsed.items()
    )


def test_hash_assignments_match_md5_reference(spark):
    keys = [-(2**63), *range(500), 2**63 - 1]
    key = col(VALUE)
    exprs = (
        is_held_out(key, 0.25, seed=7),
        fold_number(key, 5, seed=7),
        percent_bucket(key, seed=7),
    )
    digests = {key: hashlib.md5(f"7:{key}".encode()).hexdigest() for key in keys}
    expected = [
        (k, d < "4", int(d[:8], 16) % 5, int(d[-8:], 16) % 100)
        for k, d in digests.items()
    ]
    assert_rows(apply(spark, keys, "bigint", *exprs), expected)


def test_unseen_and_null_categories_map_to_vocabulary_size(spark):
    vocabularies = ["b", "", 'q"\\😀'], []
    indices = [
        index_in(array_literal(v, "array<string>"), col(VALUE)) for v in vocabularies
    ]
    expected = [("b", 0, 0), ("", 1, 0), ('q"\\😀', 2, 0), ("B", 3, 0), (None, 3, 0)]
    assert_rows(
        apply(spark, [row[0] for row in expected], "string", *indices), expected
    )


def test_sigmoid_and_log_loss_are_stable_for_extreme_margins(spark):
    margin = col(VALUE)
    scores = sigmoid(margin), predicted_class(sigmoid(margin)), log_loss(margin, lit(1))
    expected = [
        (-1e4, 0.0, 0.0, 1e4),
        (0.0, 0.5, 0.0, math.log(2)),
        (1e4, 1.0, 1.0, 0.0),
    ]
    assert_rows(
        apply(spark, [-1e4, 0.0, 1e4, None], "double", *scores), [*expected, [None] * 4]
    )
