"""Tests for imputation, extraction and encoding on synthetic rows with hand-computed results."""

import math
from dataclasses import replace

import pytest
from pyspark.ml.feature import StringIndexer

from tabflow.operators.encoding import FeatureEncoder, model_table
from tabflow.operators.features import RegexExtraction, FeatureSpec
from tabflow.passengers import FEATURES, PASSENGER_SCHEMA
from tabflow.schema import MissingColumnsError, missing_columns
from tabflow.sources.tables import load_table, create_local_table
from tests.support import assert_rows

SPEC = FeatureSpec(
    "id", "label", ("size", "kind"), mean_fills=("size",), categories={"kind": "rank"}
)


def make_feature_table(spark, rows, size_type="double"):
    return create_local_table(spark, rows, f"size {size_type}, kind string")


def test_passengers_encode_to_expected_vectors(spark):
    rows = [
        (1, 0, 3, "Orv, Mr. Tal", "male", 20.0, 1, 0, "T 1", 8.5, None, "S"),
        (2, 1, 1, "Orv, Mrs. Ina", "female", 44.0, 1, 0, "T 1", 60.0, "B5", "C"),
        (3, 1, 2, "Quell, Miss. Ula", "female", None, 0, 2, "T 2", 9.0, None, None),
    ]
    passengers = create_local_table(spark, rows, PASSENGER_SCHEMA)
    model_df = model_table(
        FeatureEncoder.fit(passengers, FEATURES).transform(passengers), FEATURES
    )
    assert sorted(
        (key, list(vector), label) for key, vector, label in model_df.collect()
    ) == [
        (1, [3, 1, 20, 1, 0, 8.5, 0, 1], 0.0),
        (2, [1, 0, 44, 1, 0, 60, 1, 2], 1.0),
        (3, [2, 0, 32, 0, 2, 9, 0, 0], 1.0),
    ]


@pytest.mark.parametrize("label_type", ["bigint", "boolean", "string"])
def test_labels_are_cast_to_double(spark, label_type):
    df = make_feature_table(spark, [(0, "a"), (1, "a"), (None, "a")], size_type="int")
    labelled_df = df.selectExpr(
        "*", "size AS id", f"CAST(size AS {label_type}) AS label"
    )
    model_df = model_table(FeatureEncoder.fit(df, SPEC).transform(labelled_df), SPEC)
    assert_rows(model_df.drop("features"), [(0, 0.0), (1, 1.0)])


def test_mean_imputation_uses_only_finite_values(spark):
    sizes = [-1.0, 4.0, None, math.nan, math.inf, -math.inf]
    df = make_feature_table(spark, [(size, "a") for size in sizes])
    imputed_df = FeatureEncoder.fit(df, SPEC).transform(df)
    assert sorted(row.size for row in imputed_df.collect()) == [
        -1,
        1.5,
        1.5,
        1.5,
        1.5,
        4,
    ]


def test_integer_column_mean_is_not_truncated(spark):
    df = make_feature_table(spark, [(1, "a"), (2, "a"), (None, "a")], size_type="int")
    imputed_df = FeatureEncoder.fit(df, SPEC).transform(df)
    assert sorted(row.size for row in imputed_df.collect()) == [1, 1.5, 2]


@pytest.mark.parametrize("rows", [[], [(None, "a"), (math.nan, "b")]])
def test_mean_imputation_raises_without_finite_values(spark, rows):
    with pytest.raises(ValueError, match="size .* no finite value"):
        FeatureEncoder.fit(make_feature_table(spark, rows), SPEC)


def test_features_that_need_no_statistics_pass_through(spark):
    df = make_feature_table(spark, [(2.0, "a")])
    encoder = FeatureEncoder.fit(df, FeatureSpec("id", "label", ["size"]))
    assert_rows(encoder.transform(df), [(2.0, "a")])


@pytest.mark.parametrize("huge", [False, True])
def test_category_indices_match_string_indexer(spark, request, awkward_dir, huge):
    if huge:
        request.getfixturevalue("as_if_huge")
    tickets = load_table(spark, awkward_dir, "passengers").select(
        "ticket", "passenger_id"
    )
    train_df = tickets.filter("passenger_id < 100")
    spec = FeatureSpec(
        "passenger_id", "survived", ["ticket"], categories={"ticket": "rank"}
    )
    encoder = FeatureEncoder.fit(train_df, spec)
    indexer = StringIndexer(
        inputCol="ticket", outputCol="rank", handleInvalid="keep"
    ).fit(train_df)
    assert ("ticket" not in encoder.listed) == huge
    assert_rows(encoder.transform(tickets), indexer.transform(tickets).collect())


def test_large_vocabulary_stays_distributed_and_survives_overwrite(
    spark, tmp_path, as_if_huge
):
    df = make_feature_table(spark, [(3.0, kind) for kind in "zzabcdefghijkl"])
    FeatureEncoder.fit(df, SPEC).save(spark, str(tmp_path))
    loaded = FeatureEncoder.load(spark, str(tmp_path))
    loaded.save(spark, str(tmp_path))
    new_df = make_feature_table(
        spark, [(None, "z"), (1.0, "l"), (1.0, "?"), (1.0, None)]
    )
    assert (loaded.spec, loaded.listed) == (SPEC, {})
    assert_rows(
        loaded.transform(new_df),
        [(3.0, "z", 0.0), (1.0, "l", 12.0), (1.0, "?", 13.0), (1.0, None, 13.0)],
    )


def test_required_columns_are_case_sensitive(spark):
    df = make_feature_table(spark, []).withColumnRenamed("kind", "Kind")
    assert missing_columns(df, ["size", "kind", "id", "kind"]) == ["kind", "id"]
    with pytest.raises(MissingColumnsError, match="kind"):
        FeatureEncoder.fit(df, SPEC)


@pytest.mark.parametrize(
    "change",
    [
        {"features": []},
        {"features": ["size", "size"]},
        {"label": "size"},
        {"mean_fills": ["kind"]},
        {"extractions": {"kind": RegexExtraction("kind", "(.)")}},
        {"key": "order.id"},
    ],
)
def test_invalid_spec_is_rejected(change):
    with pytest.raises(ValueError):
        replace(SPEC, **change)
