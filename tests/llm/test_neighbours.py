"""Tests that nearest-neighbour search on the sharded graph index has high recall and exact scores."""

import math

import numpy as np
import pytest

from tabflow.llm import queries
from tabflow.llm.neighbours import build_index, nearest_neighbours
from tests.llm.corpora import make_documents, with_colliding_columns
from tests.support import assert_rows, database

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def recall(result, vectors, query_ids):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    similarities = {
        query_id: unit_vectors @ unit_vectors[query_id] for query_id in query_ids
    }
    rows = result.collect()
    assert (
        len(rows)
        == len({(row.query_id, row.vec_id) for row in rows})
        == 5 * len(query_ids)
    )
    assert [row.score for row in rows] == pytest.approx(
        [similarities[row.query_id][row.vec_id] for row in rows], abs=1e-14
    )
    top5_cutoffs = {
        query_id: np.sort(np.delete(scores, query_id))[-5]
        for query_id, scores in similarities.items()
    }
    return np.mean([row.score >= top5_cutoffs[row.query_id] - 1e-14 for row in rows])


def test_recall_on_random_vectors_with_dense_cluster_and_duplicates(spark, tmp_path):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(9_000, 32))
    vectors[:1_000] = vectors[0] + 0.05 * rng.normal(size=(1_000, 32))
    vectors[6_000:] = vectors[-1]
    embeddings = make_documents(spark, enumerate(vectors.tolist()), VECTOR_SCHEMA)
    build_index(embeddings, shard_rows=4_500).write.parquet(str(tmp_path / "index"))
    index = spark.read.parquet(str(tmp_path / "index"))
    assert_rows(
        index.selectExpr("sum(size(ids))", "max(level)", "max(shard)"), [(9_000, 2, 1)]
    )

    neighbours = nearest_neighbours(
        index, embeddings.filter("vec_id % 50 = 0"), block_rows=100
    )
    assert recall(neighbours, vectors, range(0, 9_000, 50)) >= 0.98
    tied_neighbours = neighbours.filter("query_id = 6000").select("rank", "vec_id")
    assert_rows(tied_neighbours, [(rank, 6_000 + rank) for rank in range(1, 6)])


def test_report_has_high_recall(spark, sample_dir):
    sql = "SELECT embedding FROM embeddings ORDER BY vec_id"
    rows = database(sample_dir).execute(sql).fetchall()
    report = queries.embedding_neighbours(spark, sample_dir)
    assert [dtype for _, dtype in report.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "double",
    ]
    assert recall(report, np.array(rows)[:, 0], range(0, len(rows), 50)) >= 0.98


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    valid_rows = [(1, [1.0, 0.0])] * 2 + [
        (2, [0.0, 1e300]),
        (3, [-1e-300, 0.0]),
        (3, [3.0, 4.0]),
    ]
    rows = [
        *valid_rows,
        *enumerate(invalid_vectors, 10),
        (None, [1.0, 0.0]),
        (4, [1.0, 0.0, 0.0]),
    ]
    embeddings = with_colliding_columns(
        make_documents(spark, rows, VECTOR_SCHEMA), "id", "vector", "dims", "shard"
    )
    expected = [(1, 1, 3, 0.6), (2, 1, 3, 0.8), (3, 1, 2, 0.8)]
    expected += [(1, 2, 2, 0.0), (2, 2, 1, 0.0), (3, 2, 1, 0.6)]
    assert_rows(nearest_neighbours(build_index(embeddings), embeddings), expected)
    assert (
        nearest_neighbours(build_index(embeddings.limit(0)), embeddings).collect() == []
    )
    assert (
        nearest_neighbours(build_index(embeddings), embeddings.limit(0)).collect() == []
    )
