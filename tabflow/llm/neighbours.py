"""Approximate nearest neighbour search by cosine similarity, with one small-world graph per shard.

Distinct rows are hash-partitioned into shards of bounded size, so a very frequent vector or id is
spread across all shards. The index is a table with one row per node and can be saved as Parquet.
Each block of queries is run against every shard, and the results are merged by exact score.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    exists,
    explode,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tabflow.functions.numeric import is_finite
from tabflow.llm.arrays import (
    list_array,
    lengths_to_offsets,
    concat_ranges,
    run_boundaries,
)
from tabflow.llm.small_world import (
    SEARCH_BATCH_SIZE,
    NO_NODE,
    build_layers,
    max_neighbours,
    search_layers,
)
from tabflow.llm.steps import materialize
from tabflow.schema import verbatim

# A node's neighbour lists are concatenated across layers, starting with the base layer.
_INDEX_SCHEMA = (
    "dims int, shard long, node int, level int, ids array<long>, vector array<double>, "
    "neighbours array<int>"
)
_MATCH_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


def build_index(
    df: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    shard_rows: int = 8192,
    degree: int = 16,
    beam_width: int = 64,
) -> DataFrame:
    """Build an index over all valid rows, with about ``shard_rows`` rows per shard.

    Rows are skipped if the id is null, or if the vector is null, empty, all zeros or contains a
    null or non-finite value. Duplicate rows are dropped, and equal vectors in a shard share a node.
    """
    if not 2 <= degree <= beam_width:
        raise ValueError("The degree must be at least 2 and at most the beam")
    vectors = _filter_valid_vectors(df, id_col, vector_col)
    shard_id = _hash_partition_id(math.ceil(df.count() / shard_rows))
    shards = vectors.withColumn("shard", shard_id).groupBy("dims", "shard")
    return materialize(
        shards.applyInArrow(
            lambda table: _build_shard(table, degree, beam_width), _INDEX_SCHEMA
        )
    )


def nearest_neighbours(
    index: DataFrame,
    queries: DataFrame,
    k: int = 5,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    beam_width: int = 192,
    block_rows: int = 16_384,
) -> DataFrame:
    """Return the approximate ``k`` nearest neighbours of each query.

    The output has ``query_id``, a one-based ``rank``, ``vec_id`` and ``score``. The score is the
    cosine similarity of the original vectors in double precision, and ties go to the smaller id.
    A query never matches its own id or vectors of a different dimension. Invalid queries produce no
    rows. If a query id or indexed id has multiple vectors, the best score is used.
    """

    def search(nodes: pa.Table, query_block: pa.Table) -> pa.Table:
        return _search_shard(nodes, query_block, k, max(beam_width, k + 1))

    group_keys = ["dims", "shard", "block"]
    n_shards = index.agg(zeroifnull(F.max("shard"))).first()[0] + 1
    n_blocks = math.ceil(queries.count() / block_rows)
    valid_queries = _filter_valid_vectors(queries, id_col, vector_col).withColumn(
        "block", _hash_partition_id(n_blocks)
    )
    matches = (
        index.withColumn("block", _explode_partition_ids(n_blocks))
        .groupBy(*group_keys)
        .cogroup(
            valid_queries.withColumn("shard", _explode_partition_ids(n_shards)).groupBy(
                *group_keys
            )
        )
        .applyInArrow(search, from_arrow_schema(_MATCH_SCHEMA))
        .groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    ranked = matches.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.where(col("rank") <= k)


def _filter_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    typed_df = df.select(
        verbatim(id_col).cast("long"), verbatim(vector_col).cast("array<double>")
    )
    is_valid_vector = forall("vector", is_finite) & exists(
        "vector", lambda value: value != 0
    )
    valid_df = typed_df.toDF("id", "vector").where(isnotnull("id") & is_valid_vector)
    return valid_df.distinct().withColumn("dims", size("vector"))


def _hash_partition_id(n_partitions: int) -> Column:
    return pmod(xxhash64("id", "vector"), lit(max(n_partitions, 1)))


def _explode_partition_ids(n_partitions: int) -> Column:
    return explode(sequence(lit(0).cast("long"), lit(max(n_partitions, 1) - 1)))


def _to_matrix(table: pa.Table) -> np.ndarray:
    return table["vector"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)


def _rescale_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the rescaled vectors and their L2 norms.

    Scaling by powers of two is exact and prevents overflow.
    """
    scaled = np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])
    return scaled, np.sqrt((scaled * scaled).sum(axis=1))


def _normalize_vectors(vectors: np.ndarray, norms: np.ndarray) -> np.ndarray:
    return (vectors / norms[:, None]).astype(np.float32)


def _build_shard(table: pa.Table, degree: int, beam_width: int) -> pa.Table:
    # Sorting first makes the graph independent of the input row order.
    vectors, inverse_indices = np.unique(_to_matrix(table), axis=0, return_inverse=True)
    permutation = np.random.default_rng(0).permutation(len(vectors))
    vectors = vectors[permutation]
    row_to_node = np.argsort(permutation)[inverse_indices]
    node_id_pairs = np.unique(
        np.column_stack([row_to_node, table["id"].to_numpy()]), axis=0
    )

    layers = build_layers(
        _normalize_vectors(*_rescale_vectors(vectors)), degree, beam_width
    )
    nodes = np.arange(len(vectors), dtype=np.int32)
    src_nodes = np.concatenate(
        [np.repeat(nodes[: len(layer)], layer.shape[1]) for layer in layers]
    )
    neighbours = np.concatenate([layer.ravel() for layer in layers])[
        np.argsort(src_nodes, stable=True)
    ]
    return pa.table(
        {
            "dims": pa.repeat(table["dims"][0], len(nodes)),
            "shard": pa.repeat(table["shard"][0], len(nodes)),
            "node": nodes,
            "level": np.sum(
                [nodes < len(layer) for layer in layers], axis=0, dtype=np.int32
            )
            - 1,
            "ids": list_array(np.bincount(node_id_pairs[:, 0]), node_id_pairs[:, 1]),
            "vector": list_array(
                np.full(len(nodes), vectors.shape[1]), vectors.ravel()
            ),
            "neighbours": list_array(np.bincount(src_nodes), neighbours),
        }
    )


def _load_layers(nodes: pa.Table) -> list[np.ndarray]:
    adjacency = nodes["neighbours"].combine_chunks()
    levels = nodes["level"].to_numpy()
    neighbours = adjacency.flatten().to_numpy()
    offsets = lengths_to_offsets(adjacency.value_lengths())[:-1]
    degree = len(adjacency[0]) // (levels[0] + 2)
    layers = []
    for level in range(levels[0] + 1):
        width = max_neighbours(level, degree)
        layers.append(neighbours[offsets[levels >= level, None] + np.arange(width)])
        offsets = offsets + width
    return layers


def _search_shard(
    nodes: pa.Table, queries: pa.Table, k: int, beam_width: int
) -> pa.Table:
    if not len(nodes) or not len(queries):
        return _MATCH_SCHEMA.empty_table()
    nodes = nodes.sort_by("node")
    (vectors, norms), layers = _rescale_vectors(_to_matrix(nodes)), _load_layers(nodes)
    unit_vectors = _normalize_vectors(vectors, norms)
    id_lists = nodes["ids"].combine_chunks()
    ids = id_lists.flatten().to_numpy()
    id_offsets = lengths_to_offsets(id_lists.value_lengths())
    # Each node's ids are sorted. Take the first k + 1, since one may be the query's own id.
    candidate_counts = np.minimum(np.diff(id_offsets), k + 1)
    matches = []
    for start in range(0, len(queries), SEARCH_BATCH_SIZE):
        batch = queries.slice(start, SEARCH_BATCH_SIZE)
        query_vectors, query_norms = _rescale_vectors(_to_matrix(batch))
        hits = search_layers(
            unit_vectors,
            layers,
            _normalize_vectors(query_vectors, query_norms),
            beam_width,
        )
        dot_products = np.array(
            [
                (vectors[row] * query).sum(axis=1)
                for row, query in zip(hits, query_vectors)
            ]
        )
        is_valid = hits != NO_NODE
        scores = (dot_products / (query_norms[:, None] * norms[hits]))[is_valid]
        counts = candidate_counts[hits[is_valid]]
        query_ids = np.repeat(batch["id"].to_numpy()[is_valid.nonzero()[0]], counts)
        vec_ids = ids[concat_ranges(id_offsets[hits[is_valid]], counts)]
        matches.append(_top_k_matches(query_ids, vec_ids, np.repeat(scores, counts), k))
    return pa.table(
        list(_top_k_matches(*map(np.concatenate, zip(*matches)), k)),
        schema=_MATCH_SCHEMA,
    )


def _top_k_matches(
    query_ids: np.ndarray, vec_ids: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the top ``k`` distinct matches for each query, excluding self-matches."""
    pair_order = np.lexsort([-scores, vec_ids, query_ids])
    pair_starts = np.union1d(
        run_boundaries(query_ids[pair_order]), run_boundaries(vec_ids[pair_order])
    )[:-1]
    unique_pairs = pair_order[pair_starts][
        (query_ids != vec_ids)[pair_order[pair_starts]]
    ]
    ranked = unique_pairs[np.lexsort([-scores[unique_pairs], query_ids[unique_pairs]])]
    query_offsets = run_boundaries(query_ids[ranked])
    top_k = ranked[
        concat_ranges(query_offsets[:-1], np.minimum(np.diff(query_offsets), k))
    ]
    return query_ids[top_k], vec_ids[top_k], scores[top_k]
