"""Near-duplicate detection using b-bit MinHash signatures and a multi-index Hamming join.

Exact duplicates are collapsed into one node. Each node that shares an index key is first compared
with one centre node from its buckets, which resolves large near-duplicate clusters in linear time.
The Hamming join then finds the candidate pairs that are still unconnected. Edges are verified
against the full shingle sets, and each tile emits only a spanning forest, so a cluster's pairs are
never materialized as rows.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat,
    explode,
    greatest,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    xxhash64,
    zeroifnull,
)

from tabflow.llm.arrays import list_array, rebatch_by_text_size, rebatch_by_group
from tabflow.llm.columns import (
    WORD,
    null_to_empty,
    restore_passthrough_columns,
    alias_passthrough_columns,
    text_digest,
)
from tabflow.llm.components import connected_components
from tabflow.llm.hamming_join import (
    MultiIndex,
    partition_by_tile,
    find_candidate_blocks,
    find_candidate_pairs,
    find_shared_buckets,
    tile_columns,
)
from tabflow.llm.repeats import with_text
from tabflow.llm.shingles import OverlapCounter, shingle_sets, minhash_signatures
from tabflow.llm.steps import materialize
from tabflow.sources.scratch import scratch_scope

# Approximate shingle count and maximum text count per verification block.
BLOCK_SHINGLES = 2**18
BLOCK_TEXTS = 512

_SLICE_BYTES = 2**21
_SKETCH_SCHEMA = "doc_id long, digest binary, n_shingles long, signature array<short>"


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate matching.

    Two texts match if the Jaccard similarity of their word shingle sets is at least ``threshold``.
    ``miss_rate`` bounds the probability that the join misses a pair exactly at the threshold. That
    probability drops steeply above the threshold.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_rate: float = 5e-6

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0.3 <= self.threshold <= 1
            or self.miss_rate <= 0
        ):
            raise ValueError(
                "Use whole words, a threshold from 0.3 to 1 and a positive miss rate"
            )

    @cached_property
    def index(self) -> MultiIndex:
        """Signature layout for this threshold and miss rate."""
        return MultiIndex.for_agreement(self.threshold, self.miss_rate)


def near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` (the component's minimum ``doc_id``) and ``kept``.

    ``kept`` is true if ``doc_id`` equals ``component_id``. All rows are returned, and existing
    columns with the added names are overwritten. Null texts and texts without words never match.
    Matching uses only the text, so duplicate rows get the same result. ``component_id`` is null
    only if every id in the component is null.
    """
    hashed_docs = alias_passthrough_columns(docs, "doc_id", "text").withColumn(
        "digest", text_digest("text")
    )
    component_id = coalesce("component_id", "doc_id")
    return restore_passthrough_columns(
        hashed_docs.join(_cluster_distinct_texts(docs, similarity), "digest", "left"),
        docs,
        n_shingles=zeroifnull("n_shingles"),
        component_id=component_id,
        kept=component_id.eqNullSafe(col("doc_id")),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep only the row with the smallest ``doc_id`` in each of the ``near_duplicate_groups``.

    Ties between different texts are broken by the smallest digest. Rows with the same id and text
    are deduplicated, even if the text has no words.
    """

    def build_dedup_key(digest: Column, id_col: str) -> Column:
        return concat(digest, null_to_empty(col(id_col).cast("string")).cast("binary"))

    canonical = _cluster_distinct_texts(docs, similarity).filter("leads")
    canonical = canonical.select(
        build_dedup_key(col("digest"), "component_id").alias("identity"), "leads"
    )
    deduplicated = (
        alias_passthrough_columns(docs, "doc_id", "text")
        .withColumn("identity", build_dedup_key(text_digest("text"), "doc_id"))
        .dropDuplicates(["identity"])
        .join(canonical, "identity", "left")
        .filter(isnotnull("leads") | ~null_to_empty("text").rlike(WORD))
    )
    return restore_passthrough_columns(deduplicated, docs)


def _cluster_distinct_texts(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return ``digest``, ``n_shingles``, ``component_id`` and ``leads`` for each distinct text.

    Texts without words are excluded. ``leads`` marks the canonical text of each component.
    """
    with scratch_scope(docs.sparkSession):
        nodes = _compute_sketches(docs, similarity)
        roots = connected_components(_find_similarity_edges(docs, nodes, similarity))
        clustered = nodes.join(roots, "node", "left").withColumn(
            "root", coalesce("root", "node")
        )
        sort_key = struct(isnull("first_id"), "first_id", "digest")
        canonical = clustered.groupBy("root").agg(F.min(sort_key).alias("leader"))
        groups = clustered.join(canonical, "root").select(
            "digest",
            "n_shingles",
            col("leader.first_id").alias("component_id"),
            (col("digest") == col("leader.digest")).alias("leads"),
        )
        return materialize(groups, outlive_scope=True)


def _compute_sketches(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def sketch_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches, _SLICE_BYTES):
            shingles = shingle_sets(batch["text"], similarity.shingle_words)
            symbols = minhash_signatures(shingles, similarity.index.length)
            signature = list_array(
                np.full(len(shingles), similarity.index.length), symbols.ravel()
            )
            with_counts = batch.drop_columns("text").append_column(
                "n_shingles", pa.array(map(len, shingles))
            )
            yield with_counts.append_column("signature", signature)

    texts = docs.filter("text IS NOT NULL").select(
        col("doc_id").cast("long"), text_digest("text").alias("digest"), "text"
    )
    return materialize(
        texts.mapInArrow(sketch_batches, _SKETCH_SCHEMA)
        .filter("n_shingles > 0")
        .groupBy("digest", "n_shingles", "signature")
        .agg(F.min("doc_id").alias("first_id"))
        .withColumn("node", monotonically_increasing_id())
    )


def _find_similarity_edges(
    docs: DataFrame, nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return enough verified edges to put every similar pair in the same connected component."""
    buckets = materialize(find_shared_buckets(nodes, similarity.index))
    candidates = nodes.join(_assign_centres(buckets), "node")
    candidates = materialize(with_text(candidates, docs).drop("digest", "first_id"))
    centre_edges = materialize(
        _verify_candidates(_build_centre_tiles(candidates), candidates, similarity)
    )

    # Nodes with the same label are already connected. Blocks co-locate likely matches.
    labelled = candidates.drop("text").join(
        centre_edges.toDF("node", "label"), "node", "left"
    )
    labelled = labelled.withColumns(
        {
            "family": xxhash64("centre", isnull("label")),
            "label": coalesce("label", "node"),
        }
    )
    block = xxhash64("family", pmod(xxhash64("node"), "parts")).alias("block")
    labelled = labelled.join(_count_blocks_per_group(labelled, "family"), "family")
    labelled = materialize(labelled.select("node", "label", block, "signature"))

    candidate_blocks = materialize(
        find_candidate_blocks(buckets, labelled, similarity.index)
    )
    tiles = candidate_blocks.join(labelled.select("node", "label"), "node")
    tiles = tiles.select(*tile_columns(col("block"), col("other")), "node", "label")
    return centre_edges.union(_verify_candidates(tiles, candidates, similarity))


def _assign_centres(buckets: DataFrame) -> DataFrame:
    """Assign each node a ``centre``: the node in its buckets with the largest total bucket size."""
    weights = buckets.groupBy("node").agg(F.sum("size").alias("weight"))
    max_weight_node = F.max(struct("weight", "node")).alias("pivot")
    pivots = buckets.join(weights, "node").groupBy("key").agg(max_weight_node)
    return (
        buckets.join(pivots, "key")
        .groupBy("node")
        .agg(F.max("pivot")["node"].alias("centre"))
    )


def _count_blocks_per_group(nodes: DataFrame, group_col: str) -> DataFrame:
    total_cost = F.sum(greatest("n_shingles", lit(BLOCK_SHINGLES // BLOCK_TEXTS)))
    return nodes.groupBy(group_col).agg(
        ceil(total_cost / BLOCK_SHINGLES).alias("parts")
    )


def _build_centre_tiles(candidates: DataFrame) -> DataFrame:
    """Build tiles with a block of member nodes on the left and their centre on the right."""
    members = candidates.filter("node != centre")
    block_counts = _count_blocks_per_group(members, "centre")
    block_id = pmod(xxhash64("node"), "parts")
    left = members.join(block_counts, "centre").select("centre", block_id, "node")
    right = block_counts.select(
        "centre", explode(sequence(lit(0), col("parts") - 1)), "centre"
    )
    return (
        left.union(right)
        .toDF("centre", "part", "node")
        .selectExpr(
            "xxhash64(centre, part) AS tile",
            "node != centre AS left",
            "node = centre AS right",
            "node",
            "node AS label",
        )
    )


def _verify_candidates(
    tiles: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return edges (left node ``a``, right node ``b``) that connect each tile's similar pairs."""
    tiles_with_text = tiles.join(candidates.select("node", "signature", "text"), "node")
    return partition_by_tile(tiles_with_text).mapInArrow(
        partial(_verify_candidate_batches, similarity=similarity), "a long, b long"
    )


def _verify_candidate_batches(
    batches: Iterable[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    threshold = Fraction(similarity.threshold).limit_denominator(10**6)
    for batch in rebatch_by_group(batches, "tile", _SLICE_BYTES):
        overlaps = OverlapCounter(shingle_sets(batch["text"], similarity.shingle_words))
        nodes, labels = batch["node"].to_numpy(), batch["label"].to_numpy().copy()
        is_right = batch["right"].to_numpy(zero_copy_only=False)
        edges = []
        for left, right, candidate_mask in find_candidate_pairs(
            batch, similarity.index
        ):
            tile_rows = np.union1d(left, right)
            for right_row, is_candidate in zip(right, candidate_mask.T):
                already_compared = is_right[left] & (left < right_row)
                candidates = left[
                    is_candidate
                    & ~already_compared
                    & (labels[left] != labels[right_row])
                ]
                if not len(candidates):
                    continue
                intersection = overlaps.shared(right_row, candidates)
                union = (
                    overlaps.sizes[right_row]
                    + overlaps.sizes[candidates]
                    - intersection
                )
                matches = candidates[
                    intersection * threshold.denominator >= union * threshold.numerator
                ]
                matched_labels, first_indices = np.unique(
                    labels[matches], return_index=True
                )
                edges += [
                    (nodes[left_row], nodes[right_row])
                    for left_row in matches[first_indices]
                ]
                labels[tile_rows[np.isin(labels[tile_rows], matched_labels)]] = labels[
                    right_row
                ]
        yield pa.record_batch(
            list(np.array(edges, np.int64).reshape(-1, 2).T), ["a", "b"]
        )
