"""Multi-index Hamming join of signatures made of 16-bit symbols.

Each signature is split into chunks. If two signatures differ in fewer than
``chunks * (errors + 1)`` symbols, then by the pigeonhole principle some chunk has at most
``errors`` mismatches. One index key is generated for each way of masking that many symbols in a
chunk, so every such pair is guaranteed to share a key.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations, count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    col,
    collect_set,
    explode,
    flatten,
    from_json,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from tabflow.llm.arrays import list_array, run_boundaries, rebatch_by_group

# Large buckets are compared in tiles of about this many signatures per side.
BLOCK_SIGNATURES = 1024

_ROWS_PER_CHUNK = 32


@dataclass(frozen=True)
class MultiIndex:
    """Signature chunk layout and the number of mismatched symbols allowed per chunk."""

    chunks: int
    chunk_symbols: int
    errors: int = 1

    @classmethod
    def for_agreement(cls, share: float, miss_rate: float) -> "MultiIndex":
        """Return the shortest layout for pairs whose symbols each match with probability ``share``.

        Such a pair exceeds ``max_distance`` with probability at most ``miss_rate``.
        """
        chunk_symbols = min(max(round(1 / max(1 - share, 0.01)), 2), 8)
        for index in (cls(chunks, chunk_symbols) for chunks in count(1)):
            n = index.length
            missed_distances = range(index.max_distance + 1, n + 1)
            tail_probs = (
                math.comb(n, d) * (1 - share) ** d * share ** (n - d)
                for d in missed_distances
            )
            if sum(tail_probs) <= miss_rate:
                return index

    @property
    def length(self) -> int:
        """Number of symbols in a signature."""
        return self.chunks * self.chunk_symbols

    @property
    def max_distance(self) -> int:
        """Largest Hamming distance at which every pair is guaranteed to be found."""
        return self.chunks * (self.errors + 1) - 1

    def near(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a left-by-right boolean mask of the signature pairs within ``max_distance``."""
        right_transposed = np.ascontiguousarray(right.T)
        distances = [
            (left[start : start + _ROWS_PER_CHUNK, :, None] != right_transposed).sum(
                axis=1, dtype=np.uint16
            )
            for start in range(0, max(len(left), 1), _ROWS_PER_CHUNK)
        ]
        return np.concatenate(distances) <= self.max_distance


def find_shared_buckets(signatures: DataFrame, index: MultiIndex) -> DataFrame:
    """Return ``key``, ``node`` and bucket ``size`` for keys shared by multiple signatures."""
    symbols_per_key = index.chunk_symbols - index.errors
    patterns = [
        list(positions)
        for start in range(0, index.length, index.chunk_symbols)
        for positions in combinations(
            range(start, start + index.chunk_symbols), symbols_per_key
        )
    ]
    symbols = [col("signature")[col("places")[i]] for i in range(symbols_per_key)]
    patterns_col = from_json(lit(str(patterns)), "array<array<int>>")
    keys = signatures.select(
        "*", posexplode(patterns_col).alias("pattern", "places")
    ).select(xxhash64("pattern", *symbols).alias("key"), "node")
    return keys.join(
        keys.groupBy("key").agg(F.count("*").alias("size")).filter("size > 1"), "key"
    )


def find_candidate_blocks(
    buckets: DataFrame, nodes: DataFrame, index: MultiIndex
) -> DataFrame:
    """Find the blocks that contain each node's candidates, without emitting a row per pair.

    ``nodes`` must have ``signature``, ``label`` and ``block`` columns. A candidate is within
    ``max_distance`` and has a different ``label``. Each output row means that ``node`` in ``block``
    has at least one candidate in block ``other``. Nodes with a bucket's most frequent label are not
    compared with each other, so a large known cluster is processed in linear time.
    """
    labelled = buckets.join(nodes.select("node", "label"), "node")
    multi_label_buckets = (
        labelled.groupBy("key", "label")
        .count()
        .groupBy("key")
        .agg(
            F.max(struct("count", "label"))["label"].alias("commonest"),
            ceil((F.sum("count") - F.max("count")) / BLOCK_SIGNATURES).alias("outer"),
            ceil(F.max("count") / BLOCK_SIGNATURES).alias("inner"),
        )
        .filter("outer > 0")
    )
    has_top_label = col("label") == col("commonest")
    n_outer = col("outer")
    n_inner = col("inner")
    node_hash = xxhash64("node")
    salt = when(has_top_label, n_outer + pmod(node_hash, n_inner)).otherwise(
        pmod(node_hash, n_outer)
    )
    salts_to_compare = sequence(
        lit(0), when(has_top_label, n_outer).otherwise(n_outer + n_inner) - 1
    )
    tiles = (
        buckets.join(multi_label_buckets, "key")
        .join(nodes, "node")
        .withColumn("other", explode(salts_to_compare))
        .select(
            *tile_columns(salt, col("other"), "key"),
            "node",
            "label",
            "block",
            "signature"
        )
    )
    return (
        partition_by_tile(tiles)
        .mapInArrow(
            partial(_compare_signatures, index=index),
            "node long, block long, others array<long>",
        )
        .groupBy("node", "block")
        .agg(array_distinct(flatten(collect_set("others"))).alias("others"))
        .select("node", "block", explode("others").alias("other"))
    )


def tile_columns(block: Column, other_block: Column, *scope: str) -> list[Column]:
    """Return the ``tile`` id of a block pair and the ``left``/``right`` flags for ``block``."""
    tile = xxhash64(*scope, least(block, other_block), greatest(block, other_block))
    return [
        tile.alias("tile"),
        (block <= other_block).alias("left"),
        (block >= other_block).alias("right"),
    ]


def partition_by_tile(rows: DataFrame) -> DataFrame:
    """Repartition and sort by ``tile`` so that each tile's rows are contiguous."""
    return rows.repartition("tile").sortWithinPartitions("tile")


def find_candidate_pairs(
    batch: pa.RecordBatch, index: MultiIndex
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield left row indices, right row indices and a pair mask for each tile with candidates.

    The mask selects pairs that are within ``max_distance`` and have different labels.
    """
    signatures = (
        batch["signature"].flatten().to_numpy().reshape(len(batch), index.length)
    )
    labels = batch["label"].to_numpy()
    side_masks = [
        batch[side].to_numpy(zero_copy_only=False) for side in ("left", "right")
    ]
    for start, end in pairwise(run_boundaries(batch["tile"].to_numpy())):
        left, right = (start + mask[start:end].nonzero()[0] for mask in side_masks)
        candidate_mask = index.near(signatures[left], signatures[right])
        candidate_mask &= labels[left, None] != labels[right]
        if candidate_mask.any():
            yield left, right, candidate_mask


def _compare_signatures(
    batches: Iterable[pa.RecordBatch], index: MultiIndex
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_group(batches, "tile"):
        blocks, block_indices = np.unique(
            batch["block"].to_numpy(), return_inverse=True
        )
        has_candidate = np.zeros((len(batch), len(blocks)), bool)
        for left, right, candidate_mask in find_candidate_pairs(batch, index):
            left_idx, right_idx = candidate_mask.nonzero()
            has_candidate[left[left_idx], block_indices[right][right_idx]] = True
            has_candidate[right[right_idx], block_indices[left][left_idx]] = True
        candidate_blocks = list_array(
            has_candidate.sum(axis=1), blocks[has_candidate.nonzero()[1]]
        )
        result = batch.select(["node", "block"]).append_column(
            "others", candidate_blocks
        )
        yield result.filter(has_candidate.any(axis=1))
