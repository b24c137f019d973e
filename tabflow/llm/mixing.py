"""Temperature sampling across data sources.

A source's weight is its share of the tokens raised to an exponent, then normalised: 1 keeps the
original proportions and 0 weights all sources equally. The exponent is found by bisection. Each
source is then hashed into blocks, which are sampled in a new permutation each epoch until the
source's token quota is reached. Texts are never sorted or grouped, so a dominant source does not
cause partition skew.
"""

import math
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    inline,
    isnotnull,
    least,
    lit,
    log,
    pmod,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tabflow.functions.windows import exclusive_running_sum
from tabflow.llm.columns import (
    null_to_empty,
    restore_passthrough_columns,
    alias_passthrough_columns,
    word_count,
)
from tabflow.llm.steps import materialize
from tabflow.operators.joins import join_lookup
from tabflow.sources.scratch import scratch_scope

# Cap the blocks per source so one task can permute them. Very large sources get larger blocks.
MAX_BLOCKS = 65_536

# Each pass over the sources evaluates all midpoints of the next four bisection steps.
_MIDPOINTS, _PASSES = 2**4, 5


@dataclass(frozen=True)
class MixTarget:
    """Target uniformity and size of the mix.

    Weights are flattened until their entropy reaches ``entropy`` times that of uniform weights, or
    until some source would be repeated more than ``max_epochs`` times. ``budget`` is the number of
    tokens to sample and defaults to the corpus token count.
    """

    entropy: float = 0.95
    max_epochs: float = 4.0
    budget: int | None = None


class Temperature(NamedTuple):
    """Sampling exponent and its normaliser, the sum of ``tokens ** exponent`` over all sources."""

    exponent: float
    normaliser: float


def source_weights(totals: DataFrame, target: MixTarget = MixTarget()) -> DataFrame:
    """Add ``exponent``, ``weight`` and the token ``quota`` to sources with positive ``tokens``."""
    n_sources, total_tokens = totals.agg(
        count("*"), zeroifnull(F.sum("tokens"))
    ).first()
    budget = total_tokens if target.budget is None else target.budget
    if n_sources and budget > target.max_epochs * total_tokens:
        raise ValueError(
            f"{target.max_epochs} epochs of {total_tokens} tokens cannot fill {budget}"
        )
    temperature = (
        _bisect_temperature(totals, n_sources, budget, target)
        if n_sources
        else Temperature(1.0, 1.0)
    )
    weight = F.pow("tokens", temperature.exponent) / temperature.normaliser
    quota = F.round(weight * budget).cast("long")
    return totals.withColumns(
        {"exponent": lit(temperature.exponent), "weight": weight, "quota": quota}
    )


def mix_sources(
    docs: DataFrame,
    target: MixTarget = MixTarget(),
    tokens: Column | None = None,
    block_tokens: int = 65_536,
    seed: int = 0,
) -> DataFrame:
    """Sample documents to fill the token quota of each ``source``, returning one row per sample.

    Adds ``n_tokens`` (``tokens`` if given, otherwise the word count), the source's ``weight``, a
    zero-based ``epoch`` and a ``position`` from 0 to 1. Ordering by position interleaves the
    sources' blocks according to their weights. Each quota is met to within half a document, and
    sample counts for documents of the same source differ by at most one. Sampling depends only on
    ``doc_id``, ``text`` and the seed.

    A null source is treated as a separate source, and ids may be null. Documents without tokens are
    never sampled. Duplicate rows are counted individually and sampled together. Empty input gives
    an empty result. Existing columns with the added names are overwritten.
    """
    docs_with_counts = docs.withColumn(
        "n_tokens", word_count("text") if tokens is None else tokens
    )
    keyed_docs = alias_passthrough_columns(
        docs_with_counts, "doc_id", "text", "source", "n_tokens"
    ).withColumns(
        {
            "source_key": null_to_empty(concat(lit("="), col("source").cast("string"))),
            "draw": xxhash64(lit(seed), "doc_id", "text"),
        }
    )
    with scratch_scope(docs.sparkSession):
        doc_sizes = materialize(
            keyed_docs.select("source_key", "draw", "n_tokens")
        ).filter("n_tokens > 0")
        totals = materialize(
            doc_sizes.groupBy("source_key").agg(F.sum("n_tokens").alias("tokens"))
        )
        n_blocks = least(ceil(col("tokens") / block_tokens), lit(MAX_BLOCKS))
        plan = source_weights(totals, target).withColumn("blocks", n_blocks)
        plan = materialize(plan, outlive_scope=True)
        schedule = materialize(
            _build_sampling_schedule(_assign_blocks(doc_sizes, plan), seed),
            outlive_scope=True,
        )
    samples = (
        join_lookup(_assign_blocks(keyed_docs, plan), schedule, ["source_key", "block"])
        .select("*", inline(when(col("n_tokens") > 0, col("visits"))))
        .filter(col("whole") | (col("draw") <= col("last_draw")))
    )
    added_cols = {name: col(name) for name in ("weight", "epoch", "position")}
    return restore_passthrough_columns(samples, docs_with_counts, **added_cols)


def _bisect_temperature(
    totals: DataFrame, n_sources: int, budget: int, target: MixTarget
) -> Temperature:
    """Find the smallest exponent that satisfies the entropy and epoch limits.

    Entropy and epoch count both decrease as the exponent increases.
    """
    raw_weight = F.pow("tokens", "exponent")
    normaliser = F.sum(raw_weight)
    entropy = log(normaliser) - F.sum(raw_weight * log(raw_weight)) / normaliser
    epochs = budget * F.max(raw_weight / col("tokens")) / normaliser
    max_entropy = target.entropy * math.log(n_sources) + 1e-12
    within_limits = (entropy <= max_entropy) & (epochs <= target.max_epochs)

    low, best = 0.0, Temperature(1.0, math.nan)
    for _ in range(_PASSES):
        step = (best.exponent - low) / _MIDPOINTS
        exponents = lit([low + step * n for n in range(_MIDPOINTS + 1)])
        trials = sorted(
            totals.select("tokens", explode(exponents).alias("exponent"))
            .groupBy("exponent")
            .agg(normaliser.alias("normaliser"), within_limits.alias("allowed"))
            .collect()
        )
        chosen = next((trial for trial in trials if trial.allowed), trials[-1])
        low, best = chosen.exponent - step, Temperature(
            chosen.exponent, chosen.normaliser
        )
        if not chosen.allowed or chosen.exponent == 0:
            break
    return best


def _assign_blocks(df: DataFrame, plan: DataFrame) -> DataFrame:
    return join_lookup(df, plan, ["source_key"]).withColumn(
        "block", pmod("draw", "blocks")
    )


def _build_sampling_schedule(doc_sizes: DataFrame, seed: int) -> DataFrame:
    """Return each block's per-epoch ``visits`` and, if partly sampled, its ``last_draw`` cutoff."""
    block_keys = ["source_key", "block"]
    permutation = [xxhash64(lit(seed), *block_keys, "epoch"), "block"]
    offset_in_epoch = exclusive_running_sum(
        "size", ["source_key", "epoch"], permutation
    )
    consumed_tokens = col("epoch") * col("tokens") + offset_in_epoch
    block_epochs = materialize(
        doc_sizes.groupBy(*block_keys, "tokens", "quota")
        .agg(F.sum("n_tokens").alias("size"))
        .withColumn("epoch", explode(expr("sequence(0, int(quota div tokens))")))
        .withColumn("left", col("quota") - consumed_tokens)
        .filter(col("left") > 0)
        .withColumn("position", 1 - col("left") / col("quota"))
        .withColumn("whole", col("size") <= col("left"))
    )
    cutoffs = (
        join_lookup(
            doc_sizes,
            block_epochs.filter("NOT whole").select(*block_keys, "left"),
            block_keys,
        )
        .filter(isnotnull("left"))
        .groupBy(*block_keys, "left", "draw")
        .agg(F.sum("n_tokens").alias("size"))
        .withColumn(
            "middle",
            exclusive_running_sum("size", block_keys, ["draw"]) + col("size") / 2,
        )
        .groupBy(*block_keys)
        .agg(F.max(when(col("middle") <= col("left"), col("draw"))).alias("last_draw"))
    )
    visits_agg = collect_list(struct("epoch", "position", "whole")).alias("visits")
    return (
        block_epochs.groupBy(*block_keys)
        .agg(visits_agg)
        .join(cutoffs, block_keys, "left")
    )
