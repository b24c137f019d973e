"""Byte-pair encoding (BPE) merges over an array of tokens. A token's id is its merge rank."""

from collections.abc import Mapping
from functools import partial
from itertools import pairwise

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_min,
    array_position,
    coalesce,
    concat,
    flatten,
    get,
    least,
    length,
    lit,
    overlay,
    position,
    regexp_extract_all,
    replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    sqrt,
    struct,
    transform,
    when,
    zip_with,
)

from tabflow.llm.columns import let
from tabflow.llm.hashed_maps import HashedMap, LookUp

# Three ids can be packed into one long. The highest id is reserved as a "no token" sentinel.
_ID_BITS = 21
NO_TOKEN = 2**_ID_BITS - 1
# Words longer than MAX_UNSPLIT_WORD_BYTES are split at boundaries that no token can span. In pieces
# longer than LONG_WORD_BYTES, all occurrences of a pair are merged in one step.
MAX_UNSPLIT_WORD_BYTES = 64
LONG_WORD_BYTES = 2048

# Flag bit for rank map keys that represent two adjacent bytes within some token.
_INSIDE_TOKEN = 1 << 2 * _ID_BITS


def build_rank_map(spark: SparkSession, ranks: Mapping[bytes, int]) -> HashedMap:
    """Build a constant map from each mergeable token pair to the rank of the merged token."""
    byte_ids = [ranks[bytes([byte])] for byte in range(256)]
    pair_ranks = {}
    for token, rank in ranks.items():
        for split, (left_byte, right_byte) in enumerate(pairwise(token), 1):
            pair_ranks[
                _INSIDE_TOKEN | byte_ids[left_byte] << _ID_BITS | byte_ids[right_byte]
            ] = rank
            if token[:split] in ranks and token[split:] in ranks:
                pair_ranks[ranks[token[:split]] << _ID_BITS | ranks[token[split:]]] = (
                    rank
                )
    return HashedMap.literal(spark, pair_ranks)


def apply_merges(byte_tokens: Column, ranks: HashedMap) -> Column:
    """Repeatedly merge the leftmost lowest-ranked pair until no mergeable pair remains.

    ``ranks`` is the map returned by ``build_rank_map``.
    """

    def merge_word(lookup_rank: LookUp) -> Column:
        def merge_piece(piece: Column) -> Column:
            when_short = when(
                size(piece) <= LONG_WORD_BYTES, _merge_one_by_one(piece, lookup_rank)
            )
            return when_short.otherwise(_merge_rank_by_rank(piece, lookup_rank))

        pieces = let(
            byte_tokens, lambda tokens: _split_independent_pieces(tokens, lookup_rank)
        )
        return flatten(transform(pieces, merge_piece))

    return ranks.bind(merge_word)


def _split_independent_pieces(tokens: Column, lookup_rank: LookUp) -> Column:
    def get_split_offset(token: Column, i: Column) -> Column:
        bigram_key = _pack_pair(get(tokens, i - 1), token).bitwiseOR(_INSIDE_TOKEN)
        return when(let(bigram_key, lookup_rank).isNull(), i)

    def slice_pieces(offsets: Column) -> Column:
        ends = transform(
            offsets, lambda _, i: coalesce(get(offsets, i + 1), size(tokens))
        )
        return zip_with(
            offsets, ends, lambda start, end: F.slice(tokens, start + 1, end - start)
        )

    offsets = F.filter(
        transform(tokens, get_split_offset), lambda offset: offset.isNotNull()
    )
    return when(size(tokens) <= MAX_UNSPLIT_WORD_BYTES, F.array(tokens)).otherwise(
        let(offsets, slice_pieces)
    )


def _pack_pair(left: Column, right: Column) -> Column:
    return shiftleft(left, _ID_BITS).bitwiseOR(right)


def _merge_one_by_one(tokens: Column, lookup_rank: LookUp) -> Column:
    """Apply one merge per step to an array of pairs packed as (rank, left token, right token).

    The array minimum is the next merge, and only the two adjacent pairs need a new rank lookup.
    """

    def pack_ranked_pair(left: Column, right: Column) -> Column:
        def add_rank(pair: Column) -> Column:
            rank = coalesce(lookup_rank(pair), lit(NO_TOKEN))
            return shiftleft(rank, 2 * _ID_BITS).bitwiseOR(pair)

        return let(_pack_pair(left, right), add_rank)

    def unpack_left(packed: Column) -> Column:
        return shiftright(packed, _ID_BITS).bitwiseAND(NO_TOKEN)

    def drop_first(array: Column) -> Column:
        return F.slice(array, 2, LONG_WORD_BYTES)

    def merge_pair(pairs: Column, merged_token: Column, prev_idx: Column) -> Column:
        return transform(
            drop_first(pairs),
            lambda next_pair, i: when(i < prev_idx, pairs[i])
            .when(i > prev_idx + 1, next_pair)
            .when(i == prev_idx, pack_ranked_pair(unpack_left(pairs[i]), merged_token))
            .otherwise(pack_ranked_pair(merged_token, next_pair.bitwiseAND(NO_TOKEN))),
        )

    def merge_step(pairs: Column, _: Column) -> Column:
        def apply_best_merge(best_pair: Column) -> Column:
            prev_idx = array_position(pairs, best_pair).cast("int") - 2
            updated_pairs = let(
                prev_idx,
                partial(merge_pair, pairs, shiftright(best_pair, 2 * _ID_BITS)),
            )
            return when(best_pair < NO_TOKEN << 2 * _ID_BITS, updated_pairs).otherwise(
                pairs
            )

        return let(array_min(pairs), apply_best_merge)

    def init_pair(left: Column, right: Column) -> Column:
        return pack_ranked_pair(left, coalesce(right, lit(NO_TOKEN)))

    final_pairs = aggregate(
        tokens, zip_with(tokens, drop_first(tokens), init_pair), merge_step
    )
    return transform(final_pairs, lambda packed: unpack_left(packed).cast("int"))


def _merge_rank_by_rank(tokens: Column, lookup_rank: LookUp) -> Column:
    """Serialize tokens as ``<7><12>`` and merge all occurrences of a pair by string replacement.

    If the merged token could enable a lower-ranked merge, only the leftmost occurrence is merged.
    """

    def get_pair_rank(left: Column, right: Column) -> Column:
        return let(_pack_pair(left, right), lookup_rank)

    def serialize_ids(ids: Column) -> Column:
        return concat(lit("<"), array_join(ids.cast("array<string>"), "><"), lit(">"))

    def parse_ids(text: Column) -> Column:
        return regexp_extract_all(text, lit(r"\d+"), 0).cast("array<long>")

    def make_state(text: Column, done: bool) -> Column:
        return struct(text.alias("text"), lit(done).alias("done"))

    def merge_pair(
        text: Column, ids: Column, pair_ranks: Column, token: Column
    ) -> Column:
        def get_min_new_rank(rank: Column, i: Column) -> Column:
            new_pairs = (
                (get(ids, i - 1), token),
                (token, get(ids, i + 2)),
                (token, token),
            )
            return when(
                rank == token, least(*[get_pair_rank(*pair) for pair in new_pairs])
            )

        pair_text = serialize_ids(
            F.slice(ids, array_position(pair_ranks, token).cast("int"), 2)
        )
        replacement = serialize_ids(F.array(token))
        first_replaced = overlay(
            text, replacement, position(pair_text, text), length(pair_text)
        )
        new_text = when(
            array_min(transform(pair_ranks, get_min_new_rank)) < token, first_replaced
        )
        new_text = new_text.otherwise(replace(text, pair_text, replacement))
        return when(token.isNull(), make_state(text, True)).otherwise(
            make_state(new_text, False)
        )

    def merge_step(state: Column, _: Column) -> Column:
        def apply_best_merge(ids: Column) -> Column:
            return let(
                transform(ids, lambda left, i: get_pair_rank(left, get(ids, i + 1))),
                lambda pair_ranks: let(
                    array_min(pair_ranks),
                    partial(merge_pair, state.text, ids, pair_ranks),
                ),
            )

        return when(state.done, state).otherwise(
            let(parse_ids(state.text), apply_best_merge)
        )

    # Spark copies the state after every step, so nest the aggregates to let finished words skip
    # whole blocks of steps.
    steps = sequence(lit(0), sqrt(size(tokens)).cast("int"))
    final_state = aggregate(
        steps,
        make_state(serialize_ids(tokens), False),
        lambda state, _: when(state.done, state).otherwise(
            aggregate(steps, state, merge_step)
        ),
    )
    return parse_ids(final_state.text).cast("array<int>")
