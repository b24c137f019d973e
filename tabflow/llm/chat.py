"""Convert a chat event log into training text with a loss mask.

The log has the columns ``conv_id``, ``seq`` (the sequence number within a conversation),
``message_id``, ``kind``, ``role`` and ``text``. The event kinds are:

- ``message`` creates a message with its initial text, and ``delta`` appends streamed text to it;
- ``edit`` replaces its text, and ``regenerate`` discards it so that new deltas can follow;
- ``delete`` marks it as deleted until a non-delta event sets new text.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_position,
    array_remove,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    expr,
    floor,
    instr,
    isnotnull,
    lit,
    octet_length,
    replace,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

from tabflow.functions.windows import exclusive_running_sum
from tabflow.llm.columns import concat_bytes, let, null_to_empty

EVENT_KINDS = ("message", "delta", "edit", "regenerate", "delete")
# A message's events are pre-aggregated in buckets of this many sequence numbers, then merged.
EVENTS_PER_FOLD = 4096

_ESCAPE = "\\"


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders each turn as ``start``, the role, a newline, the text and ``end``.

    In roles and texts, backslashes, both markers and the ``reserved`` strings are escaped as a
    backslash and a digit. Escaping is lossless and prevents message text from injecting a turn.
    """

    start: str = "<turn>"
    end: str = "</turn>"
    reserved: tuple[str, ...] = ("<|endoftext|>",)
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        markers = self._controls[1:]
        if len(markers) > 9 or not all(
            re.fullmatch(r"[^\\\dn][^\\]*", m) for m in markers
        ):
            raise ValueError(
                "Use up to nine markers without a backslash or a leading digit or n"
            )
        if any(
            self.end.endswith(self.end[:length]) for length in range(1, len(self.end))
        ):
            raise ValueError("The end marker must not overlap itself")

    @property
    def _controls(self) -> tuple[str, ...]:
        return (_ESCAPE, self.start, self.end, *self.reserved)

    def escape(self, text: Column) -> Column:
        """Replace each control string with its escape sequence."""
        for code, control in enumerate(self._controls):
            text = replace(text, lit(control), lit(f"{_ESCAPE}{code}"))
        return text

    def unescape(self, text: Column) -> Column:
        """Restore an escaped role or text to its original value."""
        text = replace(text, lit(f"{_ESCAPE}n"), lit("\n"))
        for code, control in reversed(list(enumerate(self._controls))):
            text = replace(text, lit(f"{_ESCAPE}{code}"), lit(control))
        return text

    def header(self, role: Column) -> Column:
        """Build a turn header from the start marker, the escaped role and a newline."""
        escaped_role = replace(self.escape(role), lit("\n"), lit(f"{_ESCAPE}n"))
        return concat(lit(self.start), escaped_role, lit("\n"))

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text into an array of turns with ``role`` and ``text`` fields."""

        def parse_turn(body: Column) -> Column:
            role = substring_index(body, "\n", 1)
            text = substr(body, instr(body, "\n") + 1)
            return struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        raw_turns = array_remove(split(formatted, rf"\Q{self.end}\E"), "")
        body_start = lit(len(self.start) + 1)
        return transform(
            raw_turns, lambda turn: let(substr(turn, body_start), parse_turn)
        )

    def masked_text(self, formatted: Column, loss_spans: Column) -> Column:
        """Concatenate and unescape the text covered by ``loss_spans``."""

        def extract_spans(encoded: Column) -> Column:
            return transform(
                loss_spans, lambda s: encoded.substr(s.start + 1, s.end - s.start)
            )

        return self.unescape(
            concat_bytes(let(formatted.cast("binary"), extract_spans)).cast("string")
        )


def compact_events(events: DataFrame) -> DataFrame:
    """Return final messages as ``conv_id``, ``message_id``, first ``seq``, ``role`` and ``text``.

    Redelivered events are deduplicated. Ties on ``seq`` are broken by ``EVENT_KINDS`` order, then
    by role and text. Events with a null ``seq`` or an unknown kind are ignored, as are extra
    columns. Null text is treated as empty, and each message keeps its first non-null role. Null
    conversation and message ids are valid grouping keys.
    """
    valid_df = events.filter(col("kind").isin(*EVENT_KINDS) & isnotnull("seq"))
    text = null_to_empty("text").alias("text")
    normalized_df = valid_df.select(
        "conv_id", "message_id", "seq", "kind", "role", text
    )
    preaggregated_df = _merge_message_events(
        normalized_df, floor(col("seq") / EVENTS_PER_FOLD)
    )
    return (
        _merge_message_events(preaggregated_df)
        .filter(col("kind") != "delete")
        .drop("kind")
    )


def render_conversations(
    messages: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    events_per_part: int = 65_536,
) -> DataFrame:
    """Render messages as rows of ``conv_id``, ``part``, ``formatted`` and ``loss_spans``.

    Each conversation yields one row per range of ``events_per_part`` sequence numbers, so long
    conversations are rendered across several tasks. Concatenating the parts in order gives the full
    text. Loss spans are the ``start`` and ``end`` UTF-8 byte offsets of text from the trained
    roles. A null role or text is rendered as empty, and ties on ``seq`` are broken by the formatted
    role and text.
    """
    part_keys = ["conv_id", "part"]
    turns_df = messages.select(
        "conv_id",
        floor(col("seq") / events_per_part).alias("part"),
        "seq",
        template.header(null_to_empty("role")).alias("header"),
        template.escape(null_to_empty("text")).alias("body"),
        col("role").isin(*template.trained_roles).alias("trained"),
    ).withColumn("turn", concat("header", "body", lit(template.end)))
    offset = exclusive_running_sum(octet_length("turn"), part_keys, ["seq", "turn"])
    start = col("offset") + octet_length("header")
    span = struct(start.alias("start"), (start + octet_length("body")).alias("end"))
    sorted_turns = sort_array(collect_list(struct("offset", "turn")))
    return (
        turns_df.withColumn("offset", offset)
        .groupBy(*part_keys)
        .agg(
            array_join(sorted_turns["turn"], "").alias("formatted"),
            sort_array(collect_list(when(col("trained"), span))).alias("loss_spans"),
        )
    )


def _merge_message_events(events: DataFrame, *bucket_cols: Column) -> DataFrame:
    """Reduce events to one equivalent event per message and optional ``bucket_cols``."""

    def apply_event(state: Column, event: Column) -> Column:
        is_delta = event.kind == "delta"
        return struct(
            when(is_delta, state.kind).otherwise(event.kind).alias("kind"),
            coalesce(state.role, event.role).alias("role"),
            when(is_delta, concat(state.text, event.text))
            .otherwise(event.text)
            .alias("text"),
        )

    precedence = array_position(lit(list(EVENT_KINDS)), col("kind"))
    sorted_events = sort_array(
        collect_set(struct("seq", precedence, "kind", "role", "text"))
    )
    initial_state = expr(
        "named_struct('kind', 'delta', 'role', string(null), 'text', '')"
    )
    return (
        events.groupBy("conv_id", "message_id", *bucket_cols)
        .agg(
            F.min("seq").alias("seq"),
            aggregate(sorted_events, initial_state, apply_event).alias("folded"),
        )
        .select("conv_id", "message_id", "seq", "folded.*")
    )
