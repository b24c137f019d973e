"""Tests for compacting event logs into messages and round-tripping them through chat templates.

All conversations are synthetic test data.
"""

import random
import re
from itertools import product

import pytest
from pyspark.sql.functions import col

from tabflow.llm import chat
from tabflow.llm.chat import (
    EVENT_KINDS,
    ChatTemplate,
    compact_events,
    render_conversations,
)
from tabflow.llm.queries import chat_digests
from tests.llm.brute_force import sha256
from tests.llm.corpora import make_documents, with_colliding_columns
from tests.support import assert_rows, physical_plan

EVENT_SCHEMA = (
    "conv_id long, seq long, message_id long, kind string, role string, text string"
)
MESSAGE_SCHEMA = "conv_id long, seq long, role string, text string"


def expected_messages_after_replay(events):
    texts, deleted_keys = {}, set()
    for conv_id, _, message_id, kind, _, text in sorted(
        set(events), key=lambda event: event[1]
    ):
        key = conv_id, message_id
        texts[key] = (texts.get(key, "") if kind == "delta" else "") + (text or "")
        if kind != "delta":
            (deleted_keys.add if kind == "delete" else deleted_keys.discard)(key)
    return [(*key, text) for key, text in texts.items() if key not in deleted_keys]


@pytest.mark.parametrize("events_per_fold", [16, 4096])
def test_compaction_matches_replay_for_out_of_order_and_duplicate_events(
    spark, monkeypatch, events_per_fold
):
    monkeypatch.setattr(chat, "EVENTS_PER_FOLD", events_per_fold)
    rng = random.Random(1)
    kinds = [*EVENT_KINDS, *["delta"] * 8]
    events = [
        (
            conv_id,
            seq,
            rng.randrange(12),
            rng.choice(kinds),
            "user",
            rng.choice([None, f"<{seq}>"]),
        )
        for conv_id in (None, 1, 2)
        for seq in range(-20, 150)
    ]
    events += events[::7]
    rng.shuffle(events)
    compacted = compact_events(
        with_colliding_columns(make_documents(spark, events, EVENT_SCHEMA), "folded")
    )
    assert_rows(
        compacted.select("conv_id", "message_id", "text"),
        expected_messages_after_replay(events),
    )


def test_regenerated_message_preserves_position_and_role(spark):
    events = [
        (1, 0, 1, "message", "user", "Hi"),
        (1, 1, 2, "delta", None, "lo"),
        (1, 1, 2, "message", "assistant", "Hel"),
        (1, 2, 3, "message", "assistant", "Wrong"),
        (1, 3, 4, "message", None, None),
        (1, 4, 3, "regenerate", None, None),
        (1, 5, 3, "delta", None, "Right é"),
        (1, None, 3, "edit", None, "unplaced"),
        (1, 6, 3, "rating", None, "unknown"),
        (1, 7, 3, None, None, "unknown"),
    ]
    digests = chat_digests(make_documents(spark, events, EVENT_SCHEMA))
    turns = "user\nHi\nassistant\nHello\nassistant\nRight é\n\n\n"
    assert_rows(digests, [(1, 4, sha256(turns), 12, sha256("HelloRight é"), 92)])
    assert not re.search("Python|Arrow", physical_plan(digests))


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("### ", "<|end|>", reserved=())]
)
def test_text_and_role_cannot_inject_turns(spark, template):
    fragments = [
        "",
        "\\",
        "\\1",
        "n",
        "\n",
        "😀",
        template.start,
        template.end,
        template.end[:-1],
        ">",
    ]
    texts = ["".join(parts) for parts in product(fragments, repeat=3)] + [
        "long " * 100_000
    ]
    turns = [(role, text) for text in texts for role in ("assistant", text[:40])]
    messages = make_documents(
        spark, [(1, seq, *turn) for seq, turn in enumerate(turns)], MESSAGE_SCHEMA
    )
    formatted = col("formatted")
    parts = render_conversations(messages, template, events_per_part=300).select(
        "part",
        template.parse(formatted),
        template.masked_text(formatted, col("loss_spans")),
    )
    part_numbers, parsed, masked = zip(*sorted(parts.collect()))
    assert part_numbers == tuple(range(7))
    assert [tuple(turn) for part in parsed for turn in part] == turns
    assert "".join(masked) == "".join(texts)


def test_renders_all_tied_and_duplicate_messages(spark):
    rows = [(None, 0, "user", "b"), (None, 0, "user", "a"), (None, 0, "user", "a")]
    rendered = render_conversations(
        with_colliding_columns(
            make_documents(spark, rows, MESSAGE_SCHEMA), "part", "turn"
        )
    )
    assert_rows(
        rendered,
        [(None, 0, "".join(f"<turn>user\n{text}</turn>" for text in "aab"), [])],
    )


def test_empty_log_yields_no_conversations(spark):
    assert chat_digests(make_documents(spark, [], EVENT_SCHEMA)).isEmpty()


@pytest.mark.parametrize("end", ["", "##", "\\end", "1>"])
def test_rejects_ambiguous_markers(end):
    with pytest.raises(ValueError, match="marker"):
        ChatTemplate(end=end)
