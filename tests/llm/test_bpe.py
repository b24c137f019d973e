"""Tests that BPE encoding matches tiktoken and decoding restores the original bytes."""

import random
import re
import string
from itertools import product

import pytest
import tiktoken
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sha1

from tabflow.llm import merges, queries
from tabflow.llm.bpe import Tokenizer
from tests.llm.brute_force import sha256
from tests.llm.corpora import (
    assert_colliding_columns_unchanged,
    make_documents,
    with_colliding_columns,
)
from tests.support import assert_rows, physical_plan

PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
SINGLE_BYTES = {bytes([byte]): byte for byte in range(256)}


def make_reference_encoder(tokenizer):
    ranks = dict(tokenizer.ranks)
    encoding = tiktoken.Encoding(
        "test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")


def assert_matches_reference(tokenizer, docs, **options):
    reference_encode = make_reference_encoder(tokenizer)
    decoded = tokenizer.decode(col("token_ids"))
    rows = tokenizer.encode(docs, **options).withColumn("bytes", decoded).collect()
    assert len(rows) == docs.count()
    for row in rows:
        assert row.token_ids == reference_encode(row.text), row.text
        assert row.bytes == (row.text or "").encode()
    return rows


def test_edge_case_texts_match_tiktoken(spark, tokenizer):
    rng = random.Random(1)
    alphabet = (
        "aab eE'sdt 12 .!\n\r\t\x00\x1c\x85\xa0\u2028\u200b\ufeff\u0301éßЖ中文😀²٣"
    )
    texts = [
        None,
        "",
        " ",
        "I'll've <|endoftext|>  it's\n\n",
        "a" * 30_001,
        " " * 9_000 + "x",
    ]
    texts += ["".join(rng.choices("etaoin", k=2_500)), "many short words " * 20_000]
    texts.append("".join(rng.choices(string.ascii_lowercase, k=100_000)))
    texts += ["".join(rng.choices(alphabet, k=60)) for _ in range(100)]
    docs = with_colliding_columns(
        make_documents(spark, [(None, text) for text in texts + texts[:4]]), "token_ids"
    )
    assert_colliding_columns_unchanged(
        assert_matches_reference(tokenizer, docs, frequent_words=20)
    )


@pytest.mark.parametrize("long_word_bytes", [0, 2048])
def test_short_and_long_word_merges_handle_arbitrary_rank_order(
    spark, monkeypatch, long_word_bytes
):
    monkeypatch.setattr(merges, "LONG_WORD_BYTES", long_word_bytes)
    rng = random.Random(2)
    tokens = [
        bytes(token) for size in (2, 3, 4) for token in product(b"abc", repeat=size)
    ]
    tokenizer = Tokenizer(
        SINGLE_BYTES
        | {token: rank for rank, token in enumerate(rng.sample(tokens, 80), 256)}
    )
    words = ["".join(rng.choices("aaabc", k=rng.randint(1, 30))) for _ in range(400)]
    assert_matches_reference(tokenizer, make_documents(spark, enumerate(words)))


def test_report_matches_tiktoken_without_shuffling_text(
    spark, tokenizer, sample_dir, sample_docs
):
    report = queries.byte_bpe(spark, sample_dir)
    reference_encode = make_reference_encoder(tokenizer)
    expected = [
        (
            doc_id,
            len(reference_encode(text)),
            sha256(",".join(map(str, reference_encode(text)))),
            sha256(text),
        )
        for doc_id, text in sample_docs
    ]
    assert not re.search(r"partitioning\((doc_id|text)", physical_plan(report))
    assert_rows(report, expected)


def test_lookup_maps_are_not_copied_per_row_for_derived_text(spark):
    docs = spark.range(3).select(sha1(col("id").cast("string")).alias("text"))
    encoded = Tokenizer(SINGLE_BYTES).encode(docs).filter(F.size("token_ids") == 40)
    assert not re.search(r"AS (known|ranks)#", physical_plan(encoded))
    assert len(encoded.collect()) == 3


def test_handles_unknown_token_ids_and_empty_input(spark):
    tokenizer = Tokenizer(SINGLE_BYTES)
    encoded = make_documents(spark, [([97, 999, -1, None],), (None,)], "ids array<int>")
    decoded = encoded.select(tokenizer.decode(col("ids")))
    assert_rows(decoded, [("a\ufffd\ufffd\ufffd".encode(),), (None,)])
    assert tokenizer.encode(make_documents(spark, [])).collect() == []


def test_decode_rows_matches_column_decode(spark):
    tokenizer = Tokenizer(SINGLE_BYTES | {b"\xe4\xb8": 300})
    token_ids = [[300, 0xAD, 0xFF, 0], [299, 301, -1, None], [], None]
    encoded = make_documents(
        spark, enumerate(token_ids), "doc_id long, token_ids array<int>"
    )
    decoded = tokenizer.decode_rows(with_colliding_columns(encoded, "vocabulary"))
    rows = sorted(
        decoded.withColumn("by_column", tokenizer.decode(col("token_ids"))).collect()
    )
    expected = ["中".encode() + b"\xff\x00", "\ufffd".encode() * 4, b"", None]
    assert [row.decoded for row in rows] == [row.by_column for row in rows] == expected
    assert_colliding_columns_unchanged(rows)


def test_report_plan_does_not_inline_or_copy_vocabulary(spark, sample_dir):
    plan = physical_plan(queries.byte_bpe(spark, sample_dir))
    assert len(plan) < 100_000
    assert not re.search(r"AS (known|ranks|vocabulary)#", plan)


def test_vocabulary_must_cover_all_bytes():
    with pytest.raises(ValueError, match="256 bytes"):
        Tokenizer({b"a": 0})
