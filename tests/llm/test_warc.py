"""Tests that pages round-trip through WARC archives and readers skip unneeded blocks.

All pages and archives are synthetic test data, and some are intentionally corrupted.
"""

import base64
import gzip
import hashlib
import io
import random

import pytest
from pyspark.sql.functions import col

from tabflow.llm import queries
from tabflow.llm.warc import archive_pages, read_pages, read_warc
from tabflow.llm.warc_format import serialize_record, gzip_member, read_records
from tests.llm.corpora import make_documents, with_colliding_columns
from tests.support import assert_rows, database, physical_plan

PAGE_SCHEMA = "page_id long, url string, html string"
BLOCKS = [
    b"",
    serialize_record({"WARC-Type": "nested"}, b"x"),
    random.Random(1).randbytes(200_000),
    b"\r\n",
]
WARC_RECORDS = [
    serialize_record({"WARC-Type": "resource", "Number": str(n)}, b)
    for n, b in enumerate(BLOCKS)
]
ARCHIVES = {
    "plain": b"".join(WARC_RECORDS),
    "sized members": b"".join(gzip_member(record, 1) for record in WARC_RECORDS),
    "other members": b"".join(map(gzip.compress, WARC_RECORDS)),
    "one member": gzip.compress(b"".join(WARC_RECORDS)),
}


@pytest.mark.parametrize("layout", ARCHIVES)
@pytest.mark.parametrize("wanted", ["0123", "13"])
def test_blocks_can_be_read_or_skipped_in_every_layout(layout, wanted):
    records = read_records(io.BytesIO(ARCHIVES[layout]))
    blocks = [
        record.read_block() for record in records if record.headers["number"] in wanted
    ]
    assert blocks == [BLOCKS[int(number)] for number in wanted]


@pytest.mark.parametrize("layout", ARCHIVES)
def test_rejects_truncated_archive(layout):
    with pytest.raises(ValueError, match="cut off"):
        list(read_records(io.BytesIO(ARCHIVES[layout][:-1_000])))


def test_edge_case_pages_round_trip_and_payloads_are_deduplicated(spark, tmp_path):
    injection_html = "é\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
    long_html = "<p>😀" * 200_000
    cases = [
        (2, "http://a.example/x y\r\nZ: 1", injection_html, "response", None),
        (3, None, injection_html, "revisit", 2),
        (None, "http://b.example", injection_html, "revisit", 2),
        (4, "http://c.example", long_html, "response", None),
        (4, "http://c.example", long_html, "response", None),
        (5, "http://d.example", long_html, "revisit", 4),
        (6, "http://e.example", None, "response", None),
        (7, "http://f.example", "", "response", None),
    ]
    pages = with_colliding_columns(
        make_documents(spark, [case[:3] for case in cases], PAGE_SCHEMA),
        "body",
        "original",
    )
    archive_pages(pages, str(tmp_path), min_revisit_bytes=1, file_bytes=600)
    expected = [
        (page_id, record_type, refers_to, (html or "").encode())
        for page_id, _, html, record_type, refers_to in cases
    ]
    restored = read_pages(spark, str(tmp_path))
    assert_rows(restored.drop("url"), expected)
    assert (
        restored.filter("page_id = 2").first().url
        == "http://a.example/x%20y%0D%0AZ:%201"
    )

    files = list(tmp_path.iterdir())
    assert len(files) > 2
    decompressed = b"".join(gzip.decompress(file.read_bytes()) for file in files)
    assert decompressed.count(injection_html.encode()) == 1
    assert read_warc(
        spark, str(tmp_path), partition_bytes=1
    ).rdd.getNumPartitions() == len(files)


def test_filter_pushdown_follows_sql_semantics_and_does_not_leak_across_queries(
    spark, tmp_path
):
    uri_headers = [{}, {"WARC-Target-URI": "http://a"}, {"WARC-Target-URI": "ftp://b"}]
    (tmp_path / "a.warc").write_bytes(
        b"".join(
            serialize_record(headers, b"x" * n) for n, headers in enumerate(uri_headers)
        )
    )
    archive = read_warc(spark, str(tmp_path))
    conditions = {
        "NOT target_uri LIKE 'http%'": [2],
        "NOT target_uri <=> 'http://a' AND content_length < 2": [0],
        "target_uri IN ('http://a', 'x') OR content_length % 2 = 0": [0, 1, 2],
    }
    for condition, expected_lengths in conditions.items():
        assert_rows(
            archive.filter(condition).select("content_length"), zip(expected_lengths)
        )
    assert "Filter (" not in physical_plan(archive.filter("record_type = 'response'"))


def test_filtered_out_payloads_are_not_decompressed(spark, tmp_path):
    corrupt_member = bytearray(
        gzip_member(
            serialize_record({"WARC-Type": "request"}, BLOCKS[2].hex().encode()), 1
        )
    )
    corrupt_member[50_000:150_000] = b"\xff" * 100_000
    (tmp_path / "a.warc.gz").write_bytes(
        corrupt_member + gzip_member(WARC_RECORDS[3], 1)
    )
    archive = read_warc(spark, str(tmp_path), extra_headers="Number")
    resources = archive.filter(col("record_type") == "resource").select(
        "number", "payload"
    )
    assert_rows(resources, [("3", BLOCKS[3])])
    with pytest.raises(Exception, match="a.warc.gz: A gzip member is damaged"):
        archive.collect()


def test_failed_and_empty_writes_add_no_records(spark, tmp_path):
    archive_pages(make_documents(spark, [], PAGE_SCHEMA), str(tmp_path))
    records = make_documents(
        spark, [("resource",), ("two\nlines",)], "record_type string"
    )
    with pytest.raises(Exception, match="line break"):
        records.write.save(str(tmp_path), format="warc", mode="append")
    assert read_pages(spark, str(tmp_path)).collect() == []


def test_report_digests_match_source_payloads(spark, sample_dir):
    sql = "SELECT page_id, encode(html) FROM pages ORDER BY page_id"
    pages = database(sample_dir).execute(sql).fetchall()
    expected, first_id_by_digest = [], {}
    for page_id, payload in pages:
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        record = (
            ("revisit", first_id_by_digest[digest])
            if digest in first_id_by_digest
            else ("response", None)
        )
        first_id_by_digest.setdefault(digest, page_id)
        expected.append((page_id, len(payload), digest, *record))
    assert_rows(queries.warc_round_trip(spark, sample_dir), expected)
