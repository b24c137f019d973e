"""Read and write web pages as WARC archives with payload deduplication."""

from datetime import UTC, datetime
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    conv,
    create_map,
    isnull,
    length,
    lit,
    lpad,
    md5,
    regexp_replace,
    replace,
    sha1,
    struct,
    substring,
    to_json,
    translate,
    when,
)

from tabflow.execution import session_settings
from tabflow.llm.columns import let, null_to_empty
from tabflow.llm.steps import materialize, step_settings
from tabflow.llm.warc_source import WarcDataSource

PUSHDOWN_SETTING = "spark.sql.python.filterPushdown.enabled"
PAGE_ID_HEADER = "Page-Id"

# Values required by the WARC standard for HTTP response and revisit records.
_HTTP_RESPONSE = "application/http; msgtype=response"
_IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)
# Base32 alphabets used by Spark's conv() and by RFC 4648, respectively.
_SPARK_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def register_warc(spark: SparkSession) -> None:
    """Register the ``warc`` format and enable Python data source filter pushdown in the session."""
    spark.conf.set(PUSHDOWN_SETTING, "true")
    spark.dataSource.register(WarcDataSource)


def read_warc(spark: SparkSession, path: str, **options: Any) -> DataFrame:
    """Read records from a WARC file or directory tree. Filters on headers are pushed down.

    Spark 4.1 caches one set of pushed filters per loaded DataFrame. The predicate added here forces
    each query to replace that set. For two different scans in one query, call this function twice.
    """
    register_warc(spark)
    return spark.read.load(path, format="warc", **options).filter("offset >= 0")


def base32_sha1(payload: Column) -> Column:
    """Return the payload's SHA-1 in uppercase Base32, the conventional WARC digest encoding."""

    def hex_to_base32(hex_digest: Column) -> Column:
        chunks = [
            conv(substring(hex_digest, start, 10), 16, 32) for start in (1, 11, 21, 31)
        ]
        padded = concat(*[lpad(chunk, 8, "0") for chunk in chunks])
        return translate(padded, _SPARK_DIGITS, _BASE32_DIGITS)

    return let(sha1(payload), hex_to_base32)


def archive_pages(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    **options: Any,
) -> None:
    """Append one WARC record per (``page_id``, ``url``, ``html``) row to an archive directory.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the lowest ``page_id`` is written
    as a response record and the rest as revisit records that refer to it. Null ids sort last. Null
    HTML becomes an empty payload, and a null URL or id omits that header. Duplicate rows produce
    identical records. Spaces, tabs and line breaks in URLs are percent-encoded. Other columns are
    ignored.
    """
    url = col("url")
    for character in " \t\r\n":
        url = replace(url, lit(character), lit(f"%{ord(character):02X}"))
    captures = (
        pages.select("page_id", url, null_to_empty("html").cast("binary"))
        .toDF("page_id", "target_uri", "body")
        .withColumn("payload_digest", concat(lit("sha1:"), base32_sha1(col("body"))))
        .withColumn("record_id", _record_id("page_id", "target_uri", "payload_digest"))
    )
    original_id = F.min(struct(isnull("page_id"), "page_id", "record_id"))["record_id"]
    originals = captures.groupBy("payload_digest").agg(original_id.alias("original"))
    is_revisit = (col("record_id") != col("original")) & (
        length("body") >= min_revisit_bytes
    )
    date = (captured_at or datetime.now(UTC)).astimezone(UTC)
    records = captures.join(originals, "payload_digest").select(
        when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        "record_id",
        lit(f"{date:%Y-%m-%dT%H:%M:%SZ}").alias("date"),
        "target_uri",
        "payload_digest",
        when(is_revisit, col("original")).alias("refers_to"),
        when(is_revisit, _IDENTICAL_PAYLOAD).alias("profile"),
        lit(_HTTP_RESPONSE).alias("content_type"),
        create_map(lit(PAGE_ID_HEADER), col("page_id").cast("string")).alias("headers"),
        concat(lit(_HTTP_HEAD), length("body")).cast("binary").alias("http_head"),
        when(~is_revisit, col("body")).alias("payload"),
    )
    spark = pages.sparkSession
    register_warc(spark)
    with session_settings(spark, step_settings(spark)):
        records.write.save(path, format="warc", mode="append", **options)


def read_pages(spark: SparkSession, path: str, **derived: Column) -> DataFrame:
    """Read archived pages as ``page_id``, ``url``, ``record_type``, ``refers_to`` and ``payload``.

    For a revisit record, ``payload`` and ``refers_to`` are the original response's payload and page
    id. Both are null if that response is not under ``path``. Any ``derived`` expressions over
    ``payload`` replace that column in the output, which avoids shuffling the payloads.
    """
    derived = derived or {"payload": col("payload")}

    def read_by_type(record_type: str, **options: Any) -> DataFrame:
        records = read_warc(spark, path, extra_headers=PAGE_ID_HEADER, **options)
        page_exprs = {"page_id": col("page_id").cast("long"), "url": col("target_uri")}
        return records.filter(col("record_type") == record_type).withColumns(page_exprs)

    page_columns = ["page_id", "url", "record_type"]
    content = struct("page_id", *[expr.alias(name) for name, expr in derived.items()])
    responses = read_by_type("response").select(
        *page_columns, "record_id", content.alias("content")
    )
    responses = materialize(responses)
    originals = responses.select("record_id", "content").dropDuplicates(["record_id"])
    join_key = col("refers_to").alias("record_id")
    revisits = read_by_type("revisit", payloads=False).select(*page_columns, join_key)
    return responses.unionByName(revisits.join(originals, "record_id", "left")).select(
        *page_columns,
        when(col("record_type") == "revisit", col("content.page_id")).alias(
            "refers_to"
        ),
        *[col("content")[name].alias(name) for name in derived],
    )


def _record_id(*key_columns: str) -> Column:
    """Build a deterministic, name-based UUID so record references stay valid on task retries."""
    hex_digest = md5(to_json(struct(*key_columns)))
    pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return regexp_replace(hex_digest, pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")
