"""Web pages as WARC archives in which every payload is kept once.

Only headers are compared: page ids are grouped by the digest of their payload, the
first page of a group is written as a response, and the others as revisits that
refer to it and carry no payload. Pages themselves are never gathered by payload. Records get fresh headers. Archives are plain
WARC 1.1 files written by Spark, so a lost task's file is written anew.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.storage import stored

#: Records in a file at most. A task reads a file whole, so it has to fit in memory.
ARCHIVE_RECORDS = 1_000

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def payload_digest(payload: Column) -> Column:
    """Base32 SHA-1 of a binary payload, from base 16 by way of base 32 in plain digits."""

    def digits(sha1: Column) -> Column:
        parts = (F.conv(F.substring(sha1, k, 5), 16, 32) for k in range(1, 40, 5))
        return F.concat(*(F.lpad(part, 4, "0") for part in parts))

    once = F.transform(F.array(F.sha1(payload)), digits)[0]
    return F.translate(once, "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def resolve_revisits(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """``pages`` (page_id, url, html) with payload_bytes, payload_digest and refers_to.

    Of pages with equal payloads of ``least_bytes`` or more, refers_to is the
    smallest page_id for the others, and null for itself, as it is for smaller
    payloads. A null html is an empty payload. A page without an id refers to
    the smallest id there is. Rows that repeat a page_id with its payload are all
    alike, so a repeated original is written as often as it is listed.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    headed = pages.withColumns({"payload_bytes": F.length(payload).cast("long"), "payload_digest": payload_digest(payload)})
    heads = stored(headed.select("page_id", "payload_bytes", "payload_digest").distinct(), "payload-heads")
    originals = heads.where(F.col("payload_bytes") >= least_bytes).groupBy("payload_digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    others = heads.join(originals, "payload_digest").where(~F.col("page_id").eqNullSafe(F.col("refers_to")))
    revisits = stored(others.select(F.col("page_id").alias("of"), F.col("payload_digest").alias("digest"), "refers_to"), "revisits")
    same = F.col("page_id").eqNullSafe(F.col("of")) & (F.col("payload_digest") == F.col("digest"))
    return headed.join(revisits, same, "left").drop("of", "digest")


def _record_id(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("")), F.lit(">"))


def write_archives(resolved: DataFrame, path: str) -> None:
    """Write the pages of :func:`resolve_revisits` as WARC files in the folder ``path``.

    A record ends with two empty lines, which is what separates the lines of
    Spark's text files here.
    """
    revisit = F.col("refers_to").isNotNull()
    uri = F.regexp_replace(F.coalesce("url", F.lit("about:blank")), r"[\x00-\x20\x7F]", "_")
    headers = {
        "WARC-Type": F.when(revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id(F.col("page_id")),
        "WARC-Date": F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'"),
        "WARC-Target-URI": uri,
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "payload_digest"),
        "WARC-Profile": F.when(revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": F.when(revisit, _record_id(F.col("refers_to"))),
        "Content-Type": F.lit("text/html; charset=utf-8"),
        "Content-Length": F.when(revisit, F.lit("0")).otherwise(F.col("payload_bytes").cast("string")),
    }
    lines = [F.lit("WARC/1.1"), *(F.concat(F.lit(f"{name}: "), value) for name, value in headers.items())]
    payload = F.when(revisit, "").otherwise(F.coalesce("html", F.lit("")))
    record = F.concat(F.array_join(F.array(*lines), "\r\n"), F.lit("\r\n\r\n"), payload)
    resolved.select(record.alias("value")).write.option("lineSep", "\r\n\r\n").option("maxRecordsPerFile", ARCHIVE_RECORDS).text(path)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of the WARC files in ``path``.

    Columns: page_id, record_type, url, payload (null for revisits),
    payload_bytes, payload_digest and refers_to. A revisit has the length of
    the response that it refers to.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                data = memoryview(content.as_buffer())
                rows = []
                for headers, payload in records(data):
                    rows.append(_row(headers, payload))
                    if len(rows) == 200:
                        yield pa.RecordBatch.from_pylist(rows, _ROW)
                        rows = []
                yield pa.RecordBatch.from_pylist(rows, _ROW)

    files = spark.read.format("binaryFile").load(path).select("content")
    found = files.mapInArrow(parse, "page_id long, record_type string, url string, payload binary, payload_digest string, refers_to long")
    return found.withColumn("payload_bytes", F.length("payload").cast("long"))


def with_revisit_lengths(records: DataFrame) -> DataFrame:
    """Header columns of ``records``, where a revisit has its response's payload_bytes."""
    heads = records.select("page_id", "record_type", "payload_digest", "refers_to", "payload_bytes")
    lengths = heads.where("record_type = 'response'").groupBy("payload_digest").agg(F.max("payload_bytes").alias("original_bytes"))
    revisits = heads.where("record_type = 'revisit'").join(lengths, "payload_digest", "left")
    resolved = revisits.withColumn("payload_bytes", F.col("original_bytes")).drop("original_bytes")
    return heads.where("record_type = 'response'").unionByName(resolved)


_ROW = pa.schema(
    [("page_id", pa.int64()), ("record_type", pa.string()), ("url", pa.string()), ("payload", pa.binary()), ("payload_digest", pa.string()), ("refers_to", pa.int64())]
)


def records(data: memoryview) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and payload of each record of a WARC file, by the lengths it states."""
    at = 0
    whole = bytes(data)
    while at < len(whole):
        end = whole.index(b"\r\n\r\n", at)
        first, *lines = whole[at:end].decode().split("\r\n")
        if not first.startswith("WARC/"):
            raise ValueError(f"no WARC record at byte {at}")
        headers = dict(line.split(": ", 1) for line in lines)
        begin, length = end + 4, int(headers["Content-Length"])
        yield headers, whole[begin : begin + length]
        at = begin + length + 4


def _page(record_id: str | None) -> int | None:
    number = (record_id or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def _row(headers: dict[str, str], payload: bytes) -> dict:
    revisit = headers["WARC-Type"] == "revisit"
    digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
    return {
        "page_id": _page(headers["WARC-Record-ID"]),
        "record_type": headers["WARC-Type"],
        "url": headers["WARC-Target-URI"],
        "payload": None if revisit else payload,
        "payload_digest": digest,
        "refers_to": _page(headers.get("WARC-Refers-To")),
    }
