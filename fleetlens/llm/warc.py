"""WARC archives of web pages that store equal payloads once, and their reading back."""

from __future__ import annotations

import gzip
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LEAST_SHARED_BYTES = 100
FILE_BYTES = 32_000_000

#: The end of a header block, and of a record.
BREAK = "\r\n\r\n"


def write_archive(pages: DataFrame, path: str) -> None:
    """One record per row of ``pages (page_id, url, html)`` in compressed WARC 1.1 files under ``path``.

    Payloads are the html in UTF-8, null as empty. Of records with equal payloads of at least 100 bytes, the one
    with the smallest page id is a response with the payload; the others are revisits that name it and
    have headers only. Smaller payloads are always stored. Line breaks in a url become blanks.
    """
    body = F.coalesce(F.col("html").cast("string"), F.lit(""))
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.coalesce(F.regexp_replace("url", r"[\r\n]+", " "), F.lit("")).alias("url"), body.alias("html"))
    rows = rows.withColumn("bytes", F.octet_length("html").cast("long")).withColumn("digest", F.sha2("html", 256))
    figures = rows.groupBy("digest").agg(F.min("page_id").alias("first_id"), F.count("*").alias("copies"), F.first("bytes").alias("size"))
    shared = figures.where((F.col("copies") > 1) & (F.col("size") >= LEAST_SHARED_BYTES)).select("digest", "first_id")
    rows = rows.join(shared, "digest", "left")
    revisit = F.col("first_id").isNotNull() & (F.col("first_id") != F.col("page_id"))
    header = lambda name, value: F.concat(F.lit(f"\r\n{name}: "), value)
    record = F.concat(
        F.lit("WARC/1.1"),
        header("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        header("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">"))),
        header("WARC-Target-URI", F.col("url")),
        header("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))),
        F.when(revisit, header("WARC-Refers-To", F.concat(F.lit("<urn:page:"), F.col("first_id").cast("string"), F.lit(">")))).otherwise(""),
        header("Content-Length", F.when(revisit, "0").otherwise(F.col("bytes").cast("string"))),
        F.lit(BREAK),
        F.when(revisit, "").otherwise(F.col("html")),
    )
    mean = pages.select(F.avg(F.octet_length(body))).first()[0] or 1
    per_file = max(1, int(FILE_BYTES / max(mean, 500)))
    rows.select(record.alias("value")).write.option("lineSep", BREAK).option("maxRecordsPerFile", per_file).option("compression", "gzip").text(path)


def _records(content: memoryview) -> Iterator[tuple[str, memoryview]]:
    """Header block and payload of each record of a file, by the lengths that the headers state."""
    at, data = 0, content.obj
    while at < len(content):
        end = data.index(BREAK.encode(), at)
        headers = bytes(content[at:end]).decode()
        length = int(headers.rpartition("\r\nContent-Length: ")[2].partition("\r\n")[0])
        start = end + len(BREAK)
        yield headers, content[start : start + length]
        at = start + length + len(BREAK)


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for content in batch.column("content"):
            headers, payloads, size = [], [], 0
            for header, payload in _records(memoryview(gzip.decompress(content.as_buffer()))):
                headers.append(header)
                payloads.append(payload.tobytes())
                size += len(payload)
                if size > 4_000_000:
                    yield pa.record_batch([pa.array(headers), pa.array(payloads, pa.binary())], names=["headers", "payload"])
                    headers, payloads, size = [], [], 0
            if headers:
                yield pa.record_batch([pa.array(headers), pa.array(payloads, pa.binary())], names=["headers", "payload"])


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """``(page_id, record_type, refers_to, stated_digest, headers, payload)`` per record, as stored."""
    files = spark.read.format("binaryFile").load(path).select("content")
    value = lambda name, pattern: F.regexp_extract("headers", rf"\r\n{name}: {pattern}", 1)
    return files.mapInArrow(_parse, "headers string, payload binary").select(
        F.expr(r"try_cast(regexp_extract(headers, '\r\nWARC-Record-ID: <urn:page:(-?[0-9]*)>', 1) AS bigint)").alias("page_id"),
        value("WARC-Type", "([a-z]+)").alias("record_type"),
        F.expr(r"try_cast(regexp_extract(headers, '\r\nWARC-Refers-To: <urn:page:(-?[0-9]+)>', 1) AS bigint)").alias("refers_to"),
        value("WARC-Payload-Digest", "sha256:([0-9a-f]+)").alias("stated_digest"),
        "headers", "payload",
    )


def restore(records: DataFrame, *payload_columns) -> DataFrame:
    """``records`` with columns computed from each one's full payload; those of revisits come from their responses.

    ``payload_columns`` are named expressions over ``payload``, such as the payload itself or its digest.
    """
    names = [c._jc.toString().rpartition(" AS ")[2] for c in payload_columns]
    kept = ["page_id", "record_type", "refers_to", "stated_digest", "headers"]
    responses = records.where("record_type = 'response'").select(*kept, *payload_columns)
    targets = records.where("record_type = 'response'").select(F.col("page_id").alias("refers_to"), F.col("stated_digest"), *payload_columns)
    revisits = records.where("record_type = 'revisit'").drop("payload").join(targets.dropDuplicates(["refers_to", "stated_digest"]), ["refers_to", "stated_digest"])
    return responses.unionByName(revisits.select(*kept, *names))
