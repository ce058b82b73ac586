"""Web archives: pages written as WARC records, and archives read back as captures.

A capture is a transaction of three records: the request, the response and
the crawler's metadata.  Request and metadata name the response in their
WARC-Concurrent-To field, by which the reader joins them again into one
nested row.  A response whose payload an earlier page has had is a revisit
record, which names that page's response and leaves the payload out.

Records are text with a fixed ending, so Spark's own text source writes and
reads the archives: in parallel, as a stream, and on any file system.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow.llm import tables

#: What ends a record and a header.
END = "\r\n\r\n"
#: Where a record starts.  Only one character of the ending belongs to it: a separator that repeats its own
#: beginning, as the whole ending does, is overlooked where the reader's buffer happens to end inside it.
START = "\nWARC/1."
#: Shorter payloads are always stored, as a revisit record would save nothing.
SHORTEST_REVISIT = 100


def _line(name: str, value: Column) -> Column:
    """A header line, or nothing where the value is null."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))


def _record(kind: Column | str, name: Column, content: str, block: Column, *fields: Column) -> Column:
    return F.concat(
        F.lit("WARC/1.1\r\n"), _line("WARC-Type", F.lit(kind) if isinstance(kind, str) else kind),
        _line("WARC-Record-ID", name), *fields, _line("Content-Type", F.lit(content)),
        _line("Content-Length", F.octet_length(block).cast("string")), F.lit("\r\n"), block)


def _name(*parts: Column) -> Column:
    """The identifier of the record that these values describe."""
    code = F.md5(F.to_json(F.struct(*[p.cast("string") for p in parts])))
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *[
        F.substring(code, start, length) for start, length in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]), F.lit(">"))


def write(pages: DataFrame, folder: str, written: datetime | None = None) -> None:
    """Archive ``page_id, url, html`` as compressed WARC files in a new folder.

    Of pages with equal payloads of at least ``SHORTEST_REVISIT`` bytes, the
    one with the smallest ``page_id`` (then ``url``, nulls last) is stored,
    and the others revisit it; rows that repeat both are stored as well.  A
    null ``html`` is an empty payload.  Line breaks in a url are written as
    %0D and %0A.  ``written`` is the records' date, now by default.
    """
    url = F.regexp_replace(F.regexp_replace(pages["url"], "\r", "%0D"), "\n", "%0A")
    rows = pages.select(pages["page_id"].alias("id"), url.alias("url"), F.coalesce(pages["html"], F.lit("")).alias("payload")) \
        .withColumn("size", F.octet_length("payload")).withColumn("digest", F.sha2("payload", 256)) \
        .withColumn("place", F.struct(F.col("id").isNull().alias("unnamed"), F.col("id"), F.col("url").isNull().alias("bare"),
                                      F.col("url")))
    stored = rows.where(F.col("size") >= SHORTEST_REVISIT).groupBy(F.col("digest").alias("same")) \
        .agg(F.min("place").alias("first"), F.count("*").alias("copies")).where("copies > 1")
    rows = rows.join(stored, rows["digest"] == stored["same"], "left") \
        .withColumn("again", F.coalesce(~F.col("place").eqNullSafe(F.col("first")) & F.col("same").isNotNull(), F.lit(False)))
    date = _line("WARC-Date", F.lit((written or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")))
    target, response = _line("WARC-Target-URI", F.col("url")), _name(F.col("id"), F.col("url"), F.col("digest"))
    together = _line("WARC-Concurrent-To", response)
    headers = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                       F.col("size").cast("string"), F.lit(END))
    earlier = F.when(F.col("again"), _name(F.col("first.id"), F.col("first.url"), F.col("digest")))
    records = F.array(
        _record("request", _name(response, F.lit("request")), "application/http;msgtype=request", F.concat(
            F.lit("GET "), F.coalesce("url", F.lit("/")), F.lit(" HTTP/1.1" + END)), date, target, together),
        _record(F.when(F.col("again"), "revisit").otherwise("response"), response, "application/http;msgtype=response",
                F.when(F.col("again"), headers).otherwise(F.concat(headers, "payload")), date, target,
                _line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")), _line("WARC-Refers-To", earlier),
                _line("WARC-Profile", F.when(F.col("again"), F.lit(
                    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")))),
        _record("metadata", _name(response, F.lit("metadata")), "application/warc-fields", F.concat(
            _line("page", F.col("id").cast("string")),
            _line("same-as-page", F.when(F.col("again"), F.col("first.id").cast("string")))), date, target, together))
    rows.select(F.explode(records).alias("value")).write.option("lineSep", END).option("compression", "gzip").text(folder)


def _field(text: str, name: str) -> Column:
    """The value of a header line, or null."""
    return F.nullif(F.regexp_extract(text, rf"(?im)^{name}:[ \t]*(.*?)[ \t]*$", 1), F.lit(""))


def _split(lines: DataFrame) -> DataFrame:
    """Header and block of each text between two record starts, and the block's declared length."""
    return lines.withColumn("header", F.substring_index("value", END, 1)) \
        .withColumn("length", _field("header", "Content-Length").cast("long")) \
        .withColumn("present", F.octet_length("value") - F.octet_length("header") - len(END))


def _whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the parts of records whose own text holds what otherwise separates records."""
    def out(record: list[bytes]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([START.encode().join(record)]).cast(pa.string(), safe=False)],
                                          names=["value"])

    rows = (row for batch in batches for row in batch.to_pylist())
    for _, own in groupby(rows, itemgetter("file")):
        record, missing = [], 0
        for row in own:
            if missing > 0:
                record.append(row["text"])
                missing -= len(START) + len(row["text"])
                continue
            if record:
                yield out(record)
            record, missing = [row["text"]], (row["length"] or 0) - row["present"]
        if record:
            yield out(record)


def records(spark: SparkSession, folder: str) -> DataFrame:
    """All records of the archives: ``header, content``, the content cut to its declared length.

    A file in which some record quotes a record start is put right in order,
    as one stream; all others are read as they are.
    """
    lines = _split(spark.read.option("lineSep", START).text(folder).select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"),
        F.monotonically_increasing_id().alias("place")))
    quoting = tables.saved(lines.where("present < length").select("file").distinct(), "quoting-archives")
    if quoting.limit(1).count():
        mended = lines.join(quoting, "file", "left_semi") \
            .select("file", "start", "place", "length", "present", F.col("value").cast("binary").alias("text")) \
            .repartition("file").sortWithinPartitions("file", "start", "place").mapInArrow(_whole, "value string")
        lines = _split(lines.join(quoting, "file", "left_anti").select("value").union(mended))
    return lines.where("length IS NOT NULL").select("header", F.expr(
        f"substring(cast(value AS binary), octet_length(header) + {len(END) + 1}, int(length))").alias("content"))


def captures(spark: SparkSession, folder: str) -> DataFrame:
    """One nested row per response or revisit record: ``id, url, response, requests, metadata``.

    ``response`` holds ``type, payload, payload_bytes, payload_digest`` and
    ``refers_to``.  The payload of a revisit is null; its size and digest are
    those that its headers give.  Requests and metadata are the different
    records that name the response; there may be none.
    """
    found = records(spark, folder).select(
        "content", F.lower(_field("header", "WARC-Type")).alias("type"), _field("header", "WARC-Record-ID").alias("id"),
        _field("header", "WARC-Concurrent-To").alias("with"), _field("header", "WARC-Target-URI").alias("url"),
        _field("header", "WARC-Refers-To").alias("refers_to"),
        F.substring_index(_field("header", "WARC-Payload-Digest"), ":", -1).alias("stated"))
    body = found.where(F.col("type").isin("response", "revisit")) \
        .withColumn("http", F.substring_index(F.col("content").cast("string"), END, 1)) \
        .withColumn("payload", F.when(F.col("type") == "response", F.expr(
            f"substring(content, octet_length(http) + {len(END) + 1})")))
    body = body.select("id", "url", F.struct(
        "type", "payload", F.coalesce(F.octet_length("payload"), _field("http", "Content-Length").cast("int")).cast("long")
        .alias("payload_bytes"), F.coalesce(F.sha2("payload", 256), "stated").alias("payload_digest"), "refers_to",
    ).alias("response"))
    beside = found.where(F.col("type").isin("request", "metadata")).withColumn("text", F.col("content").cast("string")) \
        .groupBy(F.col("with").alias("id")).agg(*[
            F.collect_set(F.when(F.col("type") == kind, F.col("text"))).alias(name)
            for kind, name in (("request", "requests"), ("metadata", "metadata"))])
    return body.join(beside, "id", "left")


def page_captures(spark: SparkSession, folder: str) -> DataFrame:
    """The captures of archives that ``write`` made, with ``page_id`` and, for revisits, that of the stored page."""
    note = F.col("metadata")[0]
    return captures(spark, folder).withColumn("note", note) \
        .select(_field("note", "page").cast("long").alias("page_id"), "url", "response", "requests",
                _field("note", "same-as-page").cast("long").alias("refers_to"))
