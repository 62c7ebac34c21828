"""Web archives (WARC 1.1): writing captures, and putting their records together again.

A capture is written as a request, a response and a metadata record, which name each
other by ``WARC-Concurrent-To``. A page whose payload is the same as another's is
written as a revisit, without the payload.

Archives are compressed as whole files. A reader therefore gets each file in one
piece and in order, and cuts it into records by their declared lengths.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

END = "\r\n\r\n"
#: Repeated payloads up to this number are sent to every task (some 50 bytes each); more are joined by a shuffle.
BROADCAST_ROWS = 500_000
RECORD = ("record_id string, type string, concurrent_to string, target_uri string, date string, payload_digest string, "
          "payload_bytes long, payload binary, fields map<string,string>")


def payload_digest(payload: Column) -> Column:
    """SHA-1 of a binary column in base 32, as archives give it.

    Five hexadecimal digits make four of base 32; Spark writes those as 0 to 9 and A to V.
    """
    digits = F.sha1(payload)
    groups = [F.lpad(F.conv(F.substring(digits, at, 5), 16, 32), 4, "0") for at in range(1, 41, 5)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _record(kind: Column, headers: list[tuple[str, Column]], block: Column) -> Column:
    """A record's text up to the end of its block; headers with a null value are left out."""
    lines = [F.concat(F.lit("WARC-Type: "), kind), *[F.concat(F.lit(f"{name}: "), value) for name, value in headers],
             F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string"))]
    return F.concat(F.lit("WARC/1.1\r\n"), F.concat_ws("\r\n", *lines), F.lit(END), block)


def _urn(name: str) -> Column:
    return F.concat(F.lit("<urn:uuid:"), F.col(name), F.lit(">"))


def write_archives(captures: DataFrame, folder: str, revisit_from: int = 0) -> None:
    """Writes archives of captured pages into a new folder.

    Takes ``capture_id`` (a number), ``url`` and ``html``; other columns are ignored and a null ``html`` is
    empty. Of pages with equal payloads of at least ``revisit_from`` bytes, the one with the
    greatest ``capture_id`` is written as a response and the others as revisits. Rows
    that share both ``capture_id`` and payload are alike in this, so that if one is a
    response, all are. A null ``url`` or ``capture_id`` is left out of the records.

    Payloads are written where they lie: only the digests of repeated ones are joined,
    by broadcast up to ``BROADCAST_ROWS`` of them.
    """
    html = F.coalesce("html", F.lit(""))
    pages = captures.select("capture_id", F.regexp_replace(F.regexp_replace("url", "\r", "%0D"), "\n", "%0A").alias("url"),
                            html.alias("html"), payload_digest(html.cast("binary")).alias("digest"), F.octet_length(html).alias("bytes"))
    repeated = (pages.where(F.col("bytes") >= revisit_from).groupBy("digest")
                .agg(F.max("capture_id").alias("newest"), F.count("*").alias("pages")).where("pages > 1").drop("pages"))
    few = repeated.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS
    known = pages.join(F.broadcast(repeated) if few else repeated, "digest", "left")
    date = F.lit(datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ"))
    # One draw of names per page, taken before the page becomes three records.
    named = known.select("*", F.uuid().alias("page_name"), F.uuid().alias("request_name"), F.uuid().alias("notes_name"),
                         (F.col("newest").isNotNull() & (F.col("capture_id").isNull() | (F.col("capture_id") < F.col("newest")))).alias("again"))
    target, page = ("WARC-Target-URI", F.col("url")), ("WARC-Concurrent-To", _urn("page_name"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("bytes").cast("string"), F.lit(END))
    profile = F.when(F.col("again"), F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))
    response = _record(F.when(F.col("again"), "revisit").otherwise("response"), [
        ("WARC-Record-ID", _urn("page_name")), ("WARC-Date", date), target, ("WARC-Profile", profile),
        ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))), ("Content-Type", F.lit("application/http; msgtype=response"))],
        F.when(F.col("again"), http).otherwise(F.concat(http, F.col("html"))))
    request = _record(F.lit("request"), [
        ("WARC-Record-ID", _urn("request_name")), ("WARC-Date", date), target, page, ("Content-Type", F.lit("application/http; msgtype=request"))],
        F.concat(F.lit("GET "), F.coalesce("url", F.lit("/")), F.lit(f" HTTP/1.1{END}")))
    notes = _record(F.lit("metadata"), [
        ("WARC-Record-ID", _urn("notes_name")), ("WARC-Date", date), target, page, ("Content-Type", F.lit("application/warc-fields"))],
        F.coalesce(F.concat(F.lit("capture-id: "), F.col("capture_id").cast("string"), F.lit("\r\n")), F.lit("")))
    (named.select(F.explode(F.array(request, response, notes)).alias("value"))
     .write.option("lineSep", END).option("compression", "gzip").text(folder))


def _headers(lines: bytes) -> dict[str, str]:
    """Named fields, one to a line, by lower-case name."""
    pairs = (line.split(":", 1) for line in lines.decode("utf-8", "replace").split("\r\n") if ":" in line)
    return {name.strip().lower(): value.strip() for name, value in pairs}


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _as_row(head: dict[str, str], block: bytes) -> dict:
    """One record's columns. A revisit's digest and length are those that it declares for the payload it refers to."""
    kind, payload, fields = head.get("warc-type"), block, {}
    digest = size = None
    if head.get("content-type", "").startswith("application/http"):
        http, _, payload = block.partition(END.encode())
        fields = _headers(http)
    elif head.get("content-type") == "application/warc-fields":
        fields = _headers(block)
    if kind == "revisit":
        digest, size = head.get("warc-payload-digest", "").removeprefix("sha1:") or None, fields.get("content-length")
        payload, size = None, int(size) if size and size.isdigit() else None
    elif kind == "response":
        digest, size = _digest(payload), len(payload)
    return {"record_id": head.get("warc-record-id"), "type": kind, "concurrent_to": head.get("warc-concurrent-to"),
            "target_uri": head.get("warc-target-uri"), "date": head.get("warc-date"), "payload_digest": digest,
            "payload_bytes": size, "payload": payload, "fields": list(fields.items())}


def records_of(lines: Iterator[bytes | None]) -> Iterator[dict]:
    """Records of one or more archives, given line by line without the line feeds.

    Lengths decide where a record ends, so a payload may hold anything, also what looks
    like a record. What stands between records is skipped; a record cut short is left out.
    """
    head: list[bytes] | None = None
    for line in lines:
        if head is None:
            head = [] if line.startswith(b"WARC/") else None
        elif line.rstrip(b"\r"):
            head.append(line.rstrip(b"\r"))
        else:
            fields = _headers(b"\r\n".join(head))
            left, block = int(fields.get("content-length", 0)), []
            while left > 0:
                piece = next(lines, None)
                if piece is None:
                    return
                block.append((piece + b"\n")[:left])
                left -= len(piece) + 1
            yield _as_row(fields, b"".join(block))
            head = None


def _read_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("record_id", pa.string()), ("type", pa.string()), ("concurrent_to", pa.string()), ("target_uri", pa.string()),
                        ("date", pa.string()), ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary()),
                        ("fields", pa.map_(pa.string(), pa.string()))])
    rows, size = [], 0
    for row in records_of(line for batch in batches for line in batch.column(0).to_pylist()):
        rows.append(row)
        size += len(row["payload"] or b"")
        if size > 16_000_000 or len(rows) == 5000:
            yield pa.RecordBatch.from_pylist(rows, schema)
            rows, size = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """All records of the gzip-compressed archives in a folder.

    Returns ``record_id``, ``type``, ``concurrent_to``, ``target_uri``, ``date``, ``payload`` (without the HTTP
    header), its ``payload_bytes`` and ``payload_digest``, measured anew for responses, and ``fields``: the
    HTTP header or the content of a metadata record.
    """
    lines = spark.read.option("lineSep", "\n").text(folder)
    return lines.select(F.col("value").cast("binary")).mapInArrow(_read_records, RECORD)


def transactions(records: DataFrame) -> DataFrame:
    """One row per capture, with its records nested.

    Every response or revisit is joined with the request and the metadata record that are
    concurrent to it. Returns ``record_id``, ``type``, ``target_uri``, ``date``, ``payload``, ``payload_bytes``,
    ``payload_digest``, ``response`` (HTTP header), ``request`` (HTTP header and record id) and ``metadata``
    (its fields and record id). What a capture lacks is null; requests and metadata of no
    capture are left out. Should several requests name one capture, the one with the
    smallest record id counts, and so for metadata.
    """
    def beside(kind: str) -> DataFrame:
        found = F.struct("record_id", "fields")
        return (records.where((F.col("type") == kind) & F.col("concurrent_to").isNotNull()).groupBy(F.col("concurrent_to").alias("record_id"))
                .agg(F.min_by(found, "record_id").alias(kind)))

    pages = records.where(F.col("type").isin("response", "revisit"))
    return (pages.join(beside("request"), "record_id", "left").join(beside("metadata"), "record_id", "left")
            .select("record_id", "type", "target_uri", "date", "payload", "payload_bytes", "payload_digest",
                    F.col("fields").alias("response"), "request", "metadata"))


def with_originals(captures: DataFrame) -> DataFrame:
    """Adds ``refers_to``: for revisits, the greatest ``capture_id`` among the responses with their payload; else null."""
    originals = (captures.where("type = 'response'").groupBy("payload_digest").agg(F.max("capture_id").alias("original")))
    return (captures.join(originals, "payload_digest", "left")
            .withColumn("refers_to", F.when(F.col("type") == "revisit", F.col("original"))).drop("original"))
