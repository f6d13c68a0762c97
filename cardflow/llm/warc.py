"""Write web captures as WARC archives with Spark and read them back as one row per capture.

A capture has a response record, or a revisit record where an equal payload is stored elsewhere,
plus a request and a metadata record that name it in WARC-Concurrent-To. Records may lie anywhere
in the archives; reading joins them through that header.

Record ids are unique across archives, so any number of them can be read together.

Spark's text writer and reader move the records, so archives can lie in any store that Spark
reaches, and lost tasks are repeated as for any other table.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardflow.operators.joins import sized_broadcast

VERSION = "WARC/1.0\r\n"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"
LEAST_REVISITED = 1000  # bytes; smaller payloads are always stored
RECORD = ("type string, record_id string, concurrent_to string, refers_to string, target_uri string, date string, "
          "payload_bytes long, payload_digest string, payload binary, fields map<string,string>")
SCHEMA = pa.schema([("type", pa.string()), ("record_id", pa.string()), ("concurrent_to", pa.string()), ("refers_to", pa.string()),
                    ("target_uri", pa.string()), ("date", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                    ("payload", pa.binary()), ("fields", pa.map_(pa.string(), pa.string()))])


def _record(kind: str, headers: dict[str, Column], block: Column) -> Column:
    """A record's text without its last line end, which the writer adds."""
    lines = [F.lit(f"{VERSION}WARC-Type: {kind}\r\n")]
    lines += [F.when(value.isNotNull(), F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))).otherwise("") for name, value in headers.items()]
    return F.concat(*lines, F.lit("Content-Length: "), F.octet_length(block).cast("string"), F.lit("\r\n\r\n"), block, F.lit("\r\n"))


def write_archives(captures: DataFrame, path: str) -> None:
    """Store captures (key, url, payload and, if there is one, the timestamp ``time``) as gzipped WARC files in the new folder ``path``.

    Among captures with equal payloads of at least ``LEAST_REVISITED`` bytes, those with the largest
    key keep the payload and the others become revisits of it, whose metadata record tells that key.
    Null payloads are empty, and captures without a time get that of the call. Repeated rows are
    all stored; those that keep a payload others revisit are one record, repeated under one id.
    """
    archive = uuid.uuid4().hex
    now = F.lit(datetime.now(timezone.utc))
    time = F.coalesce(F.col("time").cast("timestamp"), now) if "time" in captures.columns else now
    rows = captures.select(
        "key", F.monotonically_increasing_id().cast("string").alias("row"),
        F.date_format(F.to_utc_timestamp(time, F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("date"),
        F.regexp_replace("url", r"[\r\n]", " ").alias("url"), F.coalesce("payload", F.lit("")).alias("payload"))
    rows = rows.withColumns({"digest": F.sha1(F.col("payload").cast("binary")), "size": F.octet_length("payload")})
    holders = (captures.select("key", F.coalesce("payload", F.lit("")).alias("payload")).where(F.octet_length("payload") >= LEAST_REVISITED)
               .groupBy(F.sha1(F.col("payload").cast("binary")).alias("digest"))
               .agg(F.max("key").alias("holder"), F.count("*").alias("times")).where("times > 1").drop("times"))
    rows = rows.join(sized_broadcast(holders), "digest", "left")
    shared, holds = F.col("holder").isNotNull(), F.col("key").eqNullSafe(F.col("holder"))

    def record_id(part: str, name: Column) -> Column:
        digits = F.md5(F.concat(F.lit(f"{archive} {part} "), name))
        return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(digits, "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-"), F.lit(">"))

    # A payload that others revisit names its record, so that they can tell its id.
    name = F.when(shared & holds, F.col("digest")).otherwise(F.col("row"))
    identity = record_id("capture", name)
    common = {"WARC-Date": F.col("date"), "WARC-Target-URI": F.col("url")}
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("size").cast("string"), F.lit("\r\n\r\n"))
    answer = {"WARC-Record-ID": identity, **common, "WARC-Payload-Digest": F.concat(F.lit("sha1:"), F.col("digest")),
              "Content-Type": F.lit("application/http; msgtype=response")}
    stored = _record("response", answer, F.concat(http, "payload"))
    revisit = _record("revisit", {**answer, "WARC-Refers-To": record_id("capture", F.col("digest")), "WARC-Profile": F.lit(SAME_PAYLOAD)}, http)

    def beside(part: str, content: str, block: Column) -> Column:
        return _record(part, {"WARC-Record-ID": record_id(part, name), "WARC-Concurrent-To": identity, **common, "Content-Type": F.lit(content)}, block)

    request = beside("request", "application/http; msgtype=request", F.lit("GET / HTTP/1.1\r\n\r\n"))
    field = lambda title, value: F.concat(F.lit(f"{title}: "), F.coalesce(value.cast("string"), F.lit("")), F.lit("\r\n"))
    metadata = beside("metadata", "application/warc-fields", F.concat(
        field("key", F.col("key")), F.when(shared & ~holds, field("revisited-key", F.col("holder"))).otherwise("")))
    (rows.select(F.explode(F.array(request, F.when(shared & ~holds, revisit).otherwise(stored), metadata)).alias("value"))
     .write.option("lineSep", "\r\n").option("compression", "gzip").text(path))


def _parsed(head: bytes, block: bytes) -> dict:
    headers = dict(line.split(": ", 1) for line in head.decode("utf-8", "replace").split("\r\n") if ": " in line)
    kind, fields, payload = headers.get("WARC-Type"), {}, block
    size = len(block)
    if kind in ("response", "revisit"):
        http, _, payload = block.partition(b"\r\n\r\n")
        told = re.search(rb"(?im)^content-length:\s*(\d+)", http)
        size = int(told[1]) if told and kind == "revisit" else len(payload)
    elif kind == "metadata":
        fields = dict(line.split(": ", 1) for line in block.decode("utf-8", "replace").split("\r\n") if ": " in line)
    digest = headers.get("WARC-Payload-Digest", "").removeprefix("sha1:") if kind == "revisit" else hashlib.sha1(payload).hexdigest()
    return {"type": kind, "record_id": headers.get("WARC-Record-ID"), "concurrent_to": headers.get("WARC-Concurrent-To"),
            "refers_to": headers.get("WARC-Refers-To"), "target_uri": headers.get("WARC-Target-URI"), "date": headers.get("WARC-Date"), "payload_bytes": size,
            "payload_digest": digest, "payload": payload, "fields": list(fields.items())}


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Records from text between version lines. Content-Length tells whether such a line was part of a block."""
    version = VERSION.encode()
    head, parts, missing = b"", [], 0
    for batch in batches:
        for value in batch.column(0):
            piece = value.as_py() or b""
            if missing > 0:
                piece = version + piece
            else:
                head, _, piece = piece.partition(b"\r\n\r\n")
                length = re.search(rb"(?im)^content-length:\s*(\d+)", head)
                if not length:
                    continue
                parts, missing = [], int(length[1])
            parts.append(piece[:missing])
            missing -= len(piece)
            if missing <= 0:
                yield _parsed(head, b"".join(parts))
                missing = 0


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """All records of gzipped WARC files. Each file is read by one task, as gzip cannot be split."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for record in _records(batches):
            held.append(record)
            size += len(record["payload"])
            if size >= 1 << 23 or len(held) >= 4096:
                yield pa.RecordBatch.from_pylist(held, SCHEMA)
                held, size = [], 0
        yield pa.RecordBatch.from_pylist(held, SCHEMA)

    text = spark.read.option("lineSep", VERSION).text(path).select(F.col("value").cast("binary").alias("value"))
    return text.mapInArrow(run, RECORD)


def assembled(records: DataFrame) -> DataFrame:
    """One row per capture: the structs ``response``, ``request`` and ``metadata``.

    ``response`` holds the response or revisit record. A capture without request or metadata
    has null there; requests and metadata of captures that aren't in the archives are left out.
    The archives are read once: all records of a capture meet in one window, where longer groups
    (a capture's row repeated many times) go to disk.
    """
    capture = Window.partitionBy(F.coalesce("concurrent_to", "record_id"))
    fields = F.struct("record_id", "target_uri", "payload", "fields")
    beside = {kind: F.min_by(F.when(F.col("type") == kind, fields), F.when(F.col("type") == kind, F.col("record_id"))).over(capture)
              for kind in ("request", "metadata")}
    answer = F.struct(*[c for c in SCHEMA.names if c not in ("concurrent_to", "fields")]).alias("response")
    return records.withColumns(beside).where(F.col("type").isin("response", "revisit")).select(answer, "request", "metadata")
