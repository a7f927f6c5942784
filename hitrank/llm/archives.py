"""Converts legacy ARC archives to WARC, and writes and reads WARC archives.

An ARC record is a line of fields, whose number depends on the archive's
version, and as many bytes as its last field declares.  WARC also wants an
identifier, a type and a digest, which are made from what the record holds.
Of records with the same payload, one keeps it and the others refer to it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Fields after the URL in a record line, by version of the archive.
FIELDS = {
    1: ("ip", "date", "type", "length"),
    2: ("ip", "date", "type", "status", "checksum", "location", "offset", "filename", "length"),
}

#: Payloads of fewer bytes are always kept: a reference would save nothing.
LEAST_SHARED = 1000

#: Most records of one archive file, which bounds what a reader holds at once.
RECORDS_PER_FILE = 5000

RECORD_SCHEMA = (
    "record_id string, type string, target string, ip string, date string, content_type string, "
    "http_headers binary, payload binary, payload_digest string, refers_to string"
)
_COLUMNS = [field.split()[0] for field in RECORD_SCHEMA.split(", ")]
_ARROW = pa.schema([(n, pa.binary() if n in ("http_headers", "payload") else pa.string()) for n in _COLUMNS])


def parse_arc(name: str, content: bytes) -> Iterator[dict]:
    """The records of one ARC archive as WARC fields, in order.

    A line that is no record line of the archive's version is skipped, and a
    record cut off by the end of the archive keeps the bytes that are left.
    """
    version = re.match(rb"filedesc:[^\n]*\n(\d+) ", content)
    fields = FIELDS.get(int(version[1]) if version else 1, FIELDS[1])
    at = 0
    while at < len(content):
        end = content.find(b"\n", at)
        end = len(content) if end < 0 else end
        parts = content[at:end].decode("utf-8", "replace").rsplit(" ", len(fields))
        found = dict(zip(fields, parts[1:]))
        if len(parts) <= len(fields) or not found["length"].isdigit() or not re.fullmatch(r"\d{14}", found["date"]):
            at = end + 1
            continue
        start, at_record = end + 1, at
        body = content[start : start + int(found["length"])]
        at = start + int(found["length"]) + 1
        if parts[0].startswith("filedesc:"):
            continue
        is_http = body.startswith(b"HTTP/")
        headers, blank, payload = body.partition(b"\r\n\r\n") if is_http else (b"", b"", body)
        d = found["date"]
        yield {
            "record_id": f"urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{name}#{at_record}')}",
            "type": "response" if is_http else "resource",
            "target": parts[0],
            "ip": found["ip"],
            "date": f"{d[:4]}-{d[4:6]}-{d[6:8]}T{d[8:10]}:{d[10:12]}:{d[12:]}Z",
            "content_type": "application/http; msgtype=response" if is_http else found["type"],
            "http_headers": headers + blank,
            "payload": payload,
            "payload_digest": hashlib.sha1(payload).hexdigest(),
            "refers_to": None,
        }


def _in_batches(records: Iterable[dict], limit: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    rows, size = [], 0
    for record in records:
        rows.append(record)
        size += len(record["payload"] or b"") + 500
        if size > limit:
            yield pa.RecordBatch.from_pylist(rows, _ARROW)
            rows, size = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows, _ARROW)


def arc_records(archives: DataFrame) -> DataFrame:
    """The records of ARC archives given as rows of ``name`` and ``content``; null contents have none."""

    def convert(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _in_batches(
            record
            for batch in batches
            for name, content in zip(batch.column("name"), batch.column("content"))
            for record in parse_arc(name.as_py() or "", content.as_py() or b"")
        )

    return archives.select("name", "content").mapInArrow(convert, RECORD_SCHEMA)


def share_payloads(records: DataFrame, order: str) -> DataFrame:
    """Turn responses with a repeated payload into revisits of the one with the greatest ``order``.

    ``order`` names an extra column of ``records`` with different values.
    """
    large = records.where((F.col("type") == "response") & (F.length("payload") >= LEAST_SHARED))
    # Only a digest's greatest order and its record are gathered, never payloads.
    shared = large.groupBy("payload_digest").agg(
        F.max(order).alias("_first"), F.max_by("record_id", order).alias("_kept"), F.count("*").alias("_n")
    ).where("_n > 1").withColumnRenamed("payload_digest", "_digest")
    joined = records.join(shared, (F.col("payload_digest") == F.col("_digest")) & (F.col("type") == "response"), "left")
    refers = F.col("_first").isNotNull() & (F.col(order) != F.col("_first"))
    return joined.withColumns({
        "refers_to": F.when(refers, F.col("_kept")),
        "type": F.when(refers, "revisit").otherwise(F.col("type")),
        "payload": F.when(~refers, F.col("payload")),
    }).select(*_COLUMNS)


def warc_bytes(record: dict) -> bytes:
    """One record in the WARC format."""
    block = (record["http_headers"] or b"") + (record["payload"] or b"")
    digest = base64.b32encode(bytes.fromhex(record["payload_digest"])).decode()
    lines = [
        "WARC/1.1", f"WARC-Type: {record['type']}", f"WARC-Record-ID: <{record['record_id']}>", f"WARC-Date: {record['date']}",
        f"WARC-Target-URI: {record['target']}", f"WARC-IP-Address: {record['ip']}", f"WARC-Payload-Digest: sha1:{digest}",
        f"Content-Type: {record['content_type']}", f"Content-Length: {len(block)}",
    ]
    if record["refers_to"]:
        lines += [f"WARC-Refers-To: <{record['refers_to']}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_warc(records: DataFrame, folder: str) -> None:
    """Write ``records`` as compressed WARC archives to a new folder."""

    def render(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # The text writer ends each value with the line feed that ends a record.
            yield pa.RecordBatch.from_arrays([pa.array([warc_bytes(r)[:-1] for r in batch.to_pylist()], pa.binary())], ["record"])

    rendered = records.mapInArrow(render, "record binary").select(F.col("record").cast("string"))
    rendered.write.option("compression", "gzip").option("maxRecordsPerFile", RECORDS_PER_FILE).text(folder)


def parse_warc(content: bytes) -> Iterator[dict]:
    """The records of one WARC archive; bytes between records are skipped."""
    at = content.find(b"WARC/1.")
    while at >= 0:
        end = content.find(b"\r\n\r\n", at)
        lines = content[at:end].decode("utf-8", "replace").split("\r\n")[1:]
        fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
        length = int(fields["content-length"])
        block = content[end + 4 : end + 4 + length]
        headers, blank, payload = block.partition(b"\r\n\r\n") if "http" in fields["content-type"] else (b"", b"", block)
        is_revisit = fields["warc-type"] == "revisit"
        yield {
            "record_id": fields["warc-record-id"].strip("<>"),
            "type": fields["warc-type"],
            "target": fields.get("warc-target-uri"),
            "ip": fields.get("warc-ip-address"),
            "date": fields.get("warc-date"),
            "content_type": fields["content-type"],
            "http_headers": headers + blank,
            "payload": None if is_revisit else payload,
            "payload_digest": base64.b32decode(fields["warc-payload-digest"].removeprefix("sha1:")).hex() if is_revisit else hashlib.sha1(payload).hexdigest(),
            "refers_to": fields["warc-refers-to"].strip("<>") if "warc-refers-to" in fields else None,
        }
        at = content.find(b"WARC/1.", end + 4 + length)


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """The records of the archives that ``write_warc`` wrote; revisits have no payload of their own."""

    def parse(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _in_batches(r for batch in batches for c in batch.column("content") for r in parse_warc(gzip.decompress(c.as_py())))

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(folder)
    return files.select("content").mapInArrow(parse, RECORD_SCHEMA)
