"""WARC archives: writing captures as transactions and assembling them again.

A capture is up to three records: a request, a response (or a revisit that refers to an earlier equal
response) and metadata. Request and metadata name the response's record in WARC-Concurrent-To. Archives are
gzip files that Spark writes and reads, so they may lie in any store it reaches.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Payloads below this length are never stored as revisits.
LEAST_REVISIT_BYTES = 100
#: Records an archive file holds at most, so that a task reads it in bounded memory.
FILE_RECORDS = 5_000
#: Rows and payload bytes handed to Spark at a time.
BATCH_ROWS, BATCH_BYTES = 1000, 16_000_000
CRLF = "\r\n"

RECORD = ("record_type string, record_id string, concurrent_to string, refers_to string, target_uri string, date string, "
          "payload binary, payload_bytes long, payload_digest string, fields map<string, string>")

RECORD_ARROW = pa.schema([(name, {"binary": pa.binary(), "long": pa.int64(), "string": pa.string()}.get(kind, pa.map_(pa.string(), pa.string())))
                          for name, kind in (column.split(" ", 1) for column in RECORD.split(", ") if " " in column and not column.startswith("string>"))])


def _record(kind: str, record_id: Column, block: Column, headers: dict[str, Column]) -> Column:
    """A WARC record without its closing blank lines; headers that are null are left out."""
    lines = [F.concat(F.lit(f"{name}: "), value) for name, value in {**headers, "Content-Length": F.octet_length(block).cast("string")}.items()]
    return F.concat(F.concat_ws(CRLF, F.lit("WARC/1.1"), F.lit(f"WARC-Type: {kind}"), F.concat(F.lit("WARC-Record-ID: "), record_id), *lines), F.lit(CRLF * 2), block)


def write_captures(pages: DataFrame, path: str, id: str = "page_id", url: str = "url", html: str = "html",
                   date: str = "2024-01-01T00:00:00Z") -> None:
    """Write a transaction for every row of ``pages`` to gzip archives in folder ``path``.

    The payload is ``html`` in UTF-8; null counts as empty. Of rows with equal payloads of at least 100 bytes the one with the
    smallest id is a response, and the others are revisits of it, whose payload isn't stored again. Ids must be unique; a null
    id is written as ``null``. ``date`` is the capture time to record.
    """
    text = F.coalesce(F.col(html), F.lit(""))
    # Line breaks would end a header.
    uri = F.regexp_replace(F.col(url), r"[\x00-\x20\x7f]+", "%20")
    rows = pages.select(F.coalesce(F.col(id).cast("string"), F.lit("null")).alias("name"), F.col(id).alias("id"), uri.alias("uri"), text.alias("text"), F.sha2(text, 256).alias("digest"))
    firsts = (rows.where(F.octet_length("text") >= LEAST_REVISIT_BYTES).groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("n"))
              .where("n > 1").select(F.col("digest").alias("of"), "first"))
    rows = rows.join(firsts, F.col("digest") == F.col("of"), "left")
    revisit = F.coalesce(~F.col("id").eqNullSafe(F.col("first")) & F.col("first").isNotNull(), F.lit(False))
    record_id = lambda part, of="name": F.concat(F.lit("<urn:capture:"), F.col(of).cast("string"), F.lit(f":{part}>"))
    common = {"WARC-Date": F.lit(date), "WARC-Target-URI": F.col("uri")}
    beside = {**common, "WARC-Concurrent-To": record_id("response")}
    digest = {"WARC-Payload-Digest": F.concat(F.lit("sha256:"), "digest")}
    http = {"Content-Type": F.lit("application/http; msgtype=response")}
    head = F.lit(f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF * 2}")
    request = _record("request", record_id("request"), F.concat(F.lit("GET "), F.coalesce("uri", F.lit("/")), F.lit(f" HTTP/1.1{CRLF * 2}")),
                      {**beside, "Content-Type": F.lit("application/http; msgtype=request")})
    response = _record("response", record_id("response"), F.concat(head, "text"), {**common, **digest, **http})
    again = _record("revisit", record_id("response"), head,
                    {**common, **digest, **http, "WARC-Refers-To": record_id("response", "first"),
                     "WARC-Profile": F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")})
    metadata = _record("metadata", record_id("metadata"), F.concat(F.lit("payload-length: "), F.octet_length("text").cast("string"), F.lit(CRLF)),
                       {**beside, "Content-Type": F.lit("application/warc-fields")})
    records = F.array(request, F.when(revisit, again).otherwise(response), metadata)
    (rows.select(F.explode(records).alias("value")).write.option("lineSep", CRLF * 2).option("compression", "gzip")
     .option("maxRecordsPerFile", FILE_RECORDS).text(path))


def _headers(lines: bytes) -> dict[str, str]:
    """Header lines as a map with lower-case names; of repeated names the last counts."""
    pairs = (line.partition(":") for line in re.sub(r"\r?\n[ \t]+", " ", lines.decode("utf-8", "replace")).splitlines())
    return {name.strip().lower(): value.strip() for name, colon, value in pairs if colon}


def records_of(archive: io.BufferedIOBase) -> Iterator[dict]:
    """Read one record after the other from an unpacked archive; each is a dict of the ``RECORD`` columns.

    Payloads are the bodies of HTTP messages, and the whole block of other records. A record that is cut off ends the archive.
    """
    while line := archive.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not the start of a WARC record: {line[:80]!r}")
        lines = []
        while (line := archive.readline()).strip():
            lines.append(line)
        headers = _headers(b"".join(lines))
        block = archive.read(length := int(headers.get("content-length", 0)))
        if len(block) < length:
            return
        payload = block.partition(b"\r\n\r\n")[2] if headers.get("content-type", "").startswith("application/http") else block
        fields = _headers(block) if headers.get("content-type") == "application/warc-fields" else {}
        stored = headers.get("warc-type") != "revisit"
        yield {
            "record_type": headers.get("warc-type"), "record_id": headers.get("warc-record-id"), "concurrent_to": headers.get("warc-concurrent-to"),
            "refers_to": headers.get("warc-refers-to"), "target_uri": headers.get("warc-target-uri"), "date": headers.get("warc-date"),
            "payload": payload if stored else None, "payload_bytes": len(payload) if stored else None,
            "payload_digest": hashlib.sha256(payload).hexdigest() if stored else headers.get("warc-payload-digest", "").removeprefix("sha256:") or None,
            "fields": list(fields.items()),
        }


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the gzip or plain archives in a folder, as the ``RECORD`` columns.

    ``payload_digest`` is the SHA-256 of the payload as read, and for revisits the one they state.
    """
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                raw = io.BytesIO(content.as_buffer())
                archive = gzip.open(raw) if raw.getbuffer()[:2] == b"\x1f\x8b" else raw
                rows, size = [], 0
                for record in records_of(archive):
                    rows.append(record)
                    size += record["payload_bytes"] or 0
                    if size > BATCH_BYTES or len(rows) >= BATCH_ROWS:
                        yield pa.RecordBatch.from_pylist(rows, RECORD_ARROW)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, RECORD_ARROW)
    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(of, RECORD)


def assemble(records: DataFrame, payloads: bool = True) -> DataFrame:
    """Join the records of each transaction and return one nested row per capture.

    ``capture_id`` is the id of the response or revisit record; ``response`` holds its columns, and ``request`` and
    ``metadata`` those of the records concurrent to it, or null where there are none. Of several, the one with the smallest
    record id counts. Without ``payloads`` their bytes aren't moved. Records whose response is missing are left out.
    """
    columns = [c for c in records.columns if payloads or c != "payload"]
    row = F.struct(*columns)
    whole = records.where(F.col("record_type").isin("response", "revisit") & F.col("record_id").isNotNull()).select(F.col("record_id").alias("capture_id"), row.alias("response"))
    for kind in ("request", "metadata"):
        beside = (records.where((F.col("record_type") == kind) & F.col("concurrent_to").isNotNull())
                  .groupBy(F.col("concurrent_to").alias("capture_id")).agg(F.min_by(row, "record_id").alias(kind)))
        whole = whole.join(beside, "capture_id", "left")
    return whole.select("capture_id", "request", "response", "metadata")
