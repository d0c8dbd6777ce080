"""Write web pages as WARC archives and read archives back.

Spark's text writer lays records down one after another, separated as the WARC
format wants, so archives can go to any storage that Spark writes to.  Pages
with a payload that an earlier page has become revisit records.  Long records
are cut into segments, which may lie in different archives; reading groups them
by the identifier of their first record, puts them in order, checks the total
length and then undoes the chunked transfer framing.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from functools import partial
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatgrid.llm.staging import staged
from heatgrid.session import run_folder, ship_package

SEGMENT_BYTES = 64 << 10
CHUNK_BYTES = 16 << 10
ARCHIVE_RECORDS = 1_000  # so an archive has 64 MB at most
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def chunked(payload: bytes) -> bytes:
    """The payload in chunked transfer framing."""
    parts = [payload[k:k + CHUNK_BYTES] for k in range(0, len(payload), CHUNK_BYTES)]
    return b"".join(b"%x\r\n%b\r\n" % (len(p), p) for p in [*parts, b""])


def unchunked(body: bytes) -> bytes:
    """The payload of a body in chunked transfer framing."""
    parts, at = [], 0
    while True:
        line = body.index(b"\r\n", at)
        size = int(body[at:line].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        parts.append(body[line + 2:line + 2 + size])
        at = line + size + 4


def _record(headers: dict[str, object], block: bytes) -> bytes:
    head = "".join(f"{k}: {v}\r\n" for k, v in headers.items() if v is not None)
    return f"WARC/1.1\r\n{head}Content-Length: {len(block)}\r\n\r\n".encode() + block


def _name(page: int | None, digest: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page} {digest}')}>"


def page_records(page: int | None, url: str | None, payload: bytes, first: int | None, date: str) -> list[bytes]:
    """The records of one page; ``first`` is the page with the same payload that it revisits."""
    digest = payload_digest(payload)
    common = {"WARC-Record-ID": _name(page, digest), "WARC-Date": date, "Page-ID": page,
              "WARC-Target-URI": None if url is None else quote(url, safe="%/:?#[]@!$&'()*+,;=~"),
              "WARC-Payload-Digest": f"sha1:{digest}", "Content-Type": "application/http; msgtype=response"}
    if first != page:
        return [_record({"WARC-Type": "revisit", **common, "WARC-Profile": PROFILE, "WARC-Refers-To": _name(first, digest)}, HTTP_HEAD)]
    block = HTTP_HEAD + chunked(payload)
    if len(block) <= SEGMENT_BYTES:
        return [_record({"WARC-Type": "response", **common}, block)]
    parts = [block[k:k + SEGMENT_BYTES] for k in range(0, len(block), SEGMENT_BYTES)]
    records = [_record({"WARC-Type": "response", **common, "WARC-Segment-Number": 1}, parts[0])]
    for k, part in enumerate(parts[1:], 2):
        records.append(_record({
            "WARC-Type": "continuation", "WARC-Record-ID": f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page} {digest} {k}')}>",
            "WARC-Date": date, "WARC-Segment-Number": k, "WARC-Segment-Origin-ID": common["WARC-Record-ID"],
            "WARC-Segment-Total-Length": len(block) if k == len(parts) else None}, part))
    return records


def _records(batches: Iterator[pa.RecordBatch], date: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for page, url, html, first in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            out += page_records(page, url, (html or "").encode(), page if first is None else first, date)
        yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], names=["value"])


def write_archives(pages: DataFrame, folder: str) -> None:
    """Write one WARC record for each page (``page_id``, ``url``, ``html``) to a new folder.

    Of pages with equal payloads the one with the smallest id is the response
    and the others revisit it.  A null payload is empty; a page without an id
    is always a response.  Archives are gzip files of at most 1,000 records.
    """
    ship_package(pages.sparkSession)
    digest = F.sha2(F.coalesce("html", F.lit("")), 256)
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), "html")
    copies = (rows.groupBy(digest.alias("digest")).agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
              .where("n > 1").drop("n"))
    marked = (rows.withColumn("digest", digest).join(copies, "digest", "left")
              .select("page_id", "url", "html", F.when(F.col("page_id").isNotNull(), F.col("first")).alias("first")))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    (marked.mapInArrow(partial(_records, date=date), "value binary").select(F.col("value").cast("string"))
     .write.option("lineSep", "\r\n\r\n").option("compression", "gzip").option("maxRecordsPerFile", ARCHIVE_RECORDS).text(folder))


def parse_archive(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (names in lower case) and block of each record of an archive."""
    at = 0
    while (at := data.find(b"WARC/", at)) >= 0:
        end = data.index(b"\r\n\r\n", at)
        lines = data[at:end].decode("utf-8", "replace").split("\r\n")[1:]
        headers = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}
        at = end + 4 + int(headers["content-length"])
        yield headers, data[end + 4:at]


_FIELDS = pa.schema([("record_id", pa.string()), ("origin_id", pa.string()), ("segment", pa.int64()), ("total", pa.int64()),
                     ("record_type", pa.string()), ("page_id", pa.int64()), ("url", pa.string()), ("digest", pa.string()),
                     ("refers_to_record", pa.string()), ("block", pa.binary())])
_SCHEMA = ("record_id string, origin_id string, segment long, total long, record_type string, page_id long, url string, "
           "digest string, refers_to_record string, block binary")


def _parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def number(x: str | None) -> int | None:
        return None if x is None else int(x)

    for batch in batches:
        for content in batch.column(0):
            data = content.as_py()
            rows = []
            for h, block in parse_archive(gzip.decompress(data) if data[:2] == b"\x1f\x8b" else data):
                url = h.get("warc-target-uri")
                rows.append((h["warc-record-id"], h.get("warc-segment-origin-id", h["warc-record-id"]),
                             number(h.get("warc-segment-number")), number(h.get("warc-segment-total-length")), h["warc-type"],
                             number(h.get("page-id")), url and unquote(url), h.get("warc-payload-digest", "").removeprefix("sha1:"),
                             h.get("warc-refers-to"), block))
            columns = zip(*rows, strict=True) if rows else [[]] * len(_FIELDS)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _FIELDS, strict=True)], schema=_FIELDS)


def http_payload(block: bytes) -> bytes:
    """The body of an HTTP response, without transfer framing."""
    head, _, body = block.partition(b"\r\n\r\n")
    return unchunked(body) if b"transfer-encoding: chunked" in head.lower() else body


def _payloads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for total, segments in zip(batch.column(4).to_pylist(), batch.column(5).to_pylist(), strict=True):
            parts = {s["segment"]: s["block"] for s in segments}
            block = b"".join(parts[k] for k in sorted(parts))
            whole = (total is None or len(block) == total) and len(parts) == max(parts)
            out.append(http_payload(block) if whole else None)
        digests = [None if p is None else payload_digest(p) for p in out]
        yield pa.RecordBatch.from_arrays([*batch.columns[:4], pa.array(out, pa.binary()), pa.array(digests, pa.string())],
                                         names=["record_id", "page_id", "url", "digest", "payload", "payload_digest"])


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every page of the archives in a folder, with its payload and what it revisits.

    ``payload_bytes`` and ``payload_digest`` (SHA-1, base 32) are those of the
    full payload, for a revisit that of the page it refers to.  A record whose
    segments are incomplete, or whose payload doesn't match its digest, has a
    null payload.  A record that occurs several times gives one row.
    """
    ship_package(spark)
    records = staged(spark.read.format("binaryFile").load(folder).select("content").mapInArrow(_parsed, _SCHEMA),
                     run_folder(spark, "archives"))
    pages = records.where("record_type in ('response', 'continuation')")
    single = (pages.where("segment is null")
              .select("record_id", "page_id", "url", "digest", "total", F.array(F.struct(F.lit(1).cast("long").alias("segment"), "block")).alias("segments")))
    joined = (pages.where("segment is not null").groupBy(F.col("origin_id").alias("record_id"))
              .agg(F.max("page_id").alias("page_id"), F.max("url").alias("url"), F.max(F.when(F.col("segment") == 1, F.col("digest"))).alias("digest"),
                   F.coalesce(F.max("total"), F.lit(-1)).alias("total"), F.collect_list(F.struct("segment", "block")).alias("segments")))
    responses = (single.union(joined)
                 .mapInArrow(_payloads, "record_id string, page_id long, url string, digest string, payload binary, payload_digest string")
                 .withColumn("payload", F.when(F.col("digest") == F.col("payload_digest"), F.col("payload")))
                 .select("record_id", "page_id", "url", "payload", F.length("payload").cast("long").alias("payload_bytes"), "payload_digest",
                         F.lit("response").alias("record_type"), F.lit(None).cast("long").alias("refers_to")))
    target = responses.select(F.col("record_id").alias("refers_to_record"), "payload_bytes", "payload_digest", F.col("page_id").alias("refers_to"))
    revisits = (records.where("record_type = 'revisit'").select("record_id", "page_id", "url", "refers_to_record").join(target, "refers_to_record", "left")
                .select("record_id", "page_id", "url", F.lit(None).cast("binary").alias("payload"), "payload_bytes", "payload_digest",
                        F.lit("revisit").alias("record_type"), "refers_to"))
    return responses.union(revisits)
