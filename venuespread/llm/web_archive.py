"""Web pages written to WARC archives, and captures put together again from their records."""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import new_run_dir
from ..sources.tables import read_table
from .storage import SegmentWriter, read_segment, saved
from .text_runs import spread

SMALLEST_REVISIT = 100       # bytes of a payload that is worth referring to
SEGMENT_BYTES = 8_000_000    # compressed bytes that one reader takes
STEP_BYTES = 8192            # compressed bytes unpacked at a time
NAMESPACE = uuid.UUID("6ba7b811-9dad-11d1-80b4-00c04fd430c8")  # the standard's namespace for URLs
MANIFEST = "path string, offset bigint, length bigint, n_records bigint"
RECORDS = """record_id string, record_type string, concurrent_to string, target_uri string, refers_to string,
             payload_bytes bigint, payload_digest string, block binary"""


def record(kind: str, record_id: str, block: bytes, **fields: str | None) -> bytes:
    """One WARC/1.1 record as a gzip member of its own."""
    lines = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <{record_id}>"]
    lines += [f"WARC-{name.replace('_', '-')}: {value}" for name, value in fields.items() if value is not None]
    data = "\r\n".join([*lines, f"Content-Length: {len(block)}", "", ""]).encode() + block + b"\r\n\r\n"
    packer = zlib.compressobj(4, zlib.DEFLATED, 31)
    return packer.compress(data) + packer.flush()


def record_id(page_id: int | None, kind: str) -> str:
    return uuid.uuid5(NAMESPACE, f"{page_id}/{kind}").urn


def capture_records(page_id: int | None, url: str | None, html: bytes, digest: str, refers_to: int | None, date: str) -> list[bytes]:
    """Request, response (or revisit) and metadata of one page, tied by concurrent-to identifiers."""
    own = record_id(page_id, "response")
    url = "".join((url or "").split()) or None
    common = {"Target_URI": url, "Date": date}
    head = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
    kept = {"Payload_Digest": f"sha256:{digest}"}
    if refers_to is None:
        main = record("response", own, head + html, **common, **kept)
    else:
        main = record("revisit", own, head, **common, **kept, Refers_To=f"<{record_id(refers_to, 'response')}>",
                      Profile="http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
    about = b"" if page_id is None else f"page-id: {page_id}\r\n".encode()
    return [record("request", record_id(page_id, "request"), f"GET {url or '/'} HTTP/1.1\r\n\r\n".encode(), **common, Concurrent_To=f"<{own}>"),
            main, record("metadata", record_id(page_id, "metadata"), about, **common, Concurrent_To=f"<{own}>")]


def write_archives(pages: DataFrame, folder: str, captured_at: dt.datetime | None = None) -> DataFrame:
    """Write pages (page_id, url, html) as WARC files; one row per readable stretch of a file.

    Of pages with equal payloads of at least 100 bytes, the one with the smallest
    page_id is a response and the others revisit it.  A null html is an empty
    payload.  The returned table is the only index of the files: a file left by a
    lost task attempt is not in it.
    """
    date = (captured_at or dt.datetime.now(dt.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    html = F.coalesce("html", F.lit(""))
    keyed = pages.select(F.col("page_id").cast("bigint"), "url", html.alias("html"), F.sha2(html, 256).alias("digest"))
    large = keyed.where(F.octet_length("html") >= SMALLEST_REVISIT)
    repeated = large.groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").select("digest", "first")
    known = keyed.join(repeated, "digest", "left").withColumn("refers_to", F.when(F.coalesce(F.col("page_id") != F.col("first"), F.col("first").isNotNull()), F.col("first")))

    def write(batches):
        writer, rows, start, count = SegmentWriter(folder, ".warc.gz"), [], 0, 0
        for batch in batches:
            for row in batch.to_pylist():
                for data in capture_records(row["page_id"], row["url"], row["html"].encode(), row["digest"], row["refers_to"], date):
                    writer.add(data)
                    count += 1
                if writer.size - start >= SEGMENT_BYTES:
                    rows.append((writer.path, start, writer.size - start, count))
                    start, count = writer.size, 0
        if count:
            rows.append((writer.path, start, writer.size - start, count))
        writer.close()
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=["path", "offset", "length", "n_records"])

    return saved(known.select("page_id", "url", "html", "digest", "refers_to").mapInArrow(write, MANIFEST), "archives")


def members(data: bytes) -> Iterator[bytes]:
    """The contents of the gzip members that stand one after another in data."""
    view, at = memoryview(data), 0
    while at < len(view):
        unpacker, parts = zlib.decompressobj(31), []
        while not unpacker.eof:
            # Small steps: what a step holds beyond its member is copied.
            step = view[at:at + STEP_BYTES]
            if not step:
                raise ValueError("the archive ends inside a record")
            parts.append(unpacker.decompress(step))
            at += len(step)
        at -= len(unpacker.unused_data)
        yield b"".join(parts)


def parse_record(data: bytes, with_block: bool) -> tuple:
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in head.decode().split("\r\n")[1:])}
    block = rest[:int(fields["content-length"])]
    kind, size, digest = fields["warc-type"], None, None
    if kind == "response":
        payload = block.partition(b"\r\n\r\n")[2]
        size, digest = len(payload), hashlib.sha256(payload).hexdigest()
        if f"sha256:{digest}" != fields.get("warc-payload-digest", f"sha256:{digest}"):
            raise ValueError(f"damaged record {fields['warc-record-id']}")
    elif kind == "revisit":
        digest = fields["warc-payload-digest"].partition(":")[2]
    return (fields["warc-record-id"], kind, fields.get("warc-concurrent-to"), fields.get("warc-target-uri"), fields.get("warc-refers-to"),
            size, digest, block if with_block or kind not in ("response", "revisit") else None)


def read_records(manifest: DataFrame, with_payload: bool = True) -> DataFrame:
    """The records of the archives; payload digests are computed anew and checked."""
    schema = pa.schema([(n, t) for n, t in zip(("record_id", "record_type", "concurrent_to", "target_uri", "refers_to", "payload_bytes", "payload_digest", "block"),
                                               (*[pa.string()] * 5, pa.int64(), pa.string(), pa.binary()))])

    def read(batches):
        for batch in batches:
            for row in batch.to_pylist():
                found, held = [], 0
                for text in members(read_segment(row["path"], row["offset"], row["length"])):
                    if held > SEGMENT_BYTES:
                        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*found), schema)], schema=schema)
                        found, held = [], 0
                    found.append(parse_record(text, with_payload))
                    held += len(text)
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*found), schema)], schema=schema)

    return spread(manifest.select("path", "offset", "length"), 1).mapInArrow(read, RECORDS)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One nested row per capture: its response or revisit with the request and metadata concurrent to it.

    A capture without request or metadata has a null there; of several the first
    by identifier counts.  A revisit's payload is that of the response it refers
    to, null if no archive holds it.
    """
    main = records.where(F.col("record_type").isin("response", "revisit"))
    captures = main.select("record_id", F.struct("record_id", "record_type", "target_uri", "refers_to", "payload_bytes", "payload_digest", "block").alias("response"))
    for kind in ("request", "metadata"):
        side = records.where((F.col("record_type") == kind) & F.col("concurrent_to").isNotNull())
        side = side.groupBy(F.col("concurrent_to").alias("record_id")).agg(F.min(F.struct("record_id", "target_uri", "block")).alias(kind))
        captures = captures.join(side, "record_id", "left")
    sources = main.where("record_type = 'response'").groupBy(F.col("record_id").alias("source")).agg(F.min("payload_bytes").alias("source_bytes"))
    joined = captures.withColumn("source", F.col("response.refers_to")).join(sources, "source", "left")
    return joined.select("request", F.col("response").withField("payload_bytes", F.coalesce("response.payload_bytes", "source_bytes")).alias("response"), "metadata")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives and report the captures that the archives hold."""
    manifest = write_archives(read_table(spark, data_dir, "pages"), new_run_dir(spark, "archives"))
    # Records without payload are small; written once, they serve all joins.
    captures = assemble_captures(saved(read_records(manifest, with_payload=False), "records"))
    page = F.regexp_extract(F.col("metadata.block").cast("string"), "page-id: (-?[0-9]+)", 1).try_cast("bigint")
    found = captures.select(page.alias("page_id"), "response.payload_bytes", "response.payload_digest", "response.record_type", "response.record_id", "response.refers_to")
    targets = found.where("record_type = 'response'").groupBy(F.col("record_id").alias("refers_to")).agg(F.min("page_id").alias("target"))
    return found.drop("record_id").join(targets, "refers_to", "left").select("page_id", "payload_bytes", "payload_digest", "record_type", F.col("target").alias("refers_to"))
