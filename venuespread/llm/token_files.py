"""Token ids of a corpus in compressed binary files, in document order.

A file is a row of segments.  A segment holds whole documents: their ids and
lengths, one frequency table, and blocks coded with it.  Every array is stored
as its length in bytes and its bytes.
"""

from __future__ import annotations

import io
import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..config import new_run_dir
from ..sources.tables import read_table
from .range_coder import Block, Decoder, encode, frequency_table
from .storage import SegmentWriter, read_segment, saved
from .text import as_strings, runs
from .text_runs import spread
from .tokens import text_tokens, tokenizer_path

SEGMENT_TOKENS = 4_000_000
BLOCK_TOKENS = 1_000_000
MANIFEST = "part int, segment int, path string, offset bigint, length bigint, n_tokens bigint"


def segment_bytes(doc_ids: pa.Array, tokens: np.ndarray, ids: np.ndarray) -> bytes:
    out = io.BytesIO()

    def put(data) -> None:
        data = data if isinstance(data, bytes) else np.ascontiguousarray(data).tobytes()
        out.write(len(data).to_bytes(8, "little") + data)

    table = frequency_table(ids)
    put(zlib.compress(np.asarray(doc_ids.fill_null(0), "<i8").tobytes(), 1))
    put(zlib.compress(np.asarray(doc_ids.is_valid()).tobytes(), 1))
    put(zlib.compress(tokens.astype("<i8").tobytes(), 1))
    put(zlib.compress(table.astype("<u4").tobytes(), 6))
    for at in range(0, len(ids), BLOCK_TOKENS):
        block = encode(ids[at:at + BLOCK_TOKENS], table)
        put(np.array([block.size, block.lanes, block.steps], "<i8"))
        for part in block[3:]:
            put(part)
    return out.getvalue()


def segment_arrays(data: bytes) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Document ids, lengths and all token ids of a segment."""
    at, parts = 0, []
    while at < len(data):
        size = int.from_bytes(data[at:at + 8], "little")
        parts.append(data[at + 8:at + 8 + size])
        at += 8 + size
    doc_ids, valid, tokens, table = (zlib.decompress(p) for p in parts[:4])
    decoder, ids = Decoder(np.frombuffer(table, "<u4").astype(np.uint64)), []
    for i in range(4, len(parts), 5):
        size, lanes, steps = np.frombuffer(parts[i], "<i8").tolist()
        states, starts, words, checksums = (np.frombuffer(p, t) for p, t in zip(parts[i + 1:i + 5], ("<u8", "<i8", "<u4", "<u4")))
        ids.append(decoder.decode(Block(size, lanes, steps, states.reshape(-1, lanes), starts, words, checksums)))
    missing = ~np.frombuffer(valid, bool)
    return pa.array(np.frombuffer(doc_ids, "<i8"), mask=missing), np.frombuffer(tokens, "<i8"), np.concatenate(ids)


def write_token_files(docs: DataFrame, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Write the ids of docs (doc_id, text) in ascending doc_id order; one row per segment written.

    Each document ends with the end id, which is all that a null or empty text
    has.  A null doc_id comes first; repeated rows are written each; an empty
    table writes no file.  The returned table is the only index of the files: a
    file left by a lost task attempt is not in it.
    """
    path = tokenizer_path(tokenizer)

    def write(batches):
        encoder, part = text_tokens(path), TaskContext.get().partitionId()
        writer, segment, doc_ids, lengths, ids, waiting = None, 0, [], [], [], 0

        def flush():
            nonlocal writer, segment, waiting
            writer = writer or SegmentWriter(folder, ".tokens")
            data = segment_bytes(pa.concat_arrays(doc_ids), np.concatenate(lengths), np.concatenate(ids))
            row = [part, segment, writer.path, writer.add(data), len(data), waiting]
            segment, waiting = segment + 1, 0
            for held in (doc_ids, lengths, ids):
                held.clear()
            return row

        rows = []
        for batch in batches:
            texts = as_strings(batch.column("text"))
            for row, stop in runs(texts):
                found, bounds = encoder.encode(texts, row, stop)
                doc_ids.append(batch.column("doc_id").slice(row, stop - row))
                lengths.append(np.diff(bounds))
                ids.append(found)
                waiting += len(found)
                if waiting >= SEGMENT_TOKENS:
                    rows.append(flush())
        if waiting:
            rows.append(flush())
        if writer:
            writer.close()
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), pa.int32(), pa.string(), pa.int64(), pa.int64(), pa.int64()))],
                                             names=["part", "segment", "path", "offset", "length", "n_tokens"])

    ordered = docs.select(F.col("doc_id").cast("bigint"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return saved(ordered.mapInArrow(write, MANIFEST), "token-files")


def read_token_files(manifest: DataFrame, with_ids: bool = True) -> DataFrame:
    """The documents of token files: doc_id, start (ids of all documents before), n_tokens, ids_crc32 and the ids."""
    # Tokens before a segment: those of earlier parts, then those of earlier segments of its part.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = manifest.groupBy("part").agg(F.sum("n_tokens").alias("n")).select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("part_start"))
    inside = Window.partitionBy("part").orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    segments = manifest.join(parts, "part").withColumn("start", F.col("part_start") + F.coalesce(F.sum("n_tokens").over(inside), F.lit(0)))

    def read(batches):
        for batch in batches:
            for row in batch.to_pylist():
                doc_ids, tokens, ids = segment_arrays(read_segment(row["path"], row["offset"], row["length"]))
                ends = np.cumsum(tokens)
                crc = [zlib.crc32(ids[a:b]) for a, b in zip((ends - tokens).tolist(), ends.tolist())]
                columns = [doc_ids, pa.array(row["start"] + ends - tokens), pa.array(tokens), pa.array(crc, pa.int64())]
                if with_ids:
                    columns.append(pa.LargeListArray.from_arrays(np.append(0, ends), pa.array(ids.astype(np.int32))).cast(pa.list_(pa.int32())))
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "start", "n_tokens", "ids_crc32", "ids"][:len(columns)])

    schema = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint" + ", ids array<int>" * with_ids
    return spread(segments.select("path", "offset", "length", "start"), 1).mapInArrow(read, schema)


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents' token ids to compressed files and report what the files hold."""
    manifest = write_token_files(read_table(spark, data_dir, "documents"), new_run_dir(spark, "token-files"))
    return read_token_files(manifest, with_ids=False)
