"""Packing of tokenised documents into training sequences of fixed length."""

from __future__ import annotations

import zlib
from collections import defaultdict
from heapq import heapify, heappop, heappush
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .storage import saved
from .text import as_strings, runs
from .tokens import text_tokens, tokenizer_path

SEQUENCE_TOKENS = 2048
SHORTEST_CUT = 64  # tokens that a cut leaves in a sequence, at least
PIECES = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, part int, rank bigint, ids binary"
PACKED = "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary"
PACKED_COLUMNS = [column.split()[0] for column in PACKED.split(", ")]


def cut_into_pieces(docs: DataFrame, tokenizer: str, limit: int) -> DataFrame:
    """Every document's ids in pieces of `limit` tokens and a rest, ranked among the pieces of its length in its part."""

    def pieces(batches):
        part, seen = TaskContext.get().partitionId(), np.zeros(limit + 1, np.int64)
        encoder = text_tokens(tokenizer)
        for batch in batches:
            texts = as_strings(batch.column("text"))
            for row, stop in runs(texts):
                ids, bounds = encoder.encode(texts, row, stop)
                tokens = np.diff(bounds)
                count = -(-tokens // limit)
                owner = np.repeat(np.arange(stop - row), count)
                start = (np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)) * limit
                length = np.minimum(tokens[owner] - start, limit)
                # Two bytes hold the ids of most vocabularies; a piece's size tells which it has.
                at, data = bounds[owner] + start, ids.astype("<u2" if ids.max(initial=0) < 2**16 else "<u4")
                # Rank: earlier pieces of the same length, in this part and in this run.
                order = np.argsort(length, kind="stable")
                ordered = length[order]
                rank = np.empty(len(length), np.int64)
                rank[order] = np.arange(len(length)) - np.searchsorted(ordered, ordered) + seen[ordered]
                seen += np.bincount(length, minlength=limit + 1)
                parts = [data[a:b].tobytes() for a, b in zip(at.tolist(), (at + length).tolist())]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(row, stop - row).take(pa.array(owner)), pa.array(start), pa.array(length),
                     pa.array(tokens[owner]), pa.array(np.full(len(owner), part, np.int32)), pa.array(rank), pa.array(parts, pa.binary())],
                    names=["doc_id", "start", "length", "doc_tokens", "part", "rank", "ids"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(pieces, PIECES)


class Placed(NamedTuple):
    """Where equally long pieces go: those of ranks first to first + count - 1 lie in as many sequences on end."""
    first: int
    count: int
    skip: int      # tokens of the piece that lie elsewhere, before these
    tokens: int
    sequence: int  # of the first of them
    offset: int    # in the sequence


def packing_patterns(histogram: dict[int, int], limit: int) -> dict[int, list[Placed]]:
    """Shortest-pack-first: places for all pieces of a histogram of lengths, by length.

    As many packs as the tokens fill are open from the start.  Lengths are placed
    longest first, each into the pack with the most room left, for all pieces and
    all packs of a kind at once.  Where no pack has room for the whole length, the
    piece is cut and its rest placed later; gaps too small for that stay empty, and
    what they would have held opens further packs.
    """
    packs: dict[int, list[tuple[int, int]]] = defaultdict(list)  # (first sequence, count) by room left
    rooms: list[int] = []                                        # the same rooms, largest first
    places: dict[int, list[list[Placed]]] = {length: [] for length in histogram}
    waiting = [(-length, length, 0, 0, 0, n) for length, n in histogram.items()]
    heapify(waiting)
    unplaced, sequences = sum(length * n for length, n in histogram.items()), 0

    def keep(room: int, first: int, count: int) -> None:
        if room:
            if not packs[room]:
                heappush(rooms, -room)
            packs[room].append((first, count))

    while waiting:
        length, source, part, skip, first, count = heappop(waiting)
        length, room = -length, -rooms[0] if rooms else 0
        if room < min(length, SHORTEST_CUT):
            opened = -(-unplaced // limit)
            keep(limit, sequences, opened)
            sequences, room = sequences + opened, limit
        sequence, there = packs[room].pop()
        if not packs[room]:
            heappop(rooms)
        fit, tokens = min(count, there), min(length, room)
        if len(places[source]) == part:
            places[source].append([])
        places[source][part].append(Placed(first, fit, skip, tokens, sequence, limit - room))
        unplaced -= fit * tokens
        if there > fit:
            keep(room, sequence + fit, there - fit)
        keep(room - tokens, sequence, fit)
        if count > fit:
            heappush(waiting, (-length, source, part, skip, first + fit, count - fit))
        if length > tokens:
            heappush(waiting, (tokens - length, source, part + 1, skip + tokens, first, fit))
    return {length: [np.array(sorted(part), np.int64) for part in parts] for length, parts in places.items()}


def pack_documents(docs: DataFrame, tokenizer: str | None = None, limit: int = SEQUENCE_TOKENS) -> DataFrame:
    """Place every token of docs (doc_id, text) in sequences of at most `limit` tokens with little padding.

    One row per piece: doc_id, start (the document's ids before it), length,
    ids_crc32, doc_tokens (with the end id), sequence_id, offset in the sequence and
    ids (4 bytes each, least significant first).  A null or empty text is one piece
    holding the end id; repeated rows are packed each; an empty table gives no
    rows.  Only the histogram of lengths, at most `limit` counts, reaches Spark's
    driver.
    """
    pieces = saved(cut_into_pieces(docs, tokenizer_path(tokenizer), limit), "pieces")
    counts = pieces.groupBy("part", "length").agg(F.count("*").alias("n"))
    histogram = {r.length: r.n for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places = packing_patterns(histogram, limit)
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("part", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))

    def place(batches):
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "rank"))
            found = []
            for value in np.unique(length).tolist():
                mine = np.flatnonzero(length == value)
                for table in places[value]:
                    at = np.searchsorted(table[:, 0], rank[mine], side="right") - 1
                    inside = (at >= 0) & (rank[mine] < table[at, 0] + table[at, 1])
                    rows, chosen = mine[inside], table[at[inside]]
                    found.append(np.column_stack([rows, chosen[:, 2:4], chosen[:, 4] + rank[rows] - chosen[:, 0], chosen[:, 5]]))
            row, skip, tokens, sequence, offset = np.concatenate(found).T if found else np.zeros((5, 0), np.int64)
            whole = [np.frombuffer(x.as_buffer(), "<u2" if len(x.as_buffer()) == 2 * n else "<u4") for x, n in zip(batch.column("ids"), length.tolist())]
            ids = [whole[i][a:a + n].astype("<u4").tobytes() for i, a, n in zip(row.tolist(), skip.tolist(), tokens.tolist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(row)), pa.array(batch.column("start").to_numpy()[row] + skip), pa.array(tokens), pa.array([zlib.crc32(x) for x in ids], pa.int64()),
                 batch.column("doc_tokens").take(pa.array(row)), pa.array(sequence), pa.array(offset), pa.array(ids, pa.binary())], names=PACKED_COLUMNS)

    ranked = pieces.join(before, ["part", "length"]).withColumn("rank", F.col("rank") + F.col("before"))
    return ranked.select("doc_id", "start", "length", "doc_tokens", "rank", "ids").mapInArrow(place, PACKED)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents")).drop("ids")
