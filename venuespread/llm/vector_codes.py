"""Vectors compressed to a few bytes: each part of a vector is replaced by its nearest codebook entry."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .storage import saved

PARTS, ENTRIES, ROUNDS = 8, 16, 6
SCALE = 4096           # steps of one unit of a component
LARGEST = 2**27        # so that squared distances of a vector fit 64 bits
FIRST_GUESSES = 2


class EntrySearch:
    """Exact nearest entries of up to 64, found by intersecting ranges of sorted coordinates.

    Every dimension keeps its entries sorted, and after each of them a mask of all
    entries so far.  The distance to any entry bounds the nearest one's, so the
    entries within that radius in every dimension are the only candidates.
    """

    def __init__(self, entries: np.ndarray):
        if len(entries) > 64:
            raise ValueError("a codebook has at most 64 entries")
        self.entries, self.order = entries, np.argsort(entries, axis=0, kind="stable")
        self.sorted = np.take_along_axis(entries, self.order, axis=0)
        self.masks = np.zeros((len(entries) + 1, entries.shape[1]), np.uint64)
        self.masks[1:] = np.bitwise_or.accumulate(np.uint64(1) << self.order.astype(np.uint64), axis=0)
        self.widest = np.argsort(np.ptp(entries, axis=0))[::-1][:FIRST_GUESSES]

    def distances(self, points: np.ndarray, entry: np.ndarray | int) -> np.ndarray:
        away = points - self.entries[entry]
        return np.einsum("ij,ij->i", away, away)

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry of each point, the first of equally near ones, and its squared distance."""
        bound = np.full(len(points), np.iinfo(np.int64).max)
        for j in self.widest:
            near = np.minimum(np.searchsorted(self.sorted[:, j], points[:, j]), len(self.entries) - 1)
            bound = np.minimum(bound, self.distances(points, self.order[near, j]))
        radius = np.sqrt(bound).astype(np.int64) + 1
        candidates = np.full(len(points), np.iinfo(np.uint64).max)
        for j in range(points.shape[1]):
            low = np.searchsorted(self.sorted[:, j], points[:, j] - radius)
            high = np.searchsorted(self.sorted[:, j], points[:, j] + radius, side="right")
            candidates &= self.masks[high, j] & ~self.masks[low, j]
        best, codes = np.full(len(points), np.iinfo(np.int64).max), np.zeros(len(points), np.uint8)
        for entry in range(len(self.entries)):
            rows = np.flatnonzero(candidates & np.uint64(1 << entry))
            found = self.distances(points[rows], entry)
            closer = found < best[rows]
            best[rows[closer]], codes[rows[closer]] = found[closer], entry
        return codes, best


def whole_number_vectors(vectors: DataFrame) -> DataFrame:
    """vec_id, label and point (32-bit whole numbers, padded with zeros to a multiple of the parts).

    Vectors that are null or hold a null or non-finite component are dropped, and
    so are those of another length than most.
    """
    def convert(batches):
        for batch in batches:
            column, rows = batch.column("embedding"), []
            for i, vector in enumerate(column):
                if not vector.is_valid or vector.values.null_count:
                    continue
                values = vector.values.to_numpy().astype(np.float64)
                if np.isfinite(values).all():
                    steps = np.clip(np.floor(values * SCALE), -LARGEST, LARGEST).astype("<i4")
                    rows.append((i, np.pad(steps, (0, -len(steps) % PARTS)).tobytes(), len(steps)))
            kept = batch.take(pa.array([r[0] for r in rows], pa.int64()))
            yield pa.RecordBatch.from_arrays([kept.column("vec_id"), kept.column("label"), pa.array([r[1] for r in rows], pa.binary()), pa.array([r[2] for r in rows], pa.int32())],
                                             names=["vec_id", "label", "point", "length"])

    chosen = vectors.select(F.col("vec_id").cast("bigint"), "label", "embedding")
    label = vectors.schema["label"].dataType.simpleString()
    found = saved(chosen.mapInArrow(convert, f"vec_id bigint, label {label}, point binary, length int"), "vectors")
    common = found.groupBy("length").count().orderBy(F.desc("count"), "length").first()
    return found.where(F.col("length") == (common[0] if common else 0)).drop("length")


def parts_of(points: pa.Array) -> np.ndarray:
    """The vectors of a batch as (part, row, position)."""
    rows = np.frombuffer(b"".join(points.to_pylist()), "<i4").reshape(len(points), PARTS, -1)
    return rows.transpose(1, 0, 2).astype(np.int64)


def learn_codebooks(points: DataFrame) -> np.ndarray:
    """Codebooks as (part, entry, position), from the first vectors and six rounds of means over all of them."""
    first = points.orderBy("vec_id", "point").select("point").limit(ENTRIES).collect()
    if not first:
        return np.zeros((PARTS, 0, 0), np.int64)
    books = parts_of(pa.array([bytes(r.point) for r in first]))
    shape = (PARTS, books.shape[1], books.shape[2] + 1)
    for _ in range(ROUNDS):
        def add_up(batches, books=books):
            totals, searches = np.zeros(shape, np.int64), [EntrySearch(book) for book in books]
            for batch in batches:
                for part, values in enumerate(parts_of(batch.column("point"))):
                    codes, _ = searches[part].nearest(values)
                    totals[part, :, -1] += np.bincount(codes, minlength=shape[1])
                    np.add.at(totals[part, :, :-1], codes, values)
            places = np.flatnonzero(totals)
            yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(totals.ravel()[places])], names=["place", "total"])

        sums = np.zeros(shape, np.int64)
        # As many rows as the codebooks have components.
        for row in points.select("point").mapInArrow(add_up, "place bigint, total bigint").groupBy("place").agg(F.sum("total")).collect():
            sums.ravel()[row[0]] = row[1]
        used = sums[:, :, -1] > 0
        books = books.copy()
        books[used] = sums[used][:, :-1] // sums[used][:, -1:]
    return books


def encode_vectors(points: DataFrame, books: np.ndarray) -> DataFrame:
    """vec_id, label, codes (one byte for each part) and error, the squared distance to what the codes stand for."""
    def encode(batches):
        for batch in batches:
            found = [EntrySearch(book).nearest(values) for book, values in zip(books, parts_of(batch.column("point")))]
            codes = np.stack([codes for codes, _ in found], axis=1)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("label"), pa.array([row.tobytes() for row in codes], pa.binary()),
                                              pa.array(sum(errors for _, errors in found))], names=["vec_id", "label", "codes", "error"])

    return points.mapInArrow(encode, f"vec_id bigint, label {points.schema['label'].dataType.simpleString()}, codes binary, error bigint")


def decoded(codes: bytes, books: np.ndarray) -> np.ndarray:
    """The vector that codes stand for."""
    return np.concatenate([book[code] for book, code in zip(books, codes)]) / SCALE


def compress_vectors(vectors: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors (vec_id, embedding, label), and the codebooks that decode them.

    A component counts in steps of 1/4096, and beyond 32,768 as 32,768.  Vectors
    that are null, hold a null or non-finite component or have another length than
    most are dropped.  Repeated rows are coded each; other columns are ignored; an
    empty table gives no rows and codebooks without entries.
    """
    points = whole_number_vectors(vectors)
    books = learn_codebooks(points)
    return saved(encode_vectors(points, books), "codes"), books


def compressed_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes of all embeddings, with their error and that of all embeddings of the same label."""
    codes, books = compress_vectors(read_table(spark, data_dir, "embeddings"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    by_label = codes.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return codes.join(by_label, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", F.lower(F.hex("codes")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
