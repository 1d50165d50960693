"""Language identification by the nearest of several centroids per language."""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..sources.tables import read_table
from .storage import saved
from .text import as_strings, hash_share, runs

DIMENSIONS = 4096            # hashed letter trigrams
SAMPLE_PER_LANGUAGE = 1000   # labelled texts that a language is learned from, about
CENTROIDS = 4                # per language
LENGTHS = 8                  # bands of text length: 1 letter, 2 to 3, 4 to 7, .. 128 or more
ROWS_AT_ONCE = 500
UNKNOWN = "und"


@functools.cache
def letter_table() -> np.ndarray:
    """The lower-case code of every letter, 0 for all other characters."""
    table = np.zeros(0x110000, np.uint32)
    for code in range(0x110000):
        if (c := chr(code)).isalpha():
            table[code] = ord(c.lower()[0])
    return table


def trigram_counts(texts: list[str]) -> np.ndarray:
    """For each text, how often each hashed trigram of letters and word edges occurs."""
    codes = np.frombuffer("\0".join([*texts, ""]).encode("utf-32-le", "surrogatepass"), np.uint32)
    owner = np.repeat(np.arange(len(texts)), np.fromiter(map(len, texts), np.int64, len(texts)) + 1)
    letters = np.concatenate((np.zeros(1, np.uint32), letter_table()[codes], np.zeros(1, np.uint32))).astype(np.uint64)
    middle = np.flatnonzero(letters[1:-1])
    mix = (letters[middle] * np.uint64(0x9E3779B97F4A7C15) + letters[middle + 1] * np.uint64(0xC2B2AE3D27D4EB4F) + letters[middle + 2] * np.uint64(0x165667B19E3779F9))
    place = ((mix ^ (mix >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(52)).astype(np.int64)
    return np.bincount(owner[middle] * DIMENSIONS + place, minlength=len(texts) * DIMENSIONS).reshape(-1, DIMENSIONS)


def unit_vectors(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    weights = np.log1p(counts, dtype=np.float32) * idf
    return weights / np.maximum(np.linalg.norm(weights, axis=1, keepdims=True), 1e-9)


def cluster(vectors: np.ndarray, k: int) -> np.ndarray:
    """Spherical k-means; starts from texts far from each other."""
    centres = vectors[:1]
    while len(centres) < min(k, len(vectors)):
        centres = np.vstack([centres, vectors[np.argmin((vectors @ centres.T).max(axis=1))]])
    for _ in range(15):
        nearest = (vectors @ centres.T).argmax(axis=1)
        sums = np.stack([vectors[nearest == i].sum(axis=0) if (nearest == i).any() else centres[i] for i in range(len(centres))])
        centres = sums / np.linalg.norm(sums, axis=1, keepdims=True)
    return centres


def length_band(letters: np.ndarray) -> np.ndarray:
    return np.minimum(np.log2(np.maximum(letters, 1)).astype(np.int64), LENGTHS - 1)


def least_similarities(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """For each band of length, what 99% of a language's texts of that length reach.

    Half of the texts are compared with centroids of the other half.  A long text
    also stands for shorter ones, by some of its trigrams, as few texts are short.
    """
    centres = cluster(unit_vectors(counts[::2], idf), CENTROIDS)
    random = np.random.default_rng(0)
    drawn = [random.permutation(np.repeat(np.arange(DIMENSIONS), row)) for row in (counts[1::2] if len(counts) > 1 else counts)]
    least = np.zeros(LENGTHS)
    for band in range(LENGTHS):
        parts = [trigrams[:1 << band] for trigrams in drawn if len(trigrams) >= 1 << band]
        if band and 2 * len(parts) < len(drawn):  # too few are that long
            least[band] = least[band - 1]
        else:
            vectors = unit_vectors(np.stack([np.bincount(part, minlength=DIMENSIONS) for part in parts]), idf)
            least[band] = np.quantile((vectors @ centres.T).max(axis=1), 0.01)
    return least


class LanguageModel:
    """Inverse document frequencies, and centroids with their language and least similarity for each band of length."""

    def __init__(self, idf: np.ndarray, languages: list[str], centroids: np.ndarray, least: np.ndarray):
        self.idf, self.languages, self.centroids, self.least = idf, languages, centroids, least

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language, similarity to the nearest centroid, and whether that is too little to trust."""
        counts = trigram_counts(texts)
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts)), np.ones(len(texts), bool)
        similar = unit_vectors(counts, self.idf) @ self.centroids.T
        best = similar.argmax(axis=1)
        score = np.clip(similar.max(axis=1).astype(np.float64), 0, 1)
        empty = counts.sum(axis=1) == 0
        score[empty] = 0
        return [UNKNOWN if e else self.languages[b] for b, e in zip(best.tolist(), empty.tolist())], score, empty | (score < self.least[best, length_band(counts.sum(axis=1))])


def learn_languages(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Learn from rows (text, lang); at most about `per_language` different texts of each language, chosen by a hash of the text.

    Null languages and texts without letters teach nothing, and copies no more than
    one text.  All languages must fit in memory, with 64 KB each.
    """
    labelled = labelled.where("lang IS NOT NULL AND text IS NOT NULL").select("text", F.col("lang").cast("string"))
    sizes = labelled.groupBy("lang").count().orderBy("lang").collect()
    if not sizes:
        return LanguageModel(np.ones(DIMENSIONS, np.float32), [], np.zeros((0, DIMENSIONS), np.float32), np.zeros((0, LENGTHS)))
    shares = F.create_map(*[F.lit(x) for r in sizes for x in (r.lang, min(1.0, per_language / r["count"]))])
    sample = labelled.where(hash_share("text") < F.try_element_at(shares, F.col("lang"))).distinct()

    def count(batches):
        for batch in batches:
            for at, stop in ((at, min(stop, at + ROWS_AT_ONCE)) for row, stop in runs(as_strings(batch.column("text"))) for at in range(row, stop, ROWS_AT_ONCE)):
                part = batch.slice(at, stop - at)
                counts = trigram_counts(part.column("text").to_pylist())
                places = [np.flatnonzero(c).astype(np.int32) for c in counts]
                yield pa.RecordBatch.from_arrays([part.column("lang"), pa.array(places, pa.list_(pa.int32())), pa.array([c[p].astype(np.int32) for c, p in zip(counts, places)], pa.list_(pa.int32()))],
                                                 names=["lang", "places", "counts"])

    texts = saved(sample.mapInArrow(count, "lang string, places array<int>, counts array<int>").where("size(places) > 0"), "language-sample")
    found = texts.select(F.explode("places").alias("place")).groupBy("place").count().collect()
    idf, total = np.zeros(DIMENSIONS, np.float32), texts.count()
    for r in found:
        idf[r.place] = np.log((1 + total) / (1 + r["count"])) + 0.1

    def centroids(table: pa.Table) -> pa.Table:
        counts = np.zeros((table.num_rows, DIMENSIONS), np.int32)
        for row, (places, n) in enumerate(zip(table["places"], table["counts"])):
            counts[row, places.values.to_numpy()] = n.values.to_numpy()
        vectors = unit_vectors(counts, idf)
        centres = cluster(vectors, CENTROIDS)
        least = least_similarities(counts, idf)
        return pa.table({"lang": [table["lang"][0].as_py()] * len(centres), "centre": pa.array(list(centres), pa.list_(pa.float32())), "least": pa.array([least] * len(centres), pa.list_(pa.float64()))})

    rows = texts.groupBy("lang").applyInArrow(centroids, "lang string, centre array<float>, least array<double>").collect()
    rows.sort(key=lambda r: r.lang)
    return LanguageModel(idf, [r.lang for r in rows], np.array([r.centre for r in rows], np.float32).reshape(-1, DIMENSIONS), np.array([r.least for r in rows]).reshape(-1, LENGTHS))


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """docs with lang_pred, score (0 to 1) and rejected, from the whole text alone.

    Texts that are null or have no letter are `und` with score 0 and rejected;
    texts farther from every centroid than nearly all learned ones of about their
    length are rejected but keep the nearest language.  Columns of these names in docs are replaced.
    """
    kept = docs.drop("lang_pred", "score", "rejected")
    schema = StructType(kept.schema.fields[:]).add("lang_pred", "string").add("score", "double").add("rejected", "boolean")

    def predict(batches):
        for batch in batches:
            texts = as_strings(batch.column("text"))
            for row, stop in runs(texts):
                for at in range(row, stop, ROWS_AT_ONCE):
                    size = min(ROWS_AT_ONCE, stop - at)
                    found = model.predict(texts.slice(at, size).to_pylist())
                    yield pa.RecordBatch.from_arrays([*batch.slice(at, size).columns, *map(pa.array, found)], names=[*batch.schema.names, "lang_pred", "score", "rejected"])

    return kept.mapInArrow(predict, schema)


def held_out() -> Column:
    """Whether a document is kept from learning: a fifth of all, by doc_id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document, learned from four fifths of them."""
    docs = read_table(spark, data_dir, "documents")
    model = learn_languages(docs.where(~held_out()))
    chosen = with_language(docs.select("doc_id", "text"), model)
    return chosen.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "lang_pred", "score", "rejected")
