"""Stupid-backoff scores of documents under n-gram counts of the whole corpus."""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import new_run_dir
from ..sources.tables import read_table
from .storage import SegmentWriter, read_segment, saved
from .text import as_strings, runs, shingle_hashes, word_hashes, words_of
from .text_runs import run_table, write_runs

ORDER = 3
BACKOFF = 0.4
BATCH_ROWS = 100_000
RUN_BYTES = 16_000_000     # n-grams are added up over this much text before they are shuffled
SLICES = {2: 2, 3: 2}      # pairs and triples, which have the most rows, are joined in so many steps, by hash, to need less disk at once


def run_words(texts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words of a run and each row's first word."""
    hashes, sizes = [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)]
    for row, stop in runs(texts):
        words = words_of(texts, row, stop, lower=True)
        hashes.append(word_hashes(words))
        sizes.append(np.diff(words.first))
    return np.concatenate(hashes), np.cumsum(np.concatenate(sizes))


def hashed(run: pa.Table) -> pa.Table:
    """A run with the hashes of its words instead of its texts, so that no later step splits the texts again."""
    hashes, first = run_words(as_strings(run["text"]))
    return pa.table({"doc_id": run["doc_id"], "words": pa.LargeListArray.from_arrays(pa.array(first), pa.array(hashes).dictionary_encode())})


def read_words(run: dict) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The doc_ids of a run, the hashes of all its words and each row's first word, whether it was written with texts or hashes."""
    table = run_table(run)
    if "text" in table.column_names:
        table = hashed(table)
    words = table["words"].combine_chunks()
    return table["doc_id"].combine_chunks(), words.values.dictionary.to_numpy()[words.values.indices.to_numpy()], words.offsets.to_numpy()


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in order, and how often each is there.  Without counts NumPy would hash them, which takes far longer than sorting."""
    return np.unique(keys, return_counts=True)


def sorted_places(keys: np.ndarray) -> np.ndarray:
    """The places of keys in ascending order, equal ones as they come.

    Numbers sort much faster than places do, so the lowest bits of each key give
    way to its place.  Where two keys differ only in these bits, places are sorted.
    """
    bits = np.uint64(max(0, len(keys) - 1).bit_length())
    places = keys >> bits << bits
    places |= np.arange(len(keys), dtype=np.uint64)
    places.sort()
    places &= (np.uint64(1) << bits) - np.uint64(1)
    places = places.view(np.int64)
    ordered = keys[places]
    return places if (ordered[1:] >= ordered[:-1]).all() else np.argsort(keys, kind="stable")


def starts_among(first: np.ndarray, others: np.ndarray) -> np.ndarray:
    """For n-grams of one length, the places of those of another length that start at the same words; both as each row's first."""
    return np.arange(first[-1]) + np.repeat(others[:-1] - first[:-1], np.diff(first))


def packed(numbers: np.ndarray) -> bytes:
    """Numbers as compressed bytes: first the lowest byte of each, then the next, so that the mostly equal high bytes take no room."""
    return pa.compress(numbers.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes(), codec="zstd", asbytes=True)


def unpacked(data: bytes, n: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data, 8 * n, codec="zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(8, n).T).view("<i8").ravel()


def counts_elsewhere(run: dict, length: int, n: int) -> np.ndarray:
    """How often other runs have each of a run's n distinct n-grams of one length, in order of their hashes."""
    others = np.zeros(n, np.int64)
    for part in run["found"] or []:
        if part["length"] == length:
            others[:part["n"]] += unpacked(part["others"], part["n"])
    return others


def shared_grams(run: dict, length: int, piece: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of one slice of a run's distinct n-grams those that another run may have: hashes, places among all of that length, and counts.

    No other run has an n-gram unless it has both n-grams shorter by a word.
    """
    _, words, first = read_words(run)
    grams, begin = shingle_hashes(words, first, length)
    keys, times = distinct(grams)
    if length > 1:
        shorter, start = shingle_hashes(words, first, length - 1)
        known, _ = distinct(shorter)
        # By the first 24 bits of the hashes; a few n-grams too many do no harm, as the join finds no partner for them.
        elsewhere = np.zeros(1 << 24, bool)
        elsewhere[known[counts_elsewhere(run, length - 1, len(known)) > 0] >> np.uint64(40)] = True
        found = elsewhere[shorter >> np.uint64(40)]
        at = starts_among(begin, start)
        places = np.searchsorted(keys, distinct(grams[found[at] & found[at + 1]])[0])
    else:
        places = np.arange(len(keys))
    slices = SLICES.get(length, 1)
    places = places[(keys[places] >> np.uint64(32)) * np.uint64(slices) >> np.uint64(32) == piece]
    return keys[places], places, times[places]


def gram_counts(hashes: np.ndarray, first: np.ndarray, run: dict, length: int) -> tuple[np.ndarray, np.ndarray]:
    """How often all other texts have each n-gram of a run, and each row's first n-gram."""
    grams, begin = shingle_hashes(hashes, first, length)
    # Sorted, equal n-grams are neighbours, and so are those of one row among them.
    order = sorted_places(grams)
    grams = grams[order]
    new = np.concatenate((np.ones(min(1, len(grams)), bool), grams[1:] != grams[:-1]))
    del grams                                              # runs are large, so arrays go as soon as they can
    row = np.repeat(np.arange(len(begin) - 1, dtype=np.int32), np.diff(begin))[order]
    begins = np.flatnonzero(new | np.concatenate((new[:1], row[1:] != row[:-1])))
    del row
    own = np.diff(begins, append=len(order))
    totals = np.diff(np.flatnonzero(new), append=len(order))
    totals += counts_elsewhere(run, length, len(totals))
    others = totals[np.cumsum(new[begins]) - 1] - own
    del begins, totals, new
    counts = np.zeros(len(order), np.int64)
    counts[order] = np.repeat(others, own)
    return counts, begin


def score_words(run: dict, hashes: np.ndarray, first: np.ndarray, order: int, corpus_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Words and summed log score of each row; a row's own n-grams are taken off the counts."""
    # Unseen words count as one in the whole corpus after one more backoff.
    counts, begin = gram_counts(hashes, first, run, 1)
    score = np.log(np.where(counts > 0, counts, BACKOFF) / max(1, corpus_words))
    for n in range(2, order + 1):
        shorter, start = counts, begin
        counts, begin = gram_counts(hashes, first, run, n)
        context = shorter[starts_among(begin, start)]
        at = starts_among(begin, first) + n - 1            # words with n - 1 words before them
        score[at] = np.where(counts > 0, np.log(np.maximum(counts, 1) / np.maximum(context, 1)), np.log(BACKOFF) + score[at])
    words = np.diff(first)
    return words, np.bincount(np.repeat(np.arange(len(words)), words), score, len(words))


def score_documents(docs: DataFrame, order: int = ORDER) -> DataFrame:
    """doc_id, n_words, log_score and mean_log_score of every whole text under the counts of all other texts.

    A word's score is the count of its n-gram over that of the words before it;
    an n-gram that no other document has falls back to the next shorter one at
    0.4 of its score.  Words are lower-cased in A to Z.  Texts that are null or
    blank have no words, score 0 and a null mean; repeated rows count each other.

    Words come first, then pairs, then longer n-grams.  Each run of documents gives
    one row per distinct n-gram, as a 64-bit hash, unless a shorter part of it is
    in no other run.  These rows are split by n-gram, added up to the table of
    counts, and joined with it; the counts that other runs add go back to the run.
    Each step's result is written, and its shuffled rows are dropped before the next.
    The counts found for a run stay in files; later steps exchange only where they are.
    """
    texts = write_runs(docs, RUN_BYTES, hashed)
    n_runs = max(1, texts.count())
    corpus_words = texts.repartition(n_runs).mapInArrow(count_words, "n bigint").agg(F.sum("n")).first()[0] or 0
    folder = new_run_dir(docs.sparkSession, "counts-elsewhere")
    steps: list[tuple[int, DataFrame]] = []

    def with_found(lengths: range) -> DataFrame:
        """Every run with what is known of its n-grams of these lengths."""
        known = [step for n, step in steps if n in lengths]
        if not known:
            return texts.withColumn("found", F.lit(None).cast("array<struct<length: bigint, n: bigint, path: string, offset: bigint, size: bigint>>")).repartition(n_runs)
        found = functools.reduce(DataFrame.unionAll, known).groupBy("run").agg(F.collect_list(F.struct("length", "n", "path", "offset", "size")).alias("found"))
        return texts.join(found, "run", "left").repartition(n_runs)

    def counted(length: int, piece: int) -> DataFrame:
        def explode(batches):
            for run in runs_with_counts(batches):
                grams, places, times = shared_grams(run, length, piece)
                for at in range(0, len(grams), BATCH_ROWS):
                    part = slice(at, at + BATCH_ROWS)
                    yield pa.RecordBatch.from_arrays([pa.array(grams[part].view(np.int64)), pa.array(places[part]), pa.array(np.full(len(grams[part]), run["run"])), pa.array(times[part])],
                                                     names=["gram", "place", "run", "times"])

        def gather(batches):
            writer, rows = SegmentWriter(folder, ".counts"), []
            for others in tables_by_run(batches):
                places = others["place"].to_numpy()
                counts = np.zeros(places.max() + 1, np.int64)
                counts[places] = others["others"].to_numpy()
                data = packed(counts)
                rows.append((others["run"][0].as_py(), length, len(counts), writer.path, writer.add(data), len(data)))
            writer.close()
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=["run", "length", "n", "path", "offset", "size"])

        grams = with_found(range(length - 1, length)).mapInArrow(explode, "gram bigint NOT NULL, place bigint NOT NULL, run bigint NOT NULL, times bigint NOT NULL").repartition(n_runs, "gram")
        # Both sides of the join read one shuffle, as they need the same columns in the same parts.
        # There are as many parts as runs, so the counts of one part always fit into memory, and no side is sorted.
        counts = grams.groupBy("gram").agg(F.sum("times").alias("total"), F.max("run").alias("last"), F.min("run").alias("first"), F.max("place").alias("highest")).where("first < last AND highest >= 0").drop("highest")
        others = grams.join(counts.hint("shuffle_hash"), "gram").select("run", "place", (F.col("total") - F.col("times")).alias("others"))
        found = others.repartition("run").sortWithinPartitions("run").mapInArrow(gather, "run bigint, length bigint, n bigint, path string, offset bigint, size bigint")
        return saved(found, "gram-counts", drop_shuffles=True)

    for length in range(1, order + 1):
        steps += [(length, counted(length, piece)) for piece in range(SLICES.get(length, 1))]

    def score(batches):
        for run in runs_with_counts(batches):
            doc_ids, hashes, first = read_words(run)
            words, scores = score_words(run, hashes, first, order, corpus_words)
            mean = pa.array(scores / np.maximum(words, 1), mask=words == 0)
            yield pa.RecordBatch.from_arrays([doc_ids, pa.array(words), pa.array(scores), mean], names=["doc_id", "n_words", "log_score", "mean_log_score"])

    return with_found(range(1, order + 1)).mapInArrow(score, "doc_id bigint, n_words bigint, log_score double, mean_log_score double")


def tables_by_run(batches):
    """One table for each run, from rows in order of their run."""
    run, held = None, []
    for batch in batches:
        runs = batch["run"].to_numpy()
        starts = np.flatnonzero(np.diff(runs, prepend=runs[:1] - 1))
        for start, stop in zip(starts, np.append(starts[1:], len(runs))):
            if held and runs[start] != run:
                yield pa.Table.from_batches(held)
                held = []
            run = runs[start]
            held.append(batch.slice(start, stop - start))
    if held:
        yield pa.Table.from_batches(held)


def rows_of(batches):
    """The rows of a table of runs, one at a time."""
    for batch in batches:
        for row in range(batch.num_rows):
            yield batch.slice(row, 1).to_pylist()[0]


def runs_with_counts(batches):
    """Runs one at a time, with the counts that were found for them."""
    for run in rows_of(batches):
        for part in run["found"] or []:
            part["others"] = read_segment(part["path"], part["offset"], part["size"])
        yield run


def count_words(batches):
    for run in rows_of(batches):
        yield pa.RecordBatch.from_arrays([pa.array([len(read_words(run)[1])])], names=["n"])


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language-model score of every document."""
    return score_documents(read_table(spark, data_dir, "documents"))
