"""Benchmark items found inside documents by MinHash over windows sized to the items."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .text import Words, as_strings, runs, shingle_hashes, word_hashes, words_of

SHINGLE_WORDS = 5
CONTAINED = 0.8
HASHES = 32
ITEMS_AT_ONCE = 5000  # items that one pass over the documents looks for
_RANDOM = np.random.Generator(np.random.PCG64(7))
MASKS = _RANDOM.integers(0, 2**63, HASHES, dtype=np.uint64)
FACTORS = _RANDOM.integers(0, 2**62, HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class ItemClass(NamedTuple):
    """Items whose number of shingles is over half of `size` and at most `size`."""

    size: int
    items: np.ndarray     # per hash function: items in the order of their least values
    smallest: np.ndarray  # per hash function: these least values


def least_values(hashes: np.ndarray, starts: np.ndarray, function: int) -> np.ndarray:
    return np.minimum.reduceat((hashes ^ MASKS[function]) * FACTORS[function], starts)


class Items:
    """Benchmark items, partitioned by size, ready to be looked for."""

    def __init__(self, texts: list[str]):
        column = as_strings(pa.array(texts, pa.string()))
        words = words_of(column, 0, len(texts), lower=True)
        hashes, first = shingle_hashes(word_hashes(words), words.first, SHINGLE_WORDS)
        self.shingles = [list(dict.fromkeys(word_shingles(t))) for t in texts]
        sizes = np.array([len(s) for s in self.shingles])
        self.classes = []
        for power in range(3, 64):
            size = 1 << power
            mine = np.flatnonzero((sizes <= size) & (sizes > (size // 2 if power > 3 else 0)))
            if len(mine):
                pieces = [hashes[first[i]:first[i + 1]] for i in mine]
                starts = np.cumsum([0, *map(len, pieces[:-1])])
                values = np.stack([least_values(np.concatenate(pieces), starts, f) for f in range(HASHES)])
                order = np.argsort(values, axis=1)
                self.classes.append(ItemClass(size, mine[order], np.take_along_axis(values, order, axis=1)))

    def candidates(self, words: Words) -> set[tuple[int, int]]:
        """(row, item) pairs whose least values agree in some window for some hash function.

        Rows are cut into blocks of as many shingles as the class's largest item
        has.  An item then lies in two neighbouring blocks, and holds the least
        value of one of them about as often as it fills them.
        """
        hashes, first = shingle_hashes(word_hashes(words), words.first, SHINGLE_WORDS)
        found: set[tuple[int, int]] = set()
        if not len(hashes) or not self.classes:
            return found
        rows, blocks = np.arange(len(first) - 1), {}
        for group in self.classes:
            counts = -(-np.diff(first) // group.size)
            owner = np.repeat(rows, counts)
            inside = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
            blocks[group.size] = owner, first[owner] + inside * group.size
        for function in range(HASHES):
            values, starts = hashes, None
            for group in self.classes:
                owner, begins = blocks[group.size]
                if starts is None:
                    values = least_values(hashes, begins, function)
                else:  # blocks of a larger class are made of whole smaller ones
                    values = np.minimum.reduceat(values, np.searchsorted(starts, begins))
                starts = begins
                least = group.smallest[function]
                left = np.searchsorted(least, values)
                for block in np.flatnonzero(least[np.minimum(left, len(least) - 1)] == values).tolist():
                    at = left[block]
                    while at < len(least) and least[at] == values[block]:
                        found.add((int(owner[block]), int(group.items[function, at])))
                        at += 1
        return found


def word_shingles(text: str) -> list[bytes]:
    words = text.encode().lower().split()
    return [b" " + b" ".join(words[i:i + SHINGLE_WORDS]) + b" " for i in range(len(words) - SHINGLE_WORDS + 1)]


def contained_items(docs: DataFrame, benchmark: DataFrame, least: float = CONTAINED) -> DataFrame:
    """Rows (doc_id, item_id, n_shingles, n_found, containment) for every item found in a document.

    An item is found when at least `least` of its distinct five-word shingles,
    with A to Z in lower case, stand in the document.  Items of fewer than five
    words and null texts have no shingle and are never found.  Repeated rows on
    either side are reported each; without documents or items there are no rows.
    """
    items = benchmark.where("text IS NOT NULL").select(F.col("item_id").cast("bigint"), "text")
    passes = -(-max(1, items.count()) // ITEMS_AT_ONCE)
    docs = docs.where("text IS NOT NULL").select(F.col("doc_id").cast("bigint"), "text")
    found = None
    for number in range(passes):
        part = found_in(docs, items.where(F.pmod(F.xxhash64("text"), F.lit(passes)) == number).collect(), least)
        found = part if found is None else found.unionByName(part)
    return found


def found_in(docs: DataFrame, rows: list, least: float) -> DataFrame:
    """One pass over all documents for a bounded list of items."""
    ids, texts = [r.item_id for r in rows], [r.text for r in rows]

    def search(batches):
        items = Items(texts)
        for batch in batches:
            column = as_strings(batch.column("text"))
            for row, stop in runs(column):
                hits, shown, text = [], -1, b""
                for at, item in sorted(items.candidates(words_of(column, row, stop, lower=True))):
                    if at != shown:
                        shown, text = at, b" " + b" ".join(column[row + at].as_py().encode().lower().split()) + b" "
                    shingles = items.shingles[item]
                    count = sum(s in text for s in shingles)
                    if count >= least * len(shingles):
                        hits.append((batch.column("doc_id")[row + at].as_py(), ids[item], len(shingles), count, count / len(shingles)))
                if hits:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*hits), (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.float64()))],
                                                     names=["doc_id", "item_id", "n_shingles", "n_found", "containment"])

    return docs.mapInArrow(search, "doc_id bigint, item_id bigint, n_shingles bigint, n_found bigint, containment double")


def leaked_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """All benchmark items that stand in some document."""
    return contained_items(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
