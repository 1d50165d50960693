"""Near-copies of documents by SimHash fingerprints and balls of half the radius."""

from __future__ import annotations

import functools
import math

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .components import connected_components
from .storage import saved

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
VARIANTS_AT_ONCE = 1_000_000
GROUP_PRINTS = 10_000      # fingerprints that are compared in one group, on average
TASK_PRINTS = 40_000       # and in one task, as their few bytes stand for much work


def fingerprint(text: bytes, size: int = SHINGLE_WORDS) -> int:
    """The bits set in over half of the hashes of the text's word shingles; 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= size:
        return xxhash.xxh64_intdigest(joined, SEED)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.append(0, ends[:-1] + 1)[:len(words) - size + 1].tolist()
    ends = ends[size - 1:].tolist()
    digest, counts = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for at in range(0, len(starts), 100_000):
        hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts[at:at + 100_000], ends[at:at + 100_000])], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * counts > len(starts), bitorder="little").view("<u8")[0])


def with_fingerprints(docs: DataFrame, size: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id and the signed 64-bit fingerprint of every row of docs (doc_id, text)."""

    def compute(batches):
        for batch in batches:
            texts = batch.column("text").cast(pa.binary())
            found = np.fromiter((fingerprint(t.as_py() or b"", size) for t in texts), np.uint64, len(texts))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found.view(np.int64))], names=["doc_id", "print"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(compute, "doc_id bigint, print bigint")


@functools.cache
def flips(bits: int, most: int) -> np.ndarray:
    """All masks of `bits` bits with at most `most` (0 to 2, or more) bits set."""
    masks = {0}
    for _ in range(most):
        masks |= {m | 1 << i for m in masks for i in range(bits)}
    return np.array(sorted(masks), np.uint64)


def short_hashes(values: np.ndarray) -> np.ndarray:
    """32-bit hashes by shifts and XOR alone, so that the hash of a ^ b is that of a ^ that of b."""
    for _ in range(3):
        values = values ^ values << np.uint64(13)
        values = values ^ values >> np.uint64(7)
        values = values ^ values << np.uint64(17)
    return (values >> np.uint64(32)).astype(np.uint32)


def colliding_pairs(low: np.ndarray, room: np.ndarray, bits: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of values that share a variant; value i may flip room[i] of its lowest `bits` bits.

    All values that share one variant are chained, so the pairs connect them
    without listing every pair.  Too many variants for one pass are split by
    their highest bit.
    """
    sizes = np.array([sum(math.comb(bits, k) for k in range(r + 1)) for r in range(int(room.max(initial=0)) + 1)])
    if len(low) < 2:
        return []
    if sizes[room].sum() > VARIANTS_AT_ONCE and bits:
        pairs, highest = [], np.uint64(1 << (bits - 1))
        top = (low & highest) > 0
        for bit in (False, True):
            left = room - (top != bit)
            mine = np.flatnonzero(left >= 0)
            pairs += [(mine[a], mine[b]) for a, b in colliding_pairs(low[mine] & ~highest, left[mine], bits - 1)]
        return pairs
    parts = [(np.flatnonzero(room == r), flips(bits, r)) for r in np.unique(room).tolist()]
    # Few variants are shared, and short hashes sort fast.  Only variants whose hash ends like one that is there twice are compared whole.
    hashes = [(short_hashes(low[mine])[:, None] ^ short_hashes(masks)).ravel() for mine, masks in parts]
    ordered = np.sort(np.concatenate(hashes))
    ends = np.zeros(1 << 16, bool)
    ends[ordered[1:][ordered[1:] == ordered[:-1]].astype(np.uint16)] = True
    variants, owners = [], []
    for (mine, masks), found in zip(parts, hashes):
        at, mask = np.divmod(np.flatnonzero(ends[found.astype(np.uint16)]), len(masks))
        variants.append(low[mine[at]] ^ masks[mask])
        owners.append(mine[at])
    variants, owners = np.concatenate(variants), np.concatenate(owners)
    order = np.argsort(variants)
    variants, owners = variants[order], owners[order]
    same = np.flatnonzero(variants[1:] == variants[:-1])
    return [(owners[same], owners[same + 1])]


def by_block(prints: DataFrame, bits: int, most: int = MAX_BITS) -> DataFrame:
    """Rows (block, key, print, node) in which fingerprints at most `most` bits apart share a block and a key of `bits` bits.

    Of most + 1 blocks, two such fingerprints have one in common.  Each is sent once
    per block, turned so that the block comes first.  Only a key longer than a block
    needs more rows: its further bits come in all variants within half the distance.
    """
    width = 64 // (most + 1)

    def spread(batches):
        masks = flips(max(0, bits - width), -(-most // 2))
        for batch in batches:
            values = batch.column("print").to_numpy().view(np.uint64)
            rows = pa.array(np.repeat(np.arange(len(values)), len(masks)))
            for block in range(most + 1):
                turned = values << np.uint64(block * width) | values >> np.uint64(-block * width % 64)
                keys = ((turned >> np.uint64(64 - bits))[:, None] ^ masks).ravel()
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(keys), block, np.int32)), pa.array(keys.view(np.int64)), pa.array(turned.view(np.int64)).take(rows), batch.column("node").take(rows)],
                                                 names=["block", "key", "print", "node"])

    return prints.select("print", "node").mapInArrow(spread, "block int, key bigint, print bigint, node bigint")


def fingerprint_links(prints: DataFrame, most: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that connect all fingerprints at most `most` bits apart; prints: (print, node), each print once.

    Two such fingerprints share a variant within half that distance of both.
    Variants are compared among fingerprints that have a block in common, by as
    many of its bits as keep a group small.
    """
    half = -(-most // 2)
    n = prints.count()
    bits = min(40, max(1, math.ceil(math.log2(max(2, n / GROUP_PRINTS)))))

    def link(table: pa.Table) -> pa.Table:
        values = table["print"].to_numpy().view(np.uint64)
        nodes, key = table["node"].to_numpy(), np.uint64(table["key"][0].as_py())
        room = half - np.bitwise_count((values >> np.uint64(64 - bits)) ^ key).astype(np.int64)
        links = [np.zeros((0, 2), np.int64)]
        # What they share of their block beyond the key stays as it is.
        for a, b in colliding_pairs(values & np.uint64((1 << (64 - bits)) - 1), room, 64 - max(bits, 64 // (most + 1))):
            near = np.bitwise_count(values[a] ^ values[b]) <= most
            links.append(np.unique(np.sort(np.stack([nodes[a[near]], nodes[b[near]]], axis=1), axis=1), axis=0))
        links = np.unique(np.concatenate(links), axis=0)
        links = links[links[:, 0] != links[:, 1]]
        return pa.table({"a": links[:, 0], "b": links[:, 1]})

    return by_block(prints, bits, most).repartition(1 + n * (most + 1) // TASK_PRINTS, "block", "key").groupBy("block", "key").applyInArrow(link, "a bigint, b bigint")


def near_copy_groups(docs: DataFrame, size: int = SHINGLE_WORDS, most: int = MAX_BITS) -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id, the smallest doc_id reachable over links.

    Fingerprints at most `most` bits apart are linked.  Null and blank texts have
    fingerprint zero and are linked like any other.  Repeated rows are returned
    each; an empty table gives no rows.  Rows without a doc_id are grouped with
    their like, and get a null component when no row of it has a doc_id.
    """
    found = saved(with_fingerprints(docs, size), "fingerprints")
    # Copies collapse first: a node of the graph is a distinct fingerprint, named by a row number of its own.
    prints = saved(found.groupBy("print").agg(F.min("doc_id").alias("first")).withColumn("node", F.monotonically_increasing_id()), "prints")
    roots = connected_components(fingerprint_links(prints, most))
    grouped = prints.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    least = grouped.groupBy("root").agg(F.min("first").alias("component_id"))
    groups = grouped.join(least, "root").select("print", "component_id")
    return found.join(groups, "print").select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def document_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with their fingerprint and group of near-copies."""
    return near_copy_groups(read_table(spark, data_dir, "documents"))
