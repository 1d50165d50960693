"""Removal of long passages that stand in the corpus more than once."""

from __future__ import annotations


import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .suffix_array import repeated_windows
from .text import BASE, BASE_INVERSE, BYTE_VALUES, mixed, offsets_of, powers
from .text_runs import bucket_count, by_bucket, read_run, spread, with_answers, write_runs

PASSAGE_BYTES = 200
MARK_BYTES = 32            # a passage is known by the least hash of its 32-byte pieces
LONGEST_STRETCH = 2_000    # passages sorted together as one text at most
COUNT_BYTES, SORT_BYTES = 100_000_000, 4_000_000  # of corpus text per bucket
COMMON = 100_000           # passages with one mark, above which they are dealt further


def piece_hashes(data: np.ndarray, size: int, values: np.ndarray = BYTE_VALUES) -> np.ndarray:
    """A 64-bit hash of the `size` bytes from every position on; other byte values give an independent one."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * powers(BASE, len(data)), out=sums[1:])
    return mixed((sums[size:] - sums[:-size]) * powers(BASE_INVERSE, len(data) + 1)[:len(data) + 1 - size])


def stretches(texts: pa.LargeStringArray, size: int) -> tuple[np.ndarray, ...]:
    """The run's bytes, hashes of its pieces, and ranges of neighbouring passages with one mark: mark, first passage, number.

    Equal passages have equal marks, wherever they stand.
    """
    offsets = offsets_of(texts)
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, np.uint8)[offsets[0]:offsets[-1]] if buffer else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0]
    none = np.zeros(0, np.int64)
    if len(data) < size:
        return data, none.astype(np.uint64), none.astype(np.uint64), none, none
    marks = pieces = piece_hashes(data, MARK_BYTES)
    width, span = 1, size - MARK_BYTES + 1
    while 2 * width <= span:
        marks = np.minimum(marks[:-width], marks[width:])
        width *= 2
    if span > width:
        marks = np.minimum(marks[:width - span], marks[span - width:])
    # A passage must lie within its text; ranges end with the text, at a new mark, and at a fixed length.
    inside = np.zeros(len(data) + 1, np.int32)
    long_enough = np.diff(offsets) >= size
    np.add.at(inside, offsets[:-1][long_enough], 1)
    np.add.at(inside, (offsets[1:] - size + 1)[long_enough], -1)
    valid = np.cumsum(inside)[:len(marks)] > 0
    begins = valid & np.concatenate(([True], (marks[1:] != marks[:-1]) | ~valid[:-1]))
    starts_of_texts = offsets[:-1][long_enough]
    begins[starts_of_texts] = True
    starts = np.flatnonzero(begins)
    ends_at = np.flatnonzero(valid & np.concatenate((~valid[1:], [True])) | np.concatenate((begins[1:], [False])) & valid) + 1
    lengths = ends_at - starts
    return data, pieces, marks[starts], starts, lengths


def dealt_passages(texts: DataFrame, size: int, common: int = COMMON) -> DataFrame:
    """Passages whose mark stands in the corpus more than once, in buckets where equal ones meet.

    Buckets from 0 on hold the texts of ranges, dealt by their mark.  A mark with
    more than `common` passages, such as that of a licence line, would fill one
    bucket, so its passages are dealt one by one to the buckets below 0, by a
    hash of their own bytes and as 128-bit hashes (first, second) with their place.
    """
    count_buckets, sort_buckets = bucket_count(texts, COUNT_BYTES), bucket_count(texts, SORT_BYTES)

    def distinct_marks(texts_of_run: pa.LargeStringArray):
        data, pieces, marks, starts, lengths = stretches(texts_of_run, size)
        keys, same = np.unique(marks, return_inverse=True)
        # How often each mark stands in the run; a range can hold its mark twice.
        known = np.zeros(1 << 22, bool)
        known[keys & np.uint64((1 << 22) - 1)] = True
        pieces = pieces[known[pieces & np.uint64((1 << 22) - 1)]]
        place = np.minimum(np.searchsorted(keys, pieces), max(0, len(keys) - 1))
        often = np.bincount(place[keys[place] == pieces] if len(keys) else place, minlength=len(keys)) > 1
        return data, starts, lengths, keys, same, often

    def ask(batches):
        for batch in batches:
            for run in batch.to_pylist():
                _, _, lengths, keys, same, often = distinct_marks(read_run(run)[1])
                sizes = np.bincount(same, lengths, len(keys)).astype("<u4")
                rows = [(bucket, run["run"], keys[at].tobytes(), often[at].tobytes(), sizes[at].tobytes()) for bucket, at in by_bucket(keys, count_buckets)]
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=["bucket", "run", "marks", "often", "sizes"])

    def compare(table: pa.Table) -> pa.Table:
        marks = np.frombuffer(b"".join(table["marks"].to_pylist()), np.uint64)
        _, same, counts = np.unique(marks, return_inverse=True, return_counts=True)
        often = (counts[same] > 1) | np.frombuffer(b"".join(table["often"].to_pylist()), bool)
        total = np.bincount(same, np.frombuffer(b"".join(table["sizes"].to_pylist()), "<u4"))[same]
        often = np.where(often & (total > common), 2, often).astype(np.uint8)
        ends = np.cumsum([len(x) for x in table["often"].to_pylist()])
        return pa.table({"bucket": table["bucket"], "run": table["run"], "often": pa.array([x.tobytes() for x in np.split(often, ends[:-1])], pa.binary())})

    def send(table: pa.Table) -> pa.Table:
        """Each distinct text of a range with a repeated mark once per run, with the places where it stands."""
        run = table["run"][0].as_py()
        data, starts, lengths, keys, same, _ = distinct_marks(read_run({c: table[c][0].as_py() for c in ("path", "offset", "length")})[1])
        often, found = np.zeros(len(keys), np.uint8), dict(zip(table["bucket"].to_pylist(), table["often"].to_pylist()))
        for bucket, at in by_bucket(keys, count_buckets):
            often[at] = np.frombuffer(found[bucket], np.uint8)
        chosen = np.flatnonzero(often[same] == 1)
        text, rows = data.tobytes(), []
        for bucket, at in by_bucket(keys[same[chosen]], sort_buckets):
            places: dict[bytes, list[int]] = {}
            for start, length in zip(starts[chosen[at]].tolist(), lengths[chosen[at]].tolist()):
                for cut in range(0, length, LONGEST_STRETCH):
                    places.setdefault(text[start + cut:start + min(length, cut + LONGEST_STRETCH) + size - 1], []).append(start + cut)
            rows.append((bucket, run, list(places), list(places.values()), b"", b"", b"", [], []))
        chosen = np.flatnonzero(often[same] == 2)
        if len(chosen):
            places = {}
            for start, length in zip(starts[chosen].tolist(), lengths[chosen].tolist()):
                places.setdefault(text[start:start + length + size - 1], []).append(start)
            # All passages of a text that stands twice in the run are repeated; they are sent for the other runs' sake, without a place.
            known = [(start, start + len(x) - size + 1) for x, at in places.items() if len(at) > 1 for start in at]
            if known:
                rows.append((-1 - run % sort_buckets, run, [], [], b"", b"", b"", *map(list, zip(*known))))
            count = np.array([len(x) - size + 1 for x in places])
            begin = np.array([at[0] for at in places.values()])
            at = np.repeat(begin - np.cumsum(count) + count, count) + np.arange(count.sum())
            first, second = piece_hashes(data, size)[at], piece_hashes(data, size, BYTE_VALUES[::-1])[at]
            at = np.where(np.repeat([len(x) > 1 for x in places.values()], count), -1, at).astype("<i4")
            rows += [(-1 - bucket, run, [], [], first[k].tobytes(), second[k].tobytes(), at[k].tobytes(), [], []) for bucket, k in by_bucket(first, sort_buckets)]
        columns = list(zip(*rows)) or [()] * 9
        types = (pa.int64(), pa.int64(), pa.list_(pa.binary()), pa.list_(pa.list_(pa.int32())), *[pa.binary()] * 3, *[pa.list_(pa.int32())] * 2)
        return pa.table([pa.array(c, t) for c, t in zip(columns, types)], names=["bucket", "run", "texts", "places", "first", "second", "at", "starts", "ends"])

    asked = spread(texts).mapInArrow(ask, "bucket bigint, run bigint, marks binary, often binary, sizes binary")
    answers = asked.groupBy("bucket").applyInArrow(compare, "bucket bigint, run bigint, often binary")
    return with_answers(texts, answers).where("bucket IS NOT NULL").groupBy("run").applyInArrow(
        send, "bucket bigint, run bigint, texts array<binary>, places array<array<int>>, first binary, second binary, at binary, starts array<int>, ends array<int>")


def removed_ranges(texts: DataFrame, size: int, common: int = COMMON) -> DataFrame:
    """(run, starts, ends): ranges of passages within each run that also start elsewhere."""

    def match(table: pa.Table) -> pa.Table:
        """The places of all passages of a bucket whose hashes are there more than once."""
        first, second, at = (np.frombuffer(b"".join(table[c].to_pylist()), t) for c, t in (("first", "<u8"), ("second", "<u8"), ("at", "<i4")))
        order = np.lexsort((second, first))
        equal = (first[order[1:]] == first[order[:-1]]) & (second[order[1:]] == second[order[:-1]])
        repeated = np.zeros(len(order), bool)
        repeated[order[1:][equal]] = True
        repeated[order[:-1][equal]] = True
        repeated &= at >= 0
        ends = np.cumsum([len(x) // 4 for x in table["at"].to_pylist()])
        found = [a[r] for a, r in zip(np.split(at, ends[:-1]), np.split(repeated, ends[:-1]))]
        return pa.table({"run": table["run"], "starts": pa.array([[*known, *x.tolist()] for known, x in zip(table["starts"].to_pylist(), found)], pa.list_(pa.int32())),
                         "ends": pa.array([[*known, *(x + 1).tolist()] for known, x in zip(table["ends"].to_pylist(), found)], pa.list_(pa.int32()))})

    def sort(table: pa.Table) -> pa.Table:
        """Sort all distinct texts of a bucket together and return the repeated passages of each run."""
        if table["bucket"][0].as_py() < 0:
            return match(table)
        numbers: dict[bytes, int] = {}
        seen: list[int] = []
        held = []
        for run, texts_of_run, places in zip(table["run"].to_pylist(), table["texts"].to_pylist(), table["places"].to_pylist()):
            for text, at in zip(texts_of_run, places):
                number = numbers.setdefault(text, len(numbers))
                if number == len(seen):
                    seen.append(0)
                seen[number] += len(at)
                held.append((run, number, at))
        sizes = np.fromiter(map(len, numbers), np.int64, len(numbers)) + 1
        begins = np.cumsum(sizes) - sizes
        data = np.frombuffer(b"\xff".join([*numbers, b""]), np.uint8) + np.uint8(1)  # UTF-8 has no byte 255: it becomes the 0 behind each text
        count = sizes - size
        wanted = np.repeat(begins - np.cumsum(count) + count, count) + np.arange(count.sum())
        flags = np.zeros(len(data) + 1, bool)
        flags[repeated_windows(data, wanted, size)] = True
        found: dict[int, tuple[list, list]] = {}
        for number, (begin, n, times) in enumerate(zip(begins.tolist(), count.tolist(), seen)):
            if times > 1:
                flags[begin:begin + n] = True
        edges = np.flatnonzero(np.diff(np.concatenate(([False], flags)).astype(np.int8)))
        firsts, lasts = edges[::2], edges[1::2]
        low, high = np.searchsorted(firsts, begins), np.searchsorted(firsts, begins + count)
        for run, number, at in held:
            starts, ends = found.setdefault(run, ([], []))
            for k in range(low[number], high[number]):
                a, b = int(firsts[k] - begins[number]), int(lasts[k] - begins[number])
                starts.extend([x + a for x in at])
                ends.extend([x + b for x in at])
        return pa.table({"run": pa.array(list(found), pa.int64()), "starts": pa.array([s for s, _ in found.values()], pa.list_(pa.int32())),
                         "ends": pa.array([e for _, e in found.values()], pa.list_(pa.int32()))})

    return dealt_passages(texts, size, common).groupBy("bucket").applyInArrow(sort, "run bigint, starts array<int>, ends array<int>")


def without_repeated_passages(docs: DataFrame, size: int = PASSAGE_BYTES, common: int = COMMON) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans and kept (binary): each text without the bytes of passages that occur elsewhere.

    A passage is `size` bytes within one text.  Every byte of one that also starts
    at any other place, in the same text or another, is removed; the comparison is
    with the texts as given.  Null texts are empty.  Repeated rows are copies of
    each other.  Bytes are kept as they are, so a character may be cut.
    """
    texts = write_runs(docs)

    def cut(table: pa.Table) -> pa.Table:
        doc_ids, column = read_run({c: table[c][0].as_py() for c in ("path", "offset", "length")})
        offsets = offsets_of(column)
        data = np.frombuffer(column.buffers()[2], np.uint8)[offsets[0]:offsets[-1]] if column.buffers()[2] else np.zeros(0, np.uint8)
        offsets = offsets - offsets[0]
        change = np.zeros(len(data) + 1, np.int64)
        for starts, ends in zip(table["starts"], table["ends"]):
            if starts.is_valid:
                np.add.at(change, starts.values.to_numpy(), 1)
                np.add.at(change, ends.values.to_numpy() + size - 1, -1)
        gone = np.cumsum(change[:-1]) > 0
        first = gone & np.concatenate(([True], ~gone[:-1]))[:len(gone)]
        first[offsets[:-1][offsets[:-1] < len(data)]] = gone[offsets[:-1][offsets[:-1] < len(data)]]
        total, spans = (np.concatenate(([0], np.cumsum(x))) for x in (gone, first))
        kept = [data[a:b][~gone[a:b]].tobytes() for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
        return pa.table({"doc_id": doc_ids, "n_bytes": np.diff(offsets), "n_removed": total[offsets[1:]] - total[offsets[:-1]],
                         "n_spans": spans[offsets[1:]] - spans[offsets[:-1]], "kept": pa.array(kept, pa.binary())})

    return with_answers(texts, removed_ranges(texts, size, common)).groupBy("run").applyInArrow(cut, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")


def documents_without_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the removal of repeated passages of 200 bytes leaves of every document."""
    found = without_repeated_passages(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
