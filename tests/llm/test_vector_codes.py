"""Vector codes against a version in plain Python whole numbers."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest

from venuespread.llm import vector_codes as vc

SCHEMA = "vec_id bigint, embedding array<float>, label int, codes string, error int"


def coded(rows):
    """What rows (vec_id, vector, label) are coded as, one comparison at a time."""
    kept = sorted((i, [math.floor(4096 * x) for x in v], label) for i, v, label in rows if v is not None and all(x is not None and math.isfinite(x) for x in v))
    width = len(kept[0][1]) // 8
    split = {n: [v[p * width:(p + 1) * width] for p in range(8)] for n, (_, v, _) in enumerate(kept)}
    books = [[split[n][p] for n in range(min(16, len(kept)))] for p in range(8)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), e) for e, entry in enumerate(book))

    for _ in range(6):
        for p, book in enumerate(books):
            groups = {}
            for parts in split.values():
                groups.setdefault(nearest(parts[p], book)[1], []).append(parts[p])
            books[p] = [[sum(c) // len(c) for c in zip(*groups[e])] if e in groups else entry for e, entry in enumerate(book)]
    found = []
    for n, (vec_id, _, label) in enumerate(kept):
        best = [nearest(part, book) for part, book in zip(split[n], books)]
        found.append((vec_id, "".join(f"{e:02x}" for _, e in best), sum(d for d, _ in best), label))
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    return [(*row[:3], sum(r[2] for r in found if r[3] == row[3]), digest) for row in found]


def vectors(n, seed=5):
    """Vectors about a few centres, with ties, copies, nulls and components that are no numbers."""
    rng = random.Random(seed)
    rows = [(i, [rng.choice([-0.5, 0.0, 0.25]) + rng.gauss(0, 0.05) for _ in range(16)], rng.choice([None, 1, 2])) for i in range(n)]
    rows = [(i, np.array(v, np.float32).tolist(), label) for i, v, label in rows]
    rows += [(i + n, rows[3][1], 7) for i in range(5)]
    return rows + [(-1, None, 1), (-2, [None] * 16, 1), (-3, [math.nan] * 16, None), (-4, [math.inf] + [0.0] * 15, 2)]


@pytest.mark.parametrize("n", [400, 20, 1])
def test_codes_match_plain_python(spark, tmp_path, n):
    rows = vectors(n) if n > 3 else [(9, [0.1] * 16, None)]
    spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA).repartition(3).write.parquet(str(tmp_path / "embeddings.parquet"))
    assert sorted(map(tuple, vc.compressed_embeddings(spark, str(tmp_path)).collect())) == coded(rows)


def test_decoded_vectors_are_as_far_as_the_error_says(spark):
    rows = vectors(60)
    codes, books = vc.compress_vectors(spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA))
    by_id = {i: v for i, v, _ in rows}
    for row in codes.collect():
        steps = np.floor(np.array(by_id[row.vec_id]) * vc.SCALE)
        assert ((steps - vc.decoded(bytes(row.codes), books) * vc.SCALE) ** 2).sum() == row.error


def test_search_agrees_with_all_distances():
    rng = np.random.default_rng(1)
    for entries in (1, 2, 17, 64):
        book, points = rng.integers(-9, 9, (entries, 3)), rng.integers(-12, 12, (500, 3))
        codes, errors = vc.EntrySearch(book).nearest(points)
        away = ((points[:, None] - book) ** 2).sum(axis=2)
        assert codes.tolist() == away.argmin(axis=1).tolist() and errors.tolist() == away.min(axis=1).tolist()


def test_other_lengths_large_components_and_no_vectors(spark):
    rows = [(1, [1e30, -1e30, 0.5], 1, "x", 1), (2, [0.0, 0.0, 0.5], 1, "x", 1), (3, [1.0], 1, "x", 1), (4, [], 1, "x", 1)]
    codes, books = vc.compress_vectors(spark.createDataFrame(rows, SCHEMA))
    assert sorted(r.vec_id for r in codes.collect()) == [1, 2]
    assert vc.decoded(bytes(codes.where("vec_id = 1").first().codes), books)[:3].tolist() == [32768, -32768, 0.5]
    codes, books = vc.compress_vectors(spark.createDataFrame([], SCHEMA))
    assert codes.count() == 0 and books.size == 0
