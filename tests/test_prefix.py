"""Range-split running counts and next values equal their one-window versions."""

from __future__ import annotations

import random

from venuespread.operators.prefix import counts_before, next_in_order


def rows(seed: int, n: int = 300):
    rnd = random.Random(seed)
    seqs = rnd.sample(range(10_000), n)
    return [(rnd.choice([1, 2, 3]), s, rnd.random() < 0.3, rnd.random() < 0.5) for s in seqs]


def test_counts_before_across_ranges(spark):
    data = rows(1)
    df = spark.createDataFrame(data, "g long, seq long, a boolean, b boolean")
    got = {(r.g, r.seq): (r.a_before, r.b_before)
           for r in counts_before(df, "g", "seq", ["a", "b"], range_size=16).collect()}
    for g, seq, _, _ in data:
        earlier = [r for r in data if r[0] == g and r[1] < seq]
        assert got[(g, seq)] == (sum(r[2] for r in earlier), sum(r[3] for r in earlier))


def test_next_in_order_across_ranges(spark):
    data = rows(2)
    df = spark.createDataFrame(data, "g long, seq long, a boolean, b boolean")
    got = {(r.g, r.seq): r.nxt for r in next_in_order(df, ["g", "a"], "seq", "nxt", range_size=16).collect()}
    for g, seq, a, _ in data:
        later = [r[1] for r in data if r[0] == g and r[2] == a and r[1] > seq]
        assert got[(g, seq)] == (min(later) if later else None)
