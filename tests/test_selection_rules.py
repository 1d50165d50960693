"""The best-quote rule on hand-made seconds, and its order independence."""

from __future__ import annotations

import datetime as dt
import decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pyspark.sql import functions as F

from venuespread.operators import selection as SEL

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
SCHEMA = ("quote_time timestamp, product string, topic string, partition int, offset bigint, "
          "log_time timestamp, market string, bid decimal(18,8), ask decimal(18,8), bid_levels int, ask_levels int")


def quotes_df(spark, book):
    """One second of one product; book is a list of (bid, ask), None for a missing price, in arrival order."""
    # Made-up quotes for the test, from venues named venue1, venue2, ...
    rows = []
    for i, (bid, ask) in enumerate(book):
        rows.append((T0, "BTC-USD", "asks", 0, i, T0 + dt.timedelta(milliseconds=i), f"venue{i + 1}",
                     None if bid is None else decimal.Decimal(str(bid)),
                     None if ask is None else decimal.Decimal(str(ask)), 1, 1))
    return spark.createDataFrame(rows, SCHEMA)


# (book, winner under widest, winner under tightest), winners as 1-based positions.
CASES = [
    ([(100, 101), (100, 105), (100, 102)], 2, 1),
    ([(100, 102), (101, 103)], 2, 2),
    ([(102, 101), (100, 101)], 2, 1),
    ([(100, 101), (100, None)], 1, 1),
    ([(None, 101), (100, None)], 1, 1),
    ([(100, None)], 1, 1),
    ([(100, None), (101, None)], 2, 2),
    ([(None, 101), (100, 105)], 2, 2),
    ([(0.2, 0.4), (0.1, 0.3)], 2, 2),
]


@pytest.mark.parametrize("book,widest,tightest", CASES)
def test_rule(spark, book, widest, tightest):
    df = quotes_df(spark, book)
    for policy, expected in (("widest", widest), ("tightest", tightest)):
        (row,) = SEL.best_quote(df, policy).collect()
        assert row["market"] == f"venue{expected}", (policy, book)


prices = st.one_of(st.none(), st.integers(min_value=1, max_value=50))


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(prices, prices), min_size=1, max_size=8), st.randoms())
def test_order_and_partitioning_do_not_matter(spark, book, rnd):
    df = quotes_df(spark, book)
    shuffled = list(df.collect())
    rnd.shuffle(shuffled)
    again = spark.createDataFrame(shuffled, SCHEMA).repartition(3)
    first = SEL.best_quote(df).collect()
    second = SEL.best_quote(again).collect()
    assert first == second
    assert first[0]["offset"] in {r["offset"] for r in shuffled}


def test_choosing_again_over_partial_winners(spark):
    """Winners of parts, chosen again, equal the winner over everything."""
    book = [(100, 104), (99, 103), (None, 101), (101, 105), (100, None), (98, 102)]
    df = quotes_df(spark, book)
    whole = SEL.best_quote(df).collect()
    parts = [SEL.best_quote(df.where(F.col("offset") % 2 == k), fields=SEL.WINNER_FIELDS + ["log_time"])
             for k in (0, 1)]
    merged = SEL.best_quote(parts[0].unionByName(parts[1])).collect()
    assert whole == merged
