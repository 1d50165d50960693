"""Copies are removed without moving the payloads of messages that landed once."""

from __future__ import annotations

import re
from collections import Counter

import pytest

from venuespread.plans import feed_jobs
from venuespread.sources.copies import one_row_each

# Rows 2 and 5 and the one without a number landed more than once.
ROWS = [(1, "a"), (2, "b"), (2, "b"), (3, None), (4, "a"), (5, ""), (5, ""), (5, ""), (None, "n"), (None, "n")]


@pytest.mark.parametrize("most_repeated", [0, 2, 3, 1_000])
def test_every_message_stays_once(spark, most_repeated):
    rows = spark.createDataFrame(ROWS, "seq bigint, payload string").repartition(4)
    found = Counter(tuple(r) for r in one_row_each(rows, ["seq"], most_repeated).collect())
    assert found == Counter(set(ROWS))


def test_tables_without_copies_and_empty_ones(spark):
    rows = spark.createDataFrame(ROWS[:2], "seq bigint, payload string")
    assert sorted(map(tuple, one_row_each(rows, ["seq"]).collect())) == ROWS[:2]
    assert one_row_each(rows.limit(0), ["seq"]).count() == 0


@pytest.mark.parametrize("scan", [feed_jobs.scan_order_books, feed_jobs.scan_depth_feed])
def test_only_rows_with_a_repeated_number_are_shuffled(spark, sf_mid, scan):
    """Each shuffle by the payload reads the rows that matched a repeated number."""
    plan = scan(spark, sf_mid)._jdf.queryExecution().optimizedPlan().toString()
    removals = re.split(r"Aggregate \[", plan)[1:]
    assert len(removals) == 1 and "LeftSemi" in removals[0] and "LeftAnti" not in removals[0]
