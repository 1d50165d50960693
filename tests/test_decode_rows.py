"""Decoding hand-made quote-log messages, including every kind of reject."""

from __future__ import annotations

import datetime as dt
import decimal

import pytest

from venuespread.operators import decode as D

T = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
SCHEMA = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"

# Made-up wire messages for the test, in the two venue styles and with faults.
MESSAGES = [
    (b'{"bids": 6200.1, "len_bids": 2, "asks": 6200.3, "len_asks": 1, "product": "BTC-USD", '
     b'"time": "2024-01-01T00:00:00+0000", "market": "Cex"}', None),
    (b'{"market": "okcoin", "time": "2024-01-01T00:00:00+0000", "product": "BTC-USD", "bids": "0", '
     b'"len_bids": "0", "asks": "6200.4", "len_asks": "1"}', None),
    (None, "null"),
    (b"", "empty"),
    (b"   ", "not_json"),
    (b"{oops", "not_json"),
    (b"[1, 2]", "not_json"),
    (b"\xff\xfe{}", "not_json"),
    (b'{"product": "BTC-USD", "time": "2024-01-01T00:00:00+0000"}', "missing_field"),
    (b'{"product": 5, "time": "2024-01-01T00:00:00+0000", "market": "Cex"}', "missing_field"),
    (b'{"product": "BTC-USD", "time": null, "market": "Cex"}', "missing_field"),
    (b'{"product": "BTC-USD", "time": "2024-01-01 00:00:00", "market": "Cex"}', "bad_time"),
    (b'{"product": "BTC-USD", "time": "2024-02-30T00:00:00+0000", "market": "Cex"}', "bad_time"),
    (b'{"product": "BTC-USD", "time": "2024-01-01T00:00:01+0000", "market": "Bitstamp", "bids": "x", '
     b'"asks": 12345678901, "len_bids": 1}', None),
    (b'{"product": "BTC-USD", "time": "2024-01-01T00:00:00+0000", "market": "Cex"} trailing', "not_json"),
    (b'{"market": "Bitstamp", "product": "BTC-USD", "time": "2024-01-01T00:00:02+0000", "market": "Cex"}', None),
]


def decoded(spark):
    rows = [(b"k", v, "asks", 0, i, T) for i, (v, _) in enumerate(MESSAGES)]
    rows.append(rows[0])  # the same message read twice
    return {r.offset: r for r in D.decode_quote(spark.createDataFrame(rows, SCHEMA)).collect()}


def test_reasons_and_fields(spark):
    got = decoded(spark)
    assert len(got) == len(MESSAGES)
    rejects = {r.offset: r.reason for r in D.quote_rejects(spark.createDataFrame(
        [(b"k", v, "asks", 0, i, T) for i, (v, _) in enumerate(MESSAGES)], SCHEMA)).collect()}
    for i, (_, reason) in enumerate(MESSAGES):
        assert got[i].ok == (reason is None), i
        assert rejects.get(i) == reason, i
        if reason is not None:
            assert got[i].market is None and got[i].quote_time is None
    cex, okc, odd = got[0], got[1], got[13]
    assert (cex.bid, cex.ask, cex.bid_levels, cex.ask_levels) == (
        decimal.Decimal("6200.1"), decimal.Decimal("6200.3"), 2, 1)
    assert okc.bid is None and okc.bid_levels == 0 and okc.ask == decimal.Decimal("6200.4")
    assert okc.quote_time.replace(tzinfo=None) == dt.datetime(2024, 1, 1)
    assert odd.bid is None and odd.ask is None and odd.bid_levels == 1 and odd.ask_levels is None
    assert got[15].market == "Cex"  # a repeated key keeps its last value


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_decoder_matches_plain_python(spark, request, which):
    from tests import quote_reference as qref
    from tests.oracle import assert_same, rows_of, spark_rows
    from venuespread.plans import quote_jobs

    data_dir = request.getfixturevalue(which)
    cols = ["topic", "partition", "offset", "log_time", "ok", "market", "product", "quote_time", "bid", "ask",
            "bid_levels", "ask_levels"]
    expected = rows_of([dict(zip(cols, r)) for r in qref.decode_quote(data_dir)], cols)
    assert_same(spark_rows(quote_jobs.decode_quote(spark, data_dir), cols), expected, cols, "decode")


def test_scan_quote_topics_reads_only_chosen_topics(spark, sf_mid):
    from pyspark.sql import functions as F

    from venuespread.plans import quote_jobs

    both = quote_jobs.scan_quote_topics(spark, sf_mid)
    bids = quote_jobs.scan_quote_topics(spark, sf_mid, topics=["bids"])
    assert bids.where(F.col("topic") != "bids").count() == 0
    assert bids.count() == both.where(F.col("topic") == "bids").count()
    assert both.groupBy("topic", "partition", "offset").count().where("count > 1").count() == 0
