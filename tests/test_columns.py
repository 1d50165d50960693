"""Column expressions on small hand-made rows, odd values included."""

from __future__ import annotations

import datetime as dt
import decimal

from pyspark.sql import functions as F

from venuespread.functions import columns as C


def one(spark, expr, value, schema="x string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


def test_symbols_and_channels(spark):
    assert one(spark, C.normalize_symbol("x"), "BTC/USD") == "BTC-USD"
    assert one(spark, C.channel_name("x"), "btc_usd") == "ok_sub_spotusd_btc_usd_depth"
    assert one(spark, C.channel_name("x", "trades"), "btc_usd") == "ok_sub_spotusd_btc_usd_trades"


def test_wire_time_round_trip(spark):
    ts = dt.datetime(2024, 1, 1, 0, 0, 5, 700000, tzinfo=dt.timezone.utc)
    text = one(spark, C.wire_time(C.cut_to_second("x")), ts, "x timestamp")
    assert text == "2024-01-01T00:00:05+0000"
    back = one(spark, C.parse_wire_time("x"), text)
    assert back.replace(tzinfo=None) == dt.datetime(2024, 1, 1, 0, 0, 5)
    for bad in ("2024-01-01 00:00:05+0000", "2024-01-01T00:00:05Z", "2024-13-01T00:00:05+0000", ""):
        assert one(spark, C.parse_wire_time("x"), bad) is None


def test_prices_and_spreads(spark):
    assert one(spark, C.to_price("x"), "0.123456785") == decimal.Decimal("0.12345679")
    assert one(spark, C.to_price("x"), "12345678901") is None
    assert one(spark, C.to_price("x"), "abc") is None
    row = spark.createDataFrame([(decimal.Decimal(99), decimal.Decimal(100)), (decimal.Decimal(99), decimal.Decimal(0)),
                                 (None, decimal.Decimal(100)), (decimal.Decimal(0), decimal.Decimal(100))],
                                "bid decimal(18,8), ask decimal(18,8)")
    got = [r[0] for r in row.select(C.spread_pct("bid", "ask")).collect()]
    assert abs(got[0] - (-1.0)) < 1e-12 and got[1] is None and got[2] is None and got[3] == -100.0


def test_json_access(spark):
    # Made-up payloads for the test: a number where text is expected, a null time, levels as text and numbers.
    doc = '{"product": 5, "time": null, "bids": [[6200.1, 1], ["6200.0", "2"]], "asks": [], "flag": true}'
    df = spark.createDataFrame([(doc,)], "p string").select(C.parse_json("p").alias("v"))
    r = df.select(
        C.json_string("v", "$.product").alias("product_text"),
        C.json_text("v", "$.product").alias("product_any"),
        C.json_has("v", "$.time").alias("has_time"), C.json_is_null("v", "$.time").alias("time_null"),
        C.json_has("v", "$.missing").alias("has_missing"),
        C.first_level_price(C.json_levels("v", "$.bids")).alias("bid"),
        C.level_count(C.json_levels("v", "$.bids")).alias("nb"),
        C.first_level_price(C.json_levels("v", "$.asks")).alias("ask"),
        C.level_count(C.json_levels("v", "$.asks")).alias("na"),
        C.level_count(C.json_levels("v", "$.absent")).alias("n_absent"),
        C.json_price("v", "$.flag").alias("flag_price"),
    ).first()
    assert r.product_text is None and r.product_any == "5"
    assert r.has_time and r.time_null and not r.has_missing
    assert r.bid == decimal.Decimal("6200.1") and r.nb == 2
    assert r.ask is None and r.na == 0 and r.n_absent == 0
    assert r.flag_price is None


def test_fence_keeps_rows_and_columns(spark):
    df = spark.range(5).withColumn("y", F.col("id") * 2)
    fenced = C.fence(df)
    assert fenced.columns == ["id", "y"]
    assert sorted(tuple(r) for r in fenced.where("y > 4").collect()) == [(3, 6), (4, 8)]


def test_only_one_whole_json_value_is_accepted(spark):
    """Deliberately malformed texts, made up for this test, beside valid ones."""
    good = ['{"a":1}', ' {"a":[1,2]} ', "[]", '[{"a":1},{"b":2}]']
    bad = ['{"a":1}{"b":2}', '{"a":1}}', '{"a":1} x }', "[1][2]", "[1],[2]", "", "{", None]
    df = spark.createDataFrame([(t,) for t in good + bad], "p string").select(C.parse_json("p").isNotNull().alias("ok"))
    assert [r.ok for r in df.collect()] == [True] * len(good) + [False] * len(bad)


def test_times_without_a_date_or_beyond_a_timestamp_are_null(spark):
    df = spark.createDataFrame([("09:00",), ("2024",), ("2024-05-01T09:00:00.5Z",), ("2024-05-01",)], "t string")
    assert [r[0] is not None for r in df.select(C.iso_to_timestamp("t")).collect()] == [False, False, True, False]
    df = spark.createDataFrame([("253402300799",), ("253402300800",), ("1e99",), ("soon",), ("0",)], "t string")
    assert [r[0] for r in df.select(C.epoch_to_timestamp("t").isNotNull()).collect()] == [True, False, False, False, True]
