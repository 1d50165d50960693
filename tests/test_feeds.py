"""Feed ingestion and depth-feed health against plain-Python versions of the same rules."""

from __future__ import annotations

import pytest

from venuespread.plans import feed_jobs

from tests import feed_reference as ref
from tests.oracle import assert_same, rows_of, spark_rows

INGEST_COLUMNS = ["seq", "element", "market", "product", "quote_time", "bid", "ask", "bid_levels",
                  "ask_levels", "topic", "key"]


@pytest.fixture(params=["sf_mid", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def _expected(rows, columns):
    return rows_of([dict(zip(columns, r)) for r in rows], columns)


def test_ingest_venue_feeds(spark, data_dir):
    got = spark_rows(feed_jobs.ingest_venue_feeds(spark, data_dir), INGEST_COLUMNS)
    assert_same(got, _expected(ref.ingest(data_dir), INGEST_COLUMNS), INGEST_COLUMNS, "ingest")


def test_normalize_order_book(spark, data_dir):
    cols = ["seq", "market", "product", "quote_time", "bid", "ask", "bid_levels", "ask_levels"]
    got = spark_rows(feed_jobs.normalize_order_book(spark, data_dir), cols)
    assert_same(got, _expected(ref.normalize_order_book(data_dir), cols), cols, "books")


def test_require_time_key(spark, data_dir):
    cols = ["seq", "market", "time_null"]
    got = spark_rows(feed_jobs.require_time_key(spark, data_dir), cols)
    assert_same(got, _expected(ref.require_time_key(data_dir), cols), cols, "time key")


def test_depth_feed_health_and_streaks(spark, data_dir):
    health, streaks = ref.depth_health(data_dir)
    hcols = ["session_id", "frames", "bad_frames", "quotes", "max_streak", "tripped", "trip_seq"]
    assert_same(spark_rows(feed_jobs.depth_feed_health(spark, data_dir), hcols),
                _expected(health, hcols), hcols, "health")
    scols = ["session_id", "first_seq", "last_seq", "bad_frames", "tripped"]
    assert_same(spark_rows(feed_jobs.feed_error_streaks(spark, data_dir), scols),
                _expected(streaks, scols), scols, "streaks")


def test_publish_round_trip(spark, data_dir):
    """Encoded wire quotes decode back to the quotes they came from."""
    from pyspark.sql import functions as F

    from venuespread.operators import decode as D
    from venuespread.operators import venues as V

    quotes = feed_jobs.ingest_venue_feeds(spark, data_dir)
    wire = V.encode_quotes(quotes).select(
        "seq", "element", F.col("topic"), F.encode("value", "UTF-8").alias("value"),
        F.lit(0).alias("partition"), F.col("seq").alias("offset"), F.current_timestamp().alias("timestamp"))
    decoded = D.decode_messages(wire.drop("seq", "element").withColumn("key", F.lit(None).cast("binary")))
    back = decoded.select(F.col("offset").alias("seq"), "ok", "market", "product", "quote_time", "bid", "ask",
                          "bid_levels", "ask_levels")
    cols = ["seq", "market", "product", "quote_time", "bid", "ask", "bid_levels", "ask_levels"]
    assert back.where(~F.col("ok")).count() == 0
    expected = quotes.select(*cols)
    assert_same(spark_rows(back.select(*cols).distinct(), cols), spark_rows(expected.distinct(), cols), cols,
                "round trip")


def test_rebuild_depth_book(spark, data_dir):
    cols = ["session_id", "seq", "best_bid", "best_ask", "bid_levels", "ask_levels"]
    got = spark_rows(feed_jobs.rebuild_depth_book(spark, data_dir), cols)
    assert_same(got, _expected(ref.rebuild_books(data_dir), cols), cols, "depth book")
    books = feed_jobs.rebuild_depth_book(spark, data_dir)
    assert books.where("best_bid >= best_ask").count() == 0


def test_depth_book_does_not_depend_on_the_parts(spark, data_dir):
    from venuespread.operators.depth_book import rebuild_depth_book
    from venuespread.sources.tables import read_table

    cols = ["session_id", "seq", "best_bid", "best_ask", "bid_levels", "ask_levels"]
    got = spark_rows(rebuild_depth_book(read_table(spark, data_dir, "feed_messages"), part_frames=3), cols)
    assert_same(got, _expected(ref.rebuild_books(data_dir), cols), cols, "depth book in small parts")


def test_every_message_is_ingested_or_quarantined(spark, data_dir):
    from pyspark.sql import functions as F

    from venuespread.sources.tables import read_table

    quoted = {r.seq for r in feed_jobs.ingest_venue_feeds(spark, data_dir).select("seq").distinct().collect()}
    rejected = feed_jobs.feed_rejects(spark, data_dir)
    assert rejected.groupBy("seq").count().where(F.col("count") > 1).count() == 0
    rejected_seqs = {r.seq for r in rejected.select("seq").collect()}
    landed = {r.seq for r in read_table(spark, data_dir, "feed_messages").select("seq").distinct().collect()}
    assert not (quoted & rejected_seqs)
    assert quoted | rejected_seqs == landed


def test_book_depth_stats(spark, data_dir):
    cols = ["market", "symbol", "books", "avg_bid_levels", "avg_ask_levels", "max_levels", "empty_sides",
            "unsorted_bids", "crossed"]
    got = spark_rows(feed_jobs.book_depth_stats(spark, data_dir), cols)
    assert_same(got, _expected(ref.book_depth_stats(data_dir), cols), cols, "book depth")


def test_venue_latency(spark, data_dir):
    cols = ["market", "minute", "messages", "avg_latency_ms", "max_latency_ms"]
    got = spark_rows(feed_jobs.venue_latency(spark, data_dir), cols)
    assert_same(got, _expected(ref.venue_latency(data_dir), cols), cols, "latency")


@pytest.mark.parametrize("job,reference", [
    (feed_jobs.scan_order_books, ref.scan_order_books),
    (feed_jobs.scan_ticker_feed, ref.scan_ticker_feed),
    (feed_jobs.scan_depth_feed, ref.scan_depth_feed),
], ids=["order_books", "ticker", "depth"])
def test_scans(spark, data_dir, job, reference):
    df = job(spark, data_dir)
    cols = df.columns
    assert_same(spark_rows(df, cols), _expected(reference(data_dir), cols), cols, job.__name__)


def test_normalize_depth(spark, data_dir):
    cols = ["seq", "element", "product", "quote_time", "bid", "ask", "bid_levels", "ask_levels"]
    got = spark_rows(feed_jobs.normalize_depth(spark, data_dir), cols)
    assert_same(got, _expected(ref.normalize_depth(data_dir), cols), cols, "depth quotes")


@pytest.mark.parametrize("rule", ["zero", "null"])
def test_fill_empty_side(spark, data_dir, rule):
    cols = ["seq", "element", "bid", "ask", "bid_levels", "ask_levels"]
    filled = feed_jobs.fill_empty_side(spark, data_dir, rule)
    assert_same(spark_rows(filled, cols), _expected(ref.fill_empty_side(data_dir, rule), cols), cols, "fill")
    from venuespread.operators import venues as V

    again = V.fill_empty_side(filled, rule)
    assert_same(spark_rows(again, cols), spark_rows(filled, cols), cols, "fill twice")


def test_rebuild_depth_book_removes_levels(spark, sf_small, tmp_path):
    import datetime as dt
    import decimal

    import pyarrow as pa
    import pyarrow.parquet as pq

    # Made-up depth frames for the test: a snapshot, then updates that remove levels with size 0.
    def frame(bids, asks):
        import json
        return json.dumps([{"channel": "ok_sub_spotusd_btc_usd_depth", "data": {"bids": bids, "asks": asks}}])

    payloads = [frame([["10", "1"], ["9", "1"]], [["11", "1"], ["12", "1"]]),
                frame([["10", "0"]], [["10.5", "2"]]),
                "{truncated",
                frame([], [["10.5", "0"], ["11", "0"]])]
    schema = pq.read_table(f"{sf_small}/feed_messages.parquet").schema
    t0 = dt.datetime(2025, 2, 17, 9, 0, tzinfo=dt.timezone.utc)
    rows = pa.table({
        "seq": pa.array([5, 6, 7, 8], pa.int64()), "market": ["okcoin"] * 4,
        "session_id": pa.array([1] * 4, pa.int64()), "channel": ["ok_sub_spotusd_btc_usd_depth"] * 4,
        "symbol": ["btc_usd"] * 4,
        "received_at": pa.array([t0 + dt.timedelta(seconds=i) for i in range(4)], schema.field("received_at").type),
        "payload": payloads}).cast(schema)
    pq.write_table(rows, str(tmp_path / "feed_messages.parquet"))
    got = {r.seq: (r.best_bid, r.best_ask, r.bid_levels, r.ask_levels)
           for r in feed_jobs.rebuild_depth_book(spark, str(tmp_path)).collect()}
    d = decimal.Decimal
    assert got == {5: (d("10"), d("11"), 2, 2), 6: (d("9"), d("10.5"), 1, 3), 8: (d("9"), d("12"), 1, 1)}
    expected = {r[1]: r[2:] for r in ref.rebuild_books(str(tmp_path))}
    assert got == expected
