"""Jobs over landed venue messages: filtering, scanning, normalising, ingesting, feed health."""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venuespread.config import new_run_dir, prepare_session
from venuespread.functions import columns as C
from venuespread.operators import depth_feed as DF
from venuespread.operators import feed_quality as FQ
from venuespread.operators import reports as R
from venuespread.operators import selection as SEL
from venuespread.operators import venues as V
from venuespread.sources import feeds as S
from venuespread.sources import quote_log as QL
from venuespread.sources.tables import read_table
from venuespread.streaming import runner


def _feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare_session(spark)
    return read_table(spark, data_dir, "feed_messages")


def _listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "listings")


def filter_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed messages of the products each venue is subscribed to."""
    return V.filter_listings(_feeds(spark, data_dir), _listings(spark, data_dir))


def filter_channel(spark: SparkSession, data_dir: str, channel: str = "ticker") -> DataFrame:
    """Landed messages of one feed channel."""
    return V.filter_channel(_feeds(spark, data_dir), channel)


def require_time_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Book and ticker messages that carry the venue's time key."""
    return V.require_time_key(_feeds(spark, data_dir))


def normalize_order_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bitstamp and Cex snapshots as top-of-book quotes."""
    return V.normalize_order_book(_feeds(spark, data_dir))


def normalize_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coinbase tickers as top-of-book quotes."""
    return V.normalize_ticker(_feeds(spark, data_dir))


def normalize_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """okcoin depth frame elements as quotes, frame by frame."""
    return V.normalize_depth(_feeds(spark, data_dir))


def fill_empty_side(spark: SparkSession, data_dir: str, empty_side: str = "zero") -> DataFrame:
    """Book and depth quotes with empty sides priced by rule (zero or null)."""
    feeds = _feeds(spark, data_dir)
    books = V.normalize_order_book(feeds).select("seq", F.lit(0).alias("element"), "bid", "ask",
                                                 "bid_levels", "ask_levels")
    depth = V.normalize_depth(feeds).select("seq", "element", "bid", "ask", "bid_levels", "ask_levels")
    return V.fill_empty_side(books.unionByName(depth), empty_side)


def skip_first_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed depth frames other than each session's snapshot."""
    return V.skip_first_snapshot(_feeds(spark, data_dir))


def ingest_venue_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every listed landed message as routed top-of-book quotes."""
    return V.ingest_venue_feeds(_feeds(spark, data_dir), _listings(spark, data_dir))


def feed_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed messages that yield no quote, with the reason."""
    return V.feed_rejects(_feeds(spark, data_dir), _listings(spark, data_dir))


def route_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The topic and message key of every ingested quote."""
    return V.route_quotes(ingest_venue_feeds(spark, data_dir))


def publish_quotes(spark: SparkSession, data_dir: str, log_path: str | None = None) -> DataFrame:
    """Write ingested quotes to the quote log as keyed JSON, and read back what this run wrote.

    Without ``log_path`` a fresh log under the shared work folder is used.
    """
    path = os.path.join(log_path or new_run_dir(spark, "quote_log"), f"run={uuid.uuid4().hex}")
    encoded = V.encode_quotes(ingest_venue_feeds(spark, data_dir))
    QL.write_wire_quotes(encoded, path)
    return QL.read_wire_quotes(spark, path).select(encoded.columns)


def reconcile_ingest(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Publish all feeds to a quote log, quarantine the rest, and count from both that nothing was lost or doubled.

    Both tables lie in ``store``, by default a fresh shared folder.  Only what they
    do not hold yet is written, so a repeated or resumed run adds nothing twice.
    """
    log_path, quarantine_path = runner.paths(store or new_run_dir(spark, "reconcile"), "quote_log", "quarantine")
    feeds = _feeds(spark, data_dir)
    messages = V.ingest_messages(feeds, _listings(spark, data_dir)).checkpoint()

    def log():
        return runner.read_partitions(spark, log_path, "key binary, value binary, seq bigint, element int", "topic string")

    def quarantine():
        return runner.read_partitions(spark, quarantine_path, "seq bigint, session_id bigint, market string, channel string, received_at timestamp", "reason string")

    quotes = V.encode_quotes(V.quote_rows(messages))
    QL.write_wire_quotes(quotes.join(log().select("seq", "element"), ["seq", "element"], "left_anti"), log_path)
    rejects = V.rejected(messages)
    rejects.join(quarantine().select("seq"), "seq", "left_anti").write.mode("append").partitionBy("reason").parquet(quarantine_path)
    return V.reconcile(feeds, log(), quarantine())


def scan_order_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bitstamp and Cex order books as typed, ordered price levels."""
    return S.scan_order_books(_feeds(spark, data_dir))


def scan_ticker_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coinbase messages of every channel as typed ticker rows."""
    return S.scan_ticker_feed(_feeds(spark, data_dir))


def scan_depth_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """okcoin frames unwrapped per element, unreadable frames flagged."""
    return S.scan_depth_feed(_feeds(spark, data_dir))


def book_depth_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per venue and symbol, the shape of landed order books."""
    return FQ.book_depth_stats(S.scan_order_books(_feeds(spark, data_dir)))


def venue_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per venue and minute, delay from the venue's clock to receipt."""
    return FQ.venue_latency(_feeds(spark, data_dir))


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per collector session: venue, messages, blanks, symbols and time covered."""
    return FQ.session_summary(_feeds(spark, data_dir))


def depth_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per okcoin depth session: frames, bad frames, quotes and whether it would stop the collector."""
    return DF.depth_feed_health(_feeds(spark, data_dir))


def feed_error_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run of bad okcoin depth frames between quotes."""
    return DF.feed_error_streaks(_feeds(spark, data_dir))


def feeds_to_spread_series(spark: SparkSession, data_dir: str, product: str = R.DEFAULT_PRODUCT,
                           as_of=R.DEFAULT_AS_OF) -> DataFrame:
    """From raw feeds: the best venue and spread of each second of the lookback.

    Only messages received in the lookback's seconds are ingested (a filter on
    received_at that reaches the Parquet scan); depth snapshots are still found
    over the whole depth feed of the sessions involved.
    """
    feeds = _feeds(spark, data_dir)
    lo, hi = R.lookback_bounds(as_of)
    window = feeds.where((F.col("received_at") >= F.lit(lo + dt.timedelta(seconds=1)))
                         & (F.col("received_at") < F.lit(hi)))
    # Other products' payloads are never parsed.
    listings = _listings(spark, data_dir).where(F.col("product") == F.lit(product))
    window = window.join(listings.select("market", "symbol").distinct(), ["market", "symbol"], "left_semi")
    quotes = V.ingest_venue_feeds(window, listings, snapshot_frames=feeds)
    quotes = quotes.where((F.col("quote_time") > F.lit(lo)) & (F.col("quote_time") < F.lit(hi)))
    order = SEL.spread_order("widest") + ["seq", "element"]
    winners = SEL.choose(quotes, ["quote_time"], order, ["market", "bid", "ask"])
    return winners.select("quote_time", "market", C.spread_pct("bid", "ask").alias("spread_pct"))


def rebuild_depth_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each okcoin session's full book replayed; true best bid and ask after every frame."""
    from venuespread.operators.depth_book import rebuild_depth_book as rebuild

    return rebuild(_feeds(spark, data_dir))
