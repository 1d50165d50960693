"""Streaming jobs run as replays: each streams a landed table to the end and reads its sinks.

On a cluster the same ``start_*`` functions run with a ten-second processing
trigger against a growing landing folder (or a Kafka source); here each job
replays the table with an availableNow trigger into a fresh run folder under
the shared work folder, then reads the result back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from venuespread.config import prepare_session, new_run_dir
from venuespread.operators import decode as D
from venuespread.sources.tables import read_table, stream_landed_table
from venuespread.streaming import feed_stream as FS
from venuespread.streaming import quote_stream as QS
from venuespread.streaming import runner


def _run_dir(spark: SparkSession, name: str, run_dir: str | None) -> str:
    prepare_session(spark)
    return run_dir or new_run_dir(spark, name)


def stream_quotes(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Decoded quotes of the whole log, streamed in micro-batches, once per message."""
    run_dir = _run_dir(spark, "stream_quotes", run_dir)
    out, rejects, checkpoint = runner.paths(run_dir, "quotes", "rejects", "checkpoint")
    runner.run_to_end(QS.start_stream_quotes(stream_landed_table(spark, data_dir, "quote_log"),
                                             out, rejects, checkpoint, available_now=True))
    return QS.decoded_quotes(spark, out).select("topic", "partition", "offset", *D.QUOTE_FIELDS)


def stream_best_quote(spark: SparkSession, data_dir: str, run_dir: str | None = None,
                      delay: str = "20 seconds") -> DataFrame:
    """Final best quotes of the seconds the event-time watermark has closed."""
    run_dir = _run_dir(spark, "stream_best_quote", run_dir)
    out, checkpoint, ahead, ahead_checkpoint = runner.paths(run_dir, "best", "checkpoint", "ahead", "ahead_checkpoint")
    log = stream_landed_table(spark, data_dir, "quote_log")
    for query in (QS.start_stream_best_quote(log, out, checkpoint, delay, available_now=True), QS.start_ahead_quotes(log, ahead, ahead_checkpoint, available_now=True)):
        runner.run_to_end(query)
    return spark.read.parquet(out)


def stream_late_quote_monitor(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Per minute and venue, quotes, late quotes and the largest lag behind quote time."""
    run_dir = _run_dir(spark, "late_quotes", run_dir)
    partials, checkpoint = runner.paths(run_dir, "partials", "checkpoint")
    runner.run_to_end(QS.start_late_quote_monitor(stream_landed_table(spark, data_dir, "quote_log"),
                                                  partials, checkpoint, available_now=True))
    return QS.late_quotes(spark, partials)


def stream_venue_win_counts(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Seconds each venue held the best quote, per minute and product, kept up to date."""
    run_dir = _run_dir(spark, "win_counts", run_dir)
    winners, counts, checkpoint = runner.paths(run_dir, "winners", "counts", "checkpoint")
    runner.run_to_end(QS.start_venue_win_counts(stream_landed_table(spark, data_dir, "quote_log"),
                                                winners, counts, checkpoint, available_now=True))
    return runner.read_partitions(spark, counts, "minute timestamp, product string, market string, seconds_won bigint", "minute_id bigint").drop("minute_id")


def stream_ingest_feeds(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Landed messages normalised continuously into routed quotes."""
    run_dir = _run_dir(spark, "ingest", run_dir)
    out, log, checkpoint = runner.paths(run_dir, "quotes", "log", "checkpoint")
    listings = read_table(spark, data_dir, "listings")
    runner.run_to_end(FS.start_ingest_feeds(stream_landed_table(spark, data_dir, "feed_messages"),
                                            listings, out, checkpoint, available_now=True, log_path=log))
    cols = ["seq", "element", "market", "product", "quote_time", "bid", "ask", "bid_levels", "ask_levels",
            "topic", "key"]
    return FS.ingested_quotes(spark, out).select(*cols)


def stream_depth_feed_health(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """okcoin depth sessions tracked continuously; the final summary of each session."""
    run_dir = _run_dir(spark, "depth_health", run_dir)
    out, checkpoint = runner.paths(run_dir, "versions", "checkpoint")
    runner.run_to_end(FS.start_depth_feed_health(stream_landed_table(spark, data_dir, "feed_messages"),
                                                 out, checkpoint, available_now=True))
    return FS.depth_health(spark, out)


def stream_feed_volume(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Landed messages and blank payloads per minute, market and channel."""
    run_dir = _run_dir(spark, "feed_volume", run_dir)
    partials, checkpoint = runner.paths(run_dir, "partials", "checkpoint")
    runner.run_to_end(FS.start_feed_volume(stream_landed_table(spark, data_dir, "feed_messages"),
                                           partials, checkpoint, available_now=True))
    return FS.feed_volume(spark, partials)


def stream_reject_rates(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Per minute, venue and reason, the messages that yield no quote and their share of all landed."""
    out, checkpoint = runner.paths(_run_dir(spark, "reject_rates", run_dir), "messages", "checkpoint")
    runner.run_to_end(FS.start_ingest_feeds(stream_landed_table(spark, data_dir, "feed_messages"), read_table(spark, data_dir, "listings"),
                                            out, checkpoint, available_now=True, watch=True))
    return FS.reject_rates(spark, out)
