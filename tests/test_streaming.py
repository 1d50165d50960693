"""Streaming jobs replayed in several micro-batches, with a restart, equal the batch jobs."""

from __future__ import annotations

import os
import random
import tempfile

import pyarrow.parquet as pq
import pytest

from venuespread.operators import depth_feed as DF
from venuespread.operators import venues as V
from venuespread.plans import quote_jobs
from venuespread.sources.best_quote_store import read_best_quotes
from venuespread.sources.tables import read_table, stream_table
from venuespread.streaming import feed_stream as FS
from venuespread.streaming import quote_stream as QS
from venuespread.streaming import runner

from tests.oracle import assert_same, spark_rows


def split_table(src_dir: str, name: str, order: str, parts: int) -> tuple[str, list[str]]:
    """Write a table as several Parquet files, in order, into a new folder; return it and the files."""
    table = pq.read_table(os.path.join(src_dir, f"{name}.parquet")).sort_by(order)
    folder = tempfile.mkdtemp(prefix=f"{name}-parts-")
    step = -(-table.num_rows // parts)
    files = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        files.append(path)
    return folder, files


def staged_source(folder: str, files: list[str], upto: int) -> str:
    """A landing folder holding the first ``upto`` files (hard links into a fresh folder)."""
    landing = os.path.join(folder, "landing")
    os.makedirs(landing, exist_ok=True)
    for f in files[:upto]:
        target = os.path.join(landing, os.path.basename(f))
        if not os.path.exists(target):
            os.link(f, target)
    return landing


def test_select_best_quotes_survives_restart(spark, sf_mid):
    folder, files = split_table(sf_mid, "quote_log", "timestamp", 6)
    run = tempfile.mkdtemp(prefix="select-")
    table, rejects, checkpoint = runner.paths(run, "table", "rejects", "checkpoint")
    for upto in (3, 6):
        landing = staged_source(folder, files, upto)
        stream = stream_table(spark, landing, "quote_log", max_files_per_trigger=1)
        runner.run_to_end(QS.start_select_best_quotes(stream, table, rejects, checkpoint, available_now=True))
    got = QS.served_best_quotes(spark, table)
    expected = quote_jobs.select_best_quotes_batch(spark, sf_mid)
    cols = expected.columns
    assert_same(spark_rows(got, cols), spark_rows(expected, cols), cols, "select after restart")
    assert read_best_quotes(spark, table).select("batch_id").distinct().count() == 6


def test_depth_health_stream_across_batches(spark, sf_mid):
    folder, files = split_table(sf_mid, "feed_messages", "seq", 5)
    run = tempfile.mkdtemp(prefix="health-")
    out, checkpoint = runner.paths(run, "versions", "checkpoint")
    for upto in (2, 5):
        landing = staged_source(folder, files, upto)
        stream = stream_table(spark, landing, "feed_messages", max_files_per_trigger=1)
        runner.run_to_end(FS.start_depth_feed_health(stream, out, checkpoint, available_now=True))
    got = FS.depth_health(spark, out)
    alerts = FS.tripped_sessions(spark, out)
    assert {(r.session_id, r.trip_seq) for r in alerts.collect()} == {(r.session_id, r.trip_seq) for r in got.where("tripped").collect()}
    assert alerts.count() == got.where("tripped").count()
    expected = DF.depth_feed_health(read_table(spark, sf_mid, "feed_messages"))
    cols = expected.columns
    assert_same(spark_rows(got, cols), spark_rows(expected, cols), cols, "depth health stream")


def health_in_order(frames: list[tuple]) -> tuple:
    """A collector's own count over one session's frames (seq, parsed, has_book), one after another."""
    seen, bad, quotes, streak, longest, trip = False, 0, 0, 0, 0, None
    for seq, parsed, has_book in frames:
        if parsed and not seen:
            seen = True
        elif parsed and has_book:
            quotes, streak = quotes + 1, 0
        else:
            bad, streak = bad + 1, streak + 1
            longest = max(longest, streak)
            trip = seq if streak == DF.TRIP_AT and trip is None else trip
    return len(frames), bad, quotes, longest, longest >= DF.TRIP_AT, trip


def test_health_summaries_continue_over_any_cuts(spark):
    """Made-up sessions with long runs of bad frames, cut into batches anywhere, with frames sent twice."""
    rng = random.Random(4)
    sessions = {i: [(seq, rng.random() < good, rng.random() < 0.9) for seq in range(i, 400, 7)] for i, good in enumerate((0.0, 0.1, 0.2, 0.3, 0.9, 1.0))}
    rows = sorted((seq, i, parsed, has_book) for i, frames in sessions.items() for seq, parsed, has_book in frames)
    cuts = [0, 3, *sorted(rng.sample(range(4, len(rows)), 3)), len(rows)]
    health = spark.createDataFrame([], FS.HEALTH)
    for start, stop in zip(cuts, cuts[1:]):
        batch = rows[max(0, start - 5):stop] + rows[start:start + 2]
        frames = spark.createDataFrame(batch, "seq bigint, session_id bigint, parsed boolean, has_book boolean")
        health = spark.createDataFrame(FS.merged_health(frames, health).collect(), FS.HEALTH)
    assert {r.session_id: tuple(r)[1:7] for r in health.collect()} == {i: health_in_order(frames) for i, frames in sessions.items()}
    assert health.where("tripped").count() > 2


def test_ingest_stream_across_batches(spark, sf_mid):
    folder, files = split_table(sf_mid, "feed_messages", "seq", 4)
    run = tempfile.mkdtemp(prefix="ingest-")
    out, log, checkpoint = runner.paths(run, "quotes", "log", "checkpoint")
    listings = read_table(spark, sf_mid, "listings")
    for upto in (2, 4):
        landing = staged_source(folder, files, upto)
        stream = stream_table(spark, landing, "feed_messages", max_files_per_trigger=1)
        runner.run_to_end(FS.start_ingest_feeds(stream, listings, out, checkpoint, available_now=True,
                                                log_path=log))
    cols = ["seq", "element", "market", "product", "quote_time", "bid", "ask", "bid_levels", "ask_levels",
            "topic", "key"]
    got = FS.ingested_quotes(spark, out).select(*cols)
    expected = V.ingest_venue_feeds(read_table(spark, sf_mid, "feed_messages"), listings)
    assert_same(spark_rows(got, cols), spark_rows(expected, cols), cols, "ingest stream")
    # The published log decodes back to the same quotes, one message per quote.
    from pyspark.sql import functions as F

    from venuespread.operators import decode as D

    wire = spark.read.parquet(log)
    assert wire.count() == expected.count()
    decoded = D.decode_messages(wire.select(
        "key", "value", "topic", F.lit(0).alias("partition"),
        (F.col("seq") * 1000 + F.col("element")).alias("offset"), F.current_timestamp().alias("timestamp")))
    assert decoded.where(~F.col("ok")).count() == 0


def newest_first(spark, src_dir: str, name: str, order: str, start, parts: int = 4) -> None:
    """Land a table's files one by one, the newest first and the newest once more at the end, each in a run of its own."""
    folder, files = split_table(src_dir, name, order, parts)
    landing = os.path.join(folder, "reversed")
    os.makedirs(landing)
    for number, source in enumerate([*reversed(files), files[-1]]):
        os.link(source, os.path.join(landing, f"arrival-{number:03d}.parquet"))
        runner.run_to_end(start(stream_table(spark, landing, name, max_files_per_trigger=1)))


def test_late_quotes_landing_newest_first(spark, sf_mid):
    from pyspark.sql import functions as F

    from venuespread.operators import decode as D

    out, checkpoint = runner.paths(tempfile.mkdtemp(prefix="late-"), "lags", "checkpoint")
    newest_first(spark, sf_mid, "quote_log", "timestamp", lambda s: QS.start_late_quote_monitor(s, out, checkpoint, available_now=True))
    decoded = D.decode_messages(read_table(spark, sf_mid, "quote_log")).where("ok").dropDuplicates(["topic", "partition", "offset"])
    lag = (F.unix_micros("log_time") - F.unix_micros("quote_time")) / 1e6
    expected = decoded.groupBy(F.date_trunc("minute", "log_time").alias("minute"), "market").agg(
        F.count("*").alias("quotes"), F.count(F.when(lag > 10, 1)).alias("late"), F.max(lag).alias("max_lag_seconds"))
    cols = ["minute", "market", "quotes", "late", "max_lag_seconds"]
    assert_same(spark_rows(QS.late_quotes(spark, out), cols), spark_rows(expected, cols), cols, "late quotes")


def test_feed_volume_landing_newest_first(spark, sf_small):
    out, checkpoint = runner.paths(tempfile.mkdtemp(prefix="volume-"), "landed", "checkpoint")
    newest_first(spark, sf_small, "feed_messages", "received_at", lambda s: FS.start_feed_volume(s, out, checkpoint, available_now=True))
    got = FS.feed_volume(spark, out).groupBy().sum("messages").first()[0]
    assert got == read_table(spark, sf_small, "feed_messages").select("seq").distinct().count()


def test_ingest_landing_newest_first(spark, sf_small):
    """Every landed message is either a quote of the batch job or in the quarantine, whatever order it came in."""
    listings = read_table(spark, sf_small, "listings")
    out, checkpoint = runner.paths(tempfile.mkdtemp(prefix="ingest-"), "messages", "checkpoint")
    log = os.path.join(os.path.dirname(out), "log")
    newest_first(spark, sf_small, "feed_messages", "seq", lambda s: FS.start_ingest_feeds(s, listings, out, checkpoint, available_now=True, log_path=log, watch=True))
    feeds = read_table(spark, sf_small, "feed_messages")
    quotes, rejects = V.ingest_venue_feeds(feeds, listings), V.feed_rejects(feeds, listings)
    assert spark_rows(spark.read.parquet(log), ["seq", "element"]) == spark_rows(quotes, ["seq", "element"])
    assert_same(spark_rows(FS.quarantine(spark, out), rejects.columns), spark_rows(rejects, rejects.columns), rejects.columns, "quarantine")
    shares = FS.rejected_shares(V.ingest_messages(feeds, listings))
    assert_same(spark_rows(FS.reject_rates(spark, out), shares.columns), spark_rows(shares, shares.columns), shares.columns, "rates")
    for got, expected in ((FS.ingested_quotes(spark, out), V.ingest_venue_feeds(feeds, listings)), (FS.ingest_rejects(spark, out), V.feed_rejects(feeds, listings))):
        cols = expected.columns
        assert_same(spark_rows(got, cols), spark_rows(expected, cols), cols, "ingest")


def test_streams_without_quotes_are_empty(spark, sf_small):
    """Made-up logs for this test: one without rows, one that holds rejects only."""
    from pyspark.sql import functions as F

    from venuespread.plans import store_jobs, stream_jobs

    log = read_table(spark, sf_small, "quote_log")
    for rows in (log.limit(0), log.limit(5).withColumn("value", F.encode(F.lit("{"), "UTF-8"))):
        folder = tempfile.mkdtemp(prefix="no-quotes-")
        rows.coalesce(1).write.parquet(os.path.join(folder, "quote_log.parquet"))
        for job in (store_jobs.select_best_quotes, stream_jobs.stream_quotes, stream_jobs.stream_late_quote_monitor, stream_jobs.stream_venue_win_counts):
            assert job(spark, folder).count() == 0, job.__name__


def test_select_keeps_messages_arriving_out_of_time_order(spark, sf_mid):
    """Log files landing newest first still give the batch answer: nothing is dropped as late."""
    folder, files = split_table(sf_mid, "quote_log", "timestamp", 4)
    run = tempfile.mkdtemp(prefix="select-reversed-")
    table, rejects, checkpoint = runner.paths(run, "table", "rejects", "checkpoint")
    landing = os.path.join(folder, "reversed")
    os.makedirs(landing)
    for upto in range(1, len(files) + 1):
        source = files[len(files) - upto]
        os.link(source, os.path.join(landing, f"arrival-{upto:03d}.parquet"))
        stream = stream_table(spark, landing, "quote_log", max_files_per_trigger=1)
        runner.run_to_end(QS.start_select_best_quotes(stream, table, rejects, checkpoint, available_now=True))
    got = QS.served_best_quotes(spark, table)
    expected = quote_jobs.select_best_quotes_batch(spark, sf_mid)
    cols = expected.columns
    assert_same(spark_rows(got, cols), spark_rows(expected, cols), cols, "select, newest files first")


def test_unlisted_first_frame_is_the_snapshot_in_batch_and_stream(spark, sf_small):
    import datetime as dt

    import pyarrow as pa

    # Made-up depth frames for the test: the session's first parsed frame has an unlisted symbol.
    frame = '[{"channel":"ok_sub_spotusd_btc_usd_depth","data":{"bids":[["10.5","1"]],"asks":[["11","2"]]}}]'
    t0 = dt.datetime(2025, 2, 17, 9, 0, tzinfo=dt.timezone.utc)
    folder = tempfile.mkdtemp(prefix="snapshot-")
    feeds = pq.read_table(os.path.join(sf_small, "feed_messages.parquet")).schema
    rows = pa.table({
        "seq": pa.array([1, 2, 3], pa.int64()), "market": ["okcoin"] * 3,
        "session_id": pa.array([7, 7, 7], pa.int64()), "channel": ["ok_sub_spotusd_btc_usd_depth"] * 3,
        "symbol": ["eth_usd", "btc_usd", "btc_usd"],
        "received_at": pa.array([t0, t0 + dt.timedelta(seconds=1), t0 + dt.timedelta(seconds=2)],
                                feeds.field("received_at").type),
        "payload": [frame] * 3}).cast(feeds)
    pq.write_table(rows, os.path.join(folder, "feed_messages.parquet"))
    listings = read_table(spark, sf_small, "listings")
    batch = sorted(r.seq for r in V.ingest_venue_feeds(read_table(spark, folder, "feed_messages"), listings).collect())
    out, checkpoint = runner.paths(tempfile.mkdtemp(prefix="snapshot-run-"), "quotes", "checkpoint")
    runner.run_to_end(FS.start_ingest_feeds(stream_table(spark, folder, "feed_messages"), listings, out, checkpoint,
                                            available_now=True))
    streamed = sorted(r.seq for r in FS.ingested_quotes(spark, out).collect())
    assert batch == streamed == [2, 3]


def test_stream_best_quote_emits_closed_seconds_like_batch(spark, sf_mid):
    """Replayed in one batch, nothing is late; every second the watermark closed equals the batch winner."""
    import datetime as dt

    from pyspark.sql import functions as F

    from venuespread.plans import stream_jobs

    got = stream_jobs.stream_best_quote(spark, sf_mid, delay="20 seconds")
    batch = quote_jobs.best_quote(spark, sf_mid)
    last = batch.agg(F.max("quote_time")).first()[0]
    closed = batch.where(F.col("quote_time") + F.expr("INTERVAL 1 SECOND") <= F.lit(last - dt.timedelta(seconds=20)))
    cols = ["quote_time", "product", "topic", "partition", "offset", "market", "bid", "ask"]
    assert got.count() > 0
    assert_same(spark_rows(got, cols), spark_rows(closed, cols), cols, "closed seconds")


def test_one_quote_from_the_future_closes_no_second(spark, sf_small, tmp_path):
    """A made-up quote stamped in 2099 is kept aside, and all other seconds come out as without it."""
    from pyspark.sql import functions as F

    from venuespread.plans import stream_jobs

    log = read_table(spark, sf_small, "quote_log")
    quote = log.where(F.contains(F.col("value").cast("string"), F.lit("+0000"))).orderBy("timestamp").limit(1)
    ahead = quote.withColumn("offset", F.lit(-1).cast("bigint")).withColumn("value", F.regexp_replace(F.col("value").cast("string"), "20[0-9]{2}-", "2099-").cast("binary"))
    log.unionByName(ahead).write.parquet(str(tmp_path / "quote_log.parquet"))
    cols = ["quote_time", "product", "topic", "partition", "offset"]
    found = stream_jobs.stream_best_quote(spark, str(tmp_path), run_dir=str(tmp_path / "run"))
    assert spark_rows(found, cols) == spark_rows(stream_jobs.stream_best_quote(spark, sf_small), cols)
    assert [r.offset for r in spark.read.parquet(str(tmp_path / "run" / "ahead")).collect()] == [-1]
