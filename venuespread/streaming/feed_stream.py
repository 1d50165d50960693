"""Stream jobs over landed venue messages: ingestion, reject rates, depth-feed health and volume.

Every job keeps what later batches need by hour or by session (see
:mod:`venuespread.streaming.kept_rows`) and works on it with the operators of the
batch jobs, so a busy session or minute is split like any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from venuespread.operators import depth_feed as DF
from venuespread.operators import venues as V
from venuespread.sources import feeds as S
from venuespread.sources import quote_log as QL
from venuespread.streaming import kept_rows as K
from venuespread.streaming import runner

STAGED = f"""seq bigint, session_id bigint, market string, channel string, feed string, product string, topic string,
             key string, received_at timestamp, _blank boolean, _json boolean, _time_key boolean, _ticker_ok boolean,
             parsed boolean, quotes array<{V.SIDE}>"""
SNAPSHOTS = "session_id bigint, snapshot_seq bigint, snapshot_hour bigint"
REJECTS = "seq bigint, session_id bigint, market string, channel string, received_at timestamp, reason string"
RATES = "minute timestamp, market string, reason string, messages bigint, landed bigint, share double"
LANDED = "seq bigint, minute timestamp, market string, channel string, blank boolean"
VOLUME = "minute timestamp, market string, channel string, messages bigint, blank bigint"
SUMMARY = "session_id bigint, frames bigint, bad_frames bigint, quotes bigint, max_streak int, tripped boolean, trip_seq bigint"
HEALTH = f"{SUMMARY}, last_seq bigint, streak bigint, snapshot_seen boolean"
HEALTH_COLUMNS = ["session_id", "frames", "bad_frames", "quotes", "max_streak", "tripped", "trip_seq"]


def staged_stream(feed_stream: DataFrame, listings: DataFrame) -> DataFrame:
    """Landed messages parsed once and staged as small rows, one per message, copies included."""
    msgs = feed_stream.join(V.listing_routes(listings), ["market", "symbol", "channel"], "left")
    return V.stage_messages(S.with_parsed_payload(msgs))


def ingest_batch(staged: DataFrame, batch_id: int, out: str, log_path: str | None = None, watch: bool = False) -> None:
    """One micro-batch of :func:`start_ingest_feeds`.

    A depth session's snapshot is its first parsed frame by seq.  When an earlier
    one arrives late, the frame taken for the snapshot so far becomes an ordinary
    frame, and is published and counted as such.
    """
    spark, by_session = staged.sparkSession, "session_id"
    messages, snapshots, rejects, rates = runner.paths(out, "messages", "snapshots", "rejects", "rates")
    hours = K.add_unseen(staged, "received_at", messages, STAGED, ["seq"], batch_id)
    kept = K.rows_in_hours(spark, messages, STAGED, hours).where(F.col("batch_id") <= batch_id)
    new = kept.where(F.col("batch_id") == batch_id)

    first = F.min(F.struct(F.col("seq").alias("snapshot_seq"), F.col("hour").alias("snapshot_hour"))).alias("first")
    found = new.where("parsed").groupBy(by_session).agg(first).select(by_session, "first.*")
    ranges = K.distinct_values((kept if watch else new).where("parsed"), K.range_of(by_session))
    before = K.facts(spark, snapshots, SNAPSHOTS, ranges, batch_id)
    known = before.unionByName(found).groupBy(by_session).agg(F.min(F.struct("snapshot_seq", "snapshot_hour")).alias("first")).select(by_session, "first.*").persist()
    displaced = before.join(known.select(by_session, F.col("snapshot_seq").alias("now")), by_session).where("now < snapshot_seq")
    old = displaced.select("snapshot_seq", "snapshot_hour").collect() if batch_id else []  # sessions whose frames landed out of order
    old_hours = {r.snapshot_hour for r in old}
    ordinary = K.rows_in_hours(spark, messages, STAGED, old_hours).where((F.col("batch_id") < batch_id) & F.col("seq").isin([r.snapshot_seq for r in old])) if old else None
    if log_path:
        published = new if ordinary is None else new.unionByName(ordinary)
        wire = QL.as_log_rows(V.encode_quotes(V.quote_rows(V.with_snapshot_reason(published, known.drop("snapshot_hour")))))
        (wire.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("topic", "batch_id").parquet(log_path))
    if watch:
        if not old_hours <= set(hours):
            hours = sorted({*hours, *old_hours})
            kept = K.rows_in_hours(spark, messages, STAGED, hours).where(F.col("batch_id") <= batch_id)
            ranges = K.distinct_values(kept.where("parsed"), K.range_of(by_session))
            others = K.facts(spark, snapshots, SNAPSHOTS, ranges, batch_id).join(known, by_session, "left_anti")
            known = known.unionByName(others)
        judged = V.with_snapshot_reason(kept, known.drop("snapshot_hour")).persist()
        K.replace_hours(V.rejected(judged), "received_at", rejects)
        K.replace_hours(rejected_shares(judged), "minute", rates)
        judged.unpersist()
    K.keep_facts(known, by_session, snapshots, batch_id)
    known.unpersist()


def start_ingest_feeds(feed_stream: DataFrame, listings: DataFrame, out: str, checkpoint: str,
                       available_now: bool = False, log_path: str | None = None, watch: bool = False):
    """Normalise landed messages continuously: every message is kept once under ``out``, however often it lands.

    Read the results with :func:`ingested_quotes` and :func:`ingest_rejects`.  With
    ``log_path`` each quote is also published once to the log, as keyed JSON by
    topic.  With ``watch`` the quarantine and the shares of rejected messages are
    written too, anew for each hour that a batch touches; read them with
    :func:`quarantine` and :func:`reject_rates`.
    """
    def process(df, batch_id):
        df = df.persist()
        try:
            if not df.isEmpty():
                ingest_batch(df, batch_id, out, log_path, watch)
        finally:
            df.unpersist()

    return runner.start_foreach_batch(staged_stream(feed_stream, listings), process, checkpoint, available_now)


def ingested_messages(spark: SparkSession, out: str) -> DataFrame:
    """All messages that the ingest stream has kept, with the reason why one yields no quote."""
    messages, snapshots = runner.paths(out, "messages", "snapshots")
    return V.with_snapshot_reason(K.rows_in_hours(spark, messages, STAGED), K.facts(spark, snapshots, SNAPSHOTS).drop("snapshot_hour"))


def ingested_quotes(spark: SparkSession, out: str) -> DataFrame:
    """The quotes of the ingest stream."""
    return V.quote_rows(ingested_messages(spark, out))


def ingest_rejects(spark: SparkSession, out: str) -> DataFrame:
    """Every message of the ingest stream without a quote, with its reason."""
    return V.rejected(ingested_messages(spark, out))


def rejected_shares(messages: DataFrame) -> DataFrame:
    """Per minute, venue and reason, the messages that yield no quote and their share of all landed."""
    counts = messages.groupBy(F.date_trunc("minute", "received_at").alias("minute"), "market", "reason").agg(F.count("*").alias("messages"))
    landed = counts.withColumn("landed", F.sum("messages").over(Window.partitionBy("minute", "market")))
    return landed.where("reason IS NOT NULL").withColumn("share", F.col("messages") / F.col("landed"))


def quarantine(spark: SparkSession, out: str) -> DataFrame:
    """The stored quarantine of a watched ingest stream: each rejected message once, with its reason."""
    return K.results(spark, runner.paths(out, "rejects")[0], REJECTS)


def reject_rates(spark: SparkSession, out: str) -> DataFrame:
    """The stored shares of rejected messages of a watched ingest stream."""
    return K.results(spark, runner.paths(out, "rates")[0], RATES)


def merged_health(frames: DataFrame, before: DataFrame) -> DataFrame:
    """Health summaries (see HEALTH) of all sessions, continued from those before by a batch's frames.

    A batch adds its counts, its first run of bad frames prolongs the run that was
    open, and its last run stays open.  Frames up to the last seq seen are copies.
    """
    by_session = "session_id"
    old = before.select(by_session, F.struct(*[c for c in before.columns if c != by_session]).alias("old"))
    fresh = frames.distinct().join(old, by_session, "left").where("old IS NULL OR seq > old.last_seq")
    seen, first = F.coalesce("old.snapshot_seen", F.lit(False)), V.session_snapshots(fresh)
    marked = fresh.join(first, by_session, "left").withColumn("snapshot", F.coalesce(F.col("parsed") & ~seen & (F.col("seq") == F.col("snapshot_seq")), F.lit(False)))
    marked = marked.select(by_session, "seq", "parsed", "snapshot", *DF.frame_kinds())
    totals = marked.groupBy(by_session).agg(
        F.count("*").alias("n"), F.count_if("bad").alias("n_bad"), F.count_if("quote").alias("n_quotes"), F.max("seq").alias("last"), F.max("parsed").alias("any_parsed"))
    bad = DF.bad_frames_by_streak(marked).join(totals.select(by_session, "n_quotes"), by_session).join(old, by_session, "left")
    run = F.col("position") + F.when(F.col("streak") == 0, F.coalesce("old.streak", F.lit(0))).otherwise(0)
    runs = bad.withColumn("run", run).groupBy(by_session).agg(
        F.max("run").alias("longest"), F.min(F.when(F.col("run") == DF.TRIP_AT, F.col("seq"))).alias("trip"), F.max(F.when(F.col("streak") == F.col("n_quotes"), F.col("run"))).alias("open"))

    def added(total: str, new: str):
        return F.coalesce(f"old.{total}", F.lit(0)) + F.coalesce(new, F.lit(0))

    longest = F.greatest(F.coalesce("old.max_streak", F.lit(0)), F.coalesce("longest", F.lit(0))).cast("int")
    still_open = F.when(F.coalesce("n_quotes", F.lit(0)) == 0, F.coalesce("old.streak", F.lit(0))).otherwise(0)
    return old.join(totals, by_session, "full").join(runs, by_session, "left").select(
        by_session, added("frames", "n").alias("frames"), added("bad_frames", "n_bad").alias("bad_frames"), added("quotes", "n_quotes").alias("quotes"),
        longest.alias("max_streak"), (longest >= DF.TRIP_AT).alias("tripped"), F.coalesce("old.trip_seq", "trip").alias("trip_seq"),
        F.coalesce("last", "old.last_seq").alias("last_seq"), F.coalesce("open", still_open).alias("streak"), (seen | F.coalesce("any_parsed", F.lit(False))).alias("snapshot_seen"))


def start_depth_feed_health(feed_stream: DataFrame, out: str, checkpoint: str, available_now: bool = False):
    """Track okcoin depth sessions continuously; a session's frames land in seq order.

    Each batch becomes one small summary per session, which continues the one kept
    so far; read them with :func:`depth_health`.  A session that trips is noted in
    the batch that it trips in; read these alerts with :func:`tripped_sessions`.
    """
    depth = feed_stream.where((F.col("market") == S.DEPTH_MARKET) & (F.col("channel") == S.DEPTH_CHANNEL))
    flags = S.with_parsed_payload(depth).select(
        "session_id", "seq", V.frame_is_parsed("_v", F.lit(S.DEPTH_CHANNEL)).alias("parsed"), V.frame_has_book("_v").alias("has_book"))
    sessions, alerts = runner.paths(out, "sessions", "alerts")

    def process(df, batch_id):
        df = df.persist()
        ranges = K.distinct_values(df, K.range_of("session_id"))
        if ranges:
            before = K.facts(df.sparkSession, sessions, HEALTH, ranges, batch_id)
            now = merged_health(df, before).persist()
            tripped = now.where("trip_seq IS NOT NULL").join(before.where("trip_seq IS NOT NULL"), "session_id", "left_anti")
            runner.write_batch_partition(tripped.select(*HEALTH_COLUMNS), alerts, batch_id)
            K.keep_facts(now, "session_id", sessions, batch_id)
            now.unpersist()
        df.unpersist()

    return runner.start_foreach_batch(flags, process, checkpoint, available_now)


def depth_health(spark: SparkSession, out: str) -> DataFrame:
    """The current summary of every depth session."""
    return K.facts(spark, runner.paths(out, "sessions")[0], HEALTH).select(*HEALTH_COLUMNS)


def tripped_sessions(spark: SparkSession, out: str) -> DataFrame:
    """Each session that reached the stopping point, as it stood in the batch_id that it did so."""
    return runner.read_partitions(spark, runner.paths(out, "alerts")[0], SUMMARY, "batch_id bigint")


def start_feed_volume(feed_stream: DataFrame, out: str, checkpoint: str, available_now: bool = False):
    """Count landed messages and blank payloads per minute, market and channel, for :func:`feed_volume`.

    Each batch counts the hours that it touches anew, from messages kept once each.
    """
    landed = feed_stream.select("seq", F.date_trunc("minute", "received_at").alias("minute"), "market", "channel",
                                S.is_blank("payload").alias("blank"))

    def count(messages: DataFrame) -> DataFrame:
        return messages.groupBy("minute", "market", "channel").agg(F.count("*").alias("messages"), F.count_if("blank").alias("blank"))

    def process(df, batch_id):
        K.keep_hourly_results(df, "minute", out, LANDED, ["seq"], batch_id, count)

    return runner.start_foreach_batch(landed, process, checkpoint, available_now)


def feed_volume(spark: SparkSession, out: str) -> DataFrame:
    """Messages and blank payloads per minute, market and channel, each message once however late it landed."""
    return K.hourly_results(spark, out, VOLUME)


# Reference SQL (DuckDB dialect): landed messages and blank payloads per minute, market and channel.
STREAM_FEED_VOLUME_SQL = """
SELECT date_trunc('minute', received_at) AS minute, market, channel, count(*) AS messages,
  count(*) FILTER (WHERE payload IS NULL OR length(payload) = 0) AS blank
FROM (SELECT DISTINCT ON (seq) * FROM feed_messages) m GROUP BY ALL
"""
