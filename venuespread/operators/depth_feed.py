"""okcoin depth-feed health: snapshots, quotes, bad frames and error streaks.

The collector treats a session's first parsed frame as a snapshot and stops
after its 11th consecutive bad frame; a published quote resets that count, a
snapshot does not.  Streaks are found from running counts: a bad frame belongs
to the streak numbered by how many quotes came before it in its session.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from venuespread.operators.prefix import counts_before
from venuespread.operators.venues import depth_frames

TRIP_AT = 11


def frame_kinds() -> tuple[Column, Column]:
    """Whether a frame (parsed, snapshot, has_book) is a quote, and whether it is bad."""
    quote = F.col("parsed") & ~F.col("snapshot") & F.col("has_book")
    bad = ~F.col("parsed") | (~F.col("snapshot") & ~F.col("has_book"))
    return quote.alias("quote"), bad.alias("bad")


def classified_frames(feeds: DataFrame) -> DataFrame:
    """Depth frames once each, marked as snapshot, quote or bad."""
    return depth_frames(feeds).select("session_id", "seq", (F.col("snapshot") & F.col("parsed")).alias("snapshot"), *frame_kinds())


def bad_frames_by_streak(frames: DataFrame) -> DataFrame:
    """Bad frames with their streak number and position within the streak (1-based)."""
    counted = counts_before(frames, "session_id", "seq", ["quote", "bad"])
    bad = counted.where(F.col("bad")).select("session_id", "seq", F.col("quote_before").alias("streak"),
                                             (F.col("bad_before") + 1).alias("bad_upto"))
    starts = bad.groupBy("session_id", "streak").agg(F.min("bad_upto").alias("_first"))
    return bad.join(starts, ["session_id", "streak"]).select(
        "session_id", "seq", "streak", (F.col("bad_upto") - F.col("_first") + 1).alias("position"))


def streaks(frames: DataFrame) -> DataFrame:
    """One row per run of bad frames: first and last seq, length and the seq reaching the stop."""
    bad = bad_frames_by_streak(frames)
    return bad.groupBy("session_id", "streak").agg(
        F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"),
        F.count(F.lit(1)).alias("bad_frames"),
        F.min(F.when(F.col("position") == TRIP_AT, F.col("seq"))).alias("trip_seq"))


def feed_error_streaks(feeds: DataFrame) -> DataFrame:
    """Each run of bad depth frames between quotes, its length and whether it trips the collector."""
    runs = streaks(classified_frames(feeds))
    return runs.select("session_id", "first_seq", "last_seq", "bad_frames",
                       (F.col("bad_frames") >= TRIP_AT).alias("tripped"))


def depth_feed_health(feeds: DataFrame) -> DataFrame:
    """Per depth session: frames, bad frames, quotes, longest streak and where it tripped."""
    frames = classified_frames(feeds)
    totals = frames.groupBy("session_id").agg(
        F.count(F.lit(1)).alias("frames"),
        F.count(F.when(F.col("bad"), 1)).alias("bad_frames"),
        F.count(F.when(F.col("quote"), 1)).alias("quotes"))
    runs = streaks(frames).groupBy("session_id").agg(
        F.max("bad_frames").alias("_max"), F.min("trip_seq").alias("trip_seq"))
    out = totals.join(runs, "session_id", "left")
    max_streak = F.coalesce(F.col("_max"), F.lit(0)).cast("int")
    return out.select("session_id", "frames", "bad_frames", "quotes", max_streak.alias("max_streak"),
                      (max_streak >= TRIP_AT).alias("tripped"), "trip_seq")


# Reference SQL (DuckDB dialect): depth frames classified in one pass with session windows.
_CLASSIFIED_FRAMES_SQL = """
WITH f AS (
  SELECT DISTINCT ON (seq) seq, session_id, payload FROM feed_messages
  WHERE market = 'okcoin' AND channel = 'ok_sub_spotusd_btc_usd_depth'
),
p AS (
  SELECT seq, session_id,
    CASE WHEN json_valid(payload) THEN coalesce(json_type(payload) = 'ARRAY'
      AND json_type(payload, '$[0]') = 'OBJECT'
      AND json_extract_string(payload, '$[0].channel') = 'ok_sub_spotusd_btc_usd_depth', false) ELSE false END AS parsed,
    CASE WHEN json_valid(payload) THEN coalesce(json_type(payload, '$[0].data.bids') = 'ARRAY'
      AND json_type(payload, '$[0].data.asks') = 'ARRAY', false) ELSE false END AS has_book
  FROM f
),
s AS (
  SELECT *, coalesce(seq = min(seq) FILTER (WHERE parsed) OVER (PARTITION BY session_id), false) AS snapshot FROM p
)
SELECT *, parsed AND NOT snapshot AND has_book AS quote, NOT parsed OR (NOT snapshot AND NOT has_book) AS bad,
  sum(CASE WHEN parsed AND NOT snapshot AND has_book THEN 1 ELSE 0 END)
    OVER (PARTITION BY session_id ORDER BY seq ROWS UNBOUNDED PRECEDING) AS streak
FROM s
"""

_STREAKS_SQL = f"""
WITH k AS ({_CLASSIFIED_FRAMES_SQL}),
b AS (SELECT *, row_number() OVER (PARTITION BY session_id, streak ORDER BY seq) AS pos FROM k WHERE bad)
SELECT session_id, streak, min(seq) AS first_seq, max(seq) AS last_seq, count(*) AS bad_frames,
  min(seq) FILTER (WHERE pos = 11) AS trip_seq
FROM b GROUP BY session_id, streak
"""

# Each run of bad depth frames between quotes.
FEED_ERROR_STREAKS_SQL = f"""
SELECT session_id, first_seq, last_seq, bad_frames, bad_frames >= 11 AS tripped FROM ({_STREAKS_SQL}) r
"""

# Per depth session: counts, longest streak and the frame that first reaches the stop.
DEPTH_FEED_HEALTH_SQL = f"""
WITH k AS ({_CLASSIFIED_FRAMES_SQL}), r AS ({_STREAKS_SQL})
SELECT t.session_id, t.frames, t.bad_frames, t.quotes, CAST(coalesce(m.max_streak, 0) AS INTEGER) AS max_streak,
  coalesce(m.max_streak, 0) >= 11 AS tripped, m.trip_seq
FROM (SELECT session_id, count(*) AS frames, count(*) FILTER (WHERE bad) AS bad_frames,
        count(*) FILTER (WHERE quote) AS quotes FROM k GROUP BY session_id) t
LEFT JOIN (SELECT session_id, max(bad_frames) AS max_streak, min(trip_seq) AS trip_seq FROM r GROUP BY session_id) m
USING (session_id)
"""

# Parsed depth frames other than each session's snapshot.
SKIP_FIRST_SNAPSHOT_SQL = f"SELECT seq, session_id FROM ({_CLASSIFIED_FRAMES_SQL}) k WHERE parsed AND NOT snapshot"
