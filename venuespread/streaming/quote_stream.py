"""Stream jobs over the quote log: decoding, best-quote selection and monitors.

The log is read as a stream of Parquet appends (on a cluster, the same code
reads a Kafka source with the same columns).  Copies of a message (offsets read
twice, batches replayed after a failure) are identical rows: jobs whose result
is a maximum ignore them, and sinks are read back with each row once, however late
a copy came.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venuespread.functions import columns as C
from venuespread.operators import decode as D
from venuespread.operators import selection as SEL
from venuespread.schemas import BEST_QUOTES
from venuespread.sources import best_quote_store as store
from venuespread.streaming import kept_rows as K
from venuespread.streaming import runner

WINNER_FIELDS = ["market", "bid", "ask", "bid_levels", "ask_levels", "log_time", "topic", "partition", "offset"]
SELECT_COLUMNS = ["id", "quote_time", "product", "market", "bid", "ask", "bid_levels", "ask_levels", "quote_date"]

CLOCK_TOLERANCE = "10 seconds"  # between the clocks of collectors and log

DECODED = "topic string, partition int, offset bigint, market string, product string, quote_time timestamp, bid decimal(18,8), ask decimal(18,8), bid_levels int, ask_levels int"
REJECTED = "topic string, partition int, offset bigint, timestamp timestamp, reason string"
LATE = "minute timestamp, market string, quotes bigint, late bigint, max_lag_seconds double"
LAGS = "topic string, partition int, offset bigint, minute timestamp, market string, lag double"


def batch_winners(decoded: DataFrame) -> DataFrame:
    """The best quote of each (quote_time, product) among one batch's decoded quotes."""
    quotes = decoded.where(F.col("ok"))
    winners = SEL.best_quote(quotes, "widest", fields=WINNER_FIELDS)
    return winners.withColumn("id", F.concat(C.wire_time("quote_time"), F.col("product"))) \
                  .withColumn("quote_date", F.to_date("quote_time"))


def choose_on_read(stored: DataFrame) -> DataFrame:
    """One winner per (quote_time, product) from appended batch winners (the live table)."""
    return SEL.choose_stored(stored).select(*SELECT_COLUMNS)


def select_best_quotes_batch(decoded: DataFrame, batch_id: int, table: str, rejects: str) -> None:
    """One micro-batch of the selection job: quarantine rejects, append the batch's winners once."""
    decoded = decoded.persist()
    try:
        if decoded.isEmpty():
            return
        bad = decoded.where(~F.col("ok")).select("topic", "partition", "offset",
                                                 F.col("log_time").alias("timestamp"), "reason")
        runner.write_batch_partition(bad, rejects, batch_id)
        winners = batch_winners(decoded).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        store.append_best_quotes(winners, table, runner.query_id(decoded.sparkSession), batch_id)
    finally:
        decoded.unpersist()


def start_select_best_quotes(log_stream: DataFrame, table: str, rejects: str, checkpoint: str,
                             available_now: bool = False):
    """Read the log continuously and maintain the stored best-quote table.

    Blank values are dropped before decoding; every batch appends its own
    winners to the best-quote table once, even if it is replayed after a restart,
    and writes nothing when empty.  The choice on read makes the served rows
    independent of batch boundaries.
    """
    kept = log_stream.where(F.col("value").isNotNull() & (F.octet_length("value") > 0))
    # No de-duplication here: copies cannot change a maximum, and a watermark
    # would drop messages whose log time arrives behind it.
    decoded = D.decode_messages(kept)

    def process(df, batch_id):
        select_best_quotes_batch(df, batch_id, table, rejects)

    return runner.start_foreach_batch(decoded, process, checkpoint, available_now, name=None)


def start_stream_quotes(log_stream: DataFrame, out: str, rejects: str, checkpoint: str,
                        available_now: bool = False):
    """Decode the log continuously: typed quotes to one sink, rejects to the quarantine.

    Both sinks are split by hour of log time and hold each message once, however
    often it is read; :func:`decoded_quotes` reads the quotes.
    """
    decoded = D.decode_messages(log_stream)

    def process(df, batch_id):
        df = df.persist()
        K.add_unseen(df.where(F.col("ok")), "log_time", out, DECODED, D.MESSAGE_KEY, batch_id)
        K.add_unseen(df.where(~F.col("ok")).withColumn("timestamp", F.col("log_time")), "log_time", rejects, REJECTED, D.MESSAGE_KEY, batch_id)
        df.unpersist()

    return runner.start_foreach_batch(decoded, process, checkpoint, available_now)


def ahead_of_log(tolerance: str = CLOCK_TOLERANCE):
    """A quote is stamped so long after its log time that its collector's clock must be wrong."""
    return F.col("quote_time") > F.col("log_time") + F.expr(f"INTERVAL {tolerance}")


def start_stream_best_quote(log_stream: DataFrame, out: str, checkpoint: str, delay: str = "20 seconds",
                            available_now: bool = False):
    """One final best quote per second and product once the second is closed by the watermark.

    Append mode emits a second when the event-time watermark (latest quote_time
    minus ``delay``) passes it; quotes later than that are dropped.  Quotes stamped
    ahead of the log's own clock are left out, as a single one would close all
    seconds before it; :func:`start_ahead_quotes` keeps them.
    """
    quotes = D.decode_messages(log_stream).where(F.col("ok") & ~ahead_of_log())
    order = SEL.ordering_struct(SEL.spread_order("widest") + D.LATEST_ORDER)
    fields = F.struct(*[F.col(c) for c in SEL.WINNER_FIELDS])
    agg = (quotes.withWatermark("quote_time", delay)
           .groupBy(F.window("quote_time", "1 second"), "product")
           .agg(F.max_by(fields, order).alias("w")))
    rows = agg.select(F.col("window.start").alias("quote_time"), "product", "w.*")
    return runner.start_parquet_sink(rows, out, checkpoint, available_now)


def start_ahead_quotes(log_stream: DataFrame, out: str, checkpoint: str, available_now: bool = False):
    """Quarantine the quotes that are stamped ahead of their log time."""
    quotes = D.decode_messages(log_stream).where(F.col("ok") & ahead_of_log())
    return runner.start_parquet_sink(quotes.select(*D.MESSAGE_KEY, "log_time", *D.QUOTE_FIELDS), out, checkpoint, available_now)


def start_late_quote_monitor(log_stream: DataFrame, out: str, checkpoint: str, available_now: bool = False, late_after: float = 10.0):
    """Measure how far accepted messages reach the log behind their quote time, for :func:`late_quotes`.

    Each batch counts the hours that it touches anew, from messages kept once each.
    """
    quotes = D.decode_messages(log_stream).where(F.col("ok"))
    lag = (F.unix_micros("log_time") - F.unix_micros("quote_time")) / 1_000_000.0
    lags = quotes.select("topic", "partition", "offset", F.date_trunc("minute", "log_time").alias("minute"), "market", lag.alias("lag"))

    def measure(kept: DataFrame) -> DataFrame:
        return kept.groupBy("minute", "market").agg(
            F.count("*").alias("quotes"), F.count_if(F.col("lag") > late_after).alias("late"), F.max("lag").alias("max_lag_seconds"))

    def process(df, batch_id):
        K.keep_hourly_results(df, "minute", out, LAGS, D.MESSAGE_KEY, batch_id, measure)

    return runner.start_foreach_batch(lags, process, checkpoint, available_now)


def late_quotes(spark: SparkSession, out: str) -> DataFrame:
    """Quotes, late quotes and the largest lag per minute of log time and venue, each message once however late it came."""
    return K.hourly_results(spark, out, LATE)


def start_venue_win_counts(log_stream: DataFrame, winners_path: str, counts_path: str, checkpoint: str,
                           available_now: bool = False):
    """Running counts of seconds won per minute, product and venue.

    Each batch appends its winners (partitioned by minute), then recounts only
    the minutes it touched from all winners stored for them, replacing those
    minutes' counts.  A late quote that changes a second's winner therefore moves
    the count to the new winner.
    """
    kept = log_stream.where(F.col("value").isNotNull() & (F.octet_length("value") > 0))
    decoded = D.decode_messages(kept)

    def process(df, batch_id):
        spark = df.sparkSession
        # Rows of one minute lie together, so that a minute gets one file, not one from every task.
        winners = batch_winners(df).withColumn("minute_id", minute_id("quote_time")).hint("rebalance", "minute_id")
        winners = winners.persist()
        try:
            first, last = winners.agg(F.min("minute_id"), F.max("minute_id")).first()
            if first is None:  # no message of the batch is a quote
                return
            winners.write.mode("append").partitionBy("minute_id").parquet(winners_path)
            touched = winners.select("minute_id").distinct()
            # The literal bounds let Spark skip the folders of all other minutes.
            stored = spark.read.parquet(winners_path).where(F.col("minute_id").between(first, last)).join(touched, "minute_id", "left_semi")
            counts = win_counts(choose_on_read(stored)).withColumn("minute_id", minute_id("minute"))
            (counts.hint("rebalance", "minute_id").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("minute_id").parquet(counts_path))
        finally:
            winners.unpersist()

    return runner.start_foreach_batch(decoded, process, checkpoint, available_now)


def minute_id(ts) -> object:
    """Whole minutes since the epoch: a partition key that reads back with a stable type."""
    return F.floor(F.unix_seconds(F.col(ts)) / 60).cast("bigint")


def win_counts(winners: DataFrame) -> DataFrame:
    """Seconds won per (minute, product, venue) from final winners."""
    return winners.groupBy(F.date_trunc("minute", "quote_time").alias("minute"), "product", "market").agg(
        F.count(F.lit(1)).alias("seconds_won"))


def served_best_quotes(spark: SparkSession, table: str) -> DataFrame:
    """One winner per (quote_time, product) of a best-quote table, however its rows came to it; empty before the first."""
    return choose_on_read(store.read_best_quotes(spark, table, BEST_QUOTES))


def decoded_quotes(spark: SparkSession, path: str) -> DataFrame:
    """The quotes of :func:`start_stream_quotes`, once each."""
    return K.rows_in_hours(spark, path, DECODED).drop("hour", "batch_id")


# Reference SQL (DuckDB dialect) for the final results of the stream jobs.
def _decoded_sql() -> str:
    return D.DECODED_MESSAGES_SQL


# The selection job's final table: one winner per (quote_time, product).
SELECT_BEST_QUOTES_SQL = f"""
SELECT strftime(quote_time, '%Y-%m-%dT%H:%M:%S+0000') || product AS id, quote_time, product, market, bid, ask,
  bid_levels, ask_levels, CAST(quote_time AS DATE) AS quote_date
FROM (
  SELECT *, row_number() OVER (PARTITION BY quote_time, product ORDER BY ask IS NOT NULL DESC,
    ask - bid DESC NULLS LAST, log_time DESC, topic DESC, "partition" DESC, "offset" DESC) AS rn
  FROM ({_decoded_sql()}) d WHERE ok
) WHERE rn = 1
"""

# Decoded quotes of the whole log, once per message.
STREAM_QUOTES_SQL = f"""
SELECT topic, "partition", "offset", market, product, quote_time, bid, ask, bid_levels, ask_levels
FROM ({_decoded_sql()}) d WHERE ok
"""

# Per minute of log time and venue: quotes, late quotes and the largest lag.
STREAM_LATE_QUOTE_MONITOR_SQL = f"""
SELECT date_trunc('minute', log_time) AS minute, market, count(*) AS quotes,
  count(*) FILTER (WHERE (epoch_us(log_time) - epoch_us(quote_time)) / 1000000.0 > 10) AS late,
  max((epoch_us(log_time) - epoch_us(quote_time)) / 1000000.0) AS max_lag_seconds
FROM ({_decoded_sql()}) d WHERE ok GROUP BY ALL
"""

# Seconds won per minute, product and venue over the final winners.
STREAM_VENUE_WIN_COUNTS_SQL = f"""
SELECT date_trunc('minute', quote_time) AS minute, product, market, count(*) AS seconds_won
FROM ({SELECT_BEST_QUOTES_SQL}) w GROUP BY ALL
"""
