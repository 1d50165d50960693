"""Feed quality: coverage, silences, latency, sessions and book shapes.

Consecutive-value questions (gaps between quoted seconds) are answered in two
levels so that no listing's whole history lands in one task: first within
hour-long chunks, where a window sees at most 3,600 distinct seconds, then
across chunk boundaries using one summary row per chunk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from venuespread.functions import columns as C
from venuespread.sources import feeds as S

CHUNK = "hour"


def distinct_seconds(quotes: DataFrame) -> DataFrame:
    """One row per (market, product, quote_time) with a quote."""
    return quotes.select("market", "product", "quote_time").distinct()


def consecutive_gaps(seconds: DataFrame) -> DataFrame:
    """Every pair of consecutive distinct quote times per (market, product), with its length."""
    chunked = seconds.withColumn("_chunk", F.date_trunc(CHUNK, "quote_time"))
    inner_w = Window.partitionBy("market", "product", "_chunk").orderBy("quote_time")
    inner = chunked.withColumn("gap_start", F.lag("quote_time").over(inner_w)).where(
        F.col("gap_start").isNotNull()).select("market", "product", "gap_start", F.col("quote_time").alias("gap_end"))
    bounds = chunked.groupBy("market", "product", "_chunk").agg(
        F.min("quote_time").alias("_first"), F.max("quote_time").alias("_last"))
    outer_w = Window.partitionBy("market", "product").orderBy("_chunk")
    across = bounds.withColumn("gap_start", F.lag("_last").over(outer_w)).where(
        F.col("gap_start").isNotNull()).select("market", "product", "gap_start", F.col("_first").alias("gap_end"))
    gaps = inner.unionByName(across)
    return gaps.withColumn("gap_seconds", F.unix_seconds("gap_end") - F.unix_seconds("gap_start"))


def listing_coverage(quotes: DataFrame) -> DataFrame:
    """Per venue and product: distinct seconds, first and last, and the longest silence."""
    seconds = distinct_seconds(quotes)
    span = seconds.groupBy("market", "product").agg(
        F.count(F.lit(1)).alias("seconds"), F.min("quote_time").alias("first_time"),
        F.max("quote_time").alias("last_time"))
    longest = consecutive_gaps(seconds).groupBy("market", "product").agg(
        F.max("gap_seconds").alias("longest_gap_seconds"))
    out = span.join(longest, ["market", "product"], "left")
    return out.select("market", "product", "seconds", "first_time", "last_time",
                      F.coalesce("longest_gap_seconds", F.lit(0)).cast("bigint").alias("longest_gap_seconds"))


def feed_gaps(quotes: DataFrame, min_gap_seconds: int = 30) -> DataFrame:
    """Every silence longer than min_gap_seconds in a venue's quotes of a product."""
    gaps = consecutive_gaps(distinct_seconds(quotes))
    return gaps.where(F.col("gap_seconds") > min_gap_seconds).select(
        "market", "product", "gap_start", "gap_end", F.col("gap_seconds").cast("bigint"))


def venue_time(market, v):
    """The venue's own timestamp in a payload, by venue; null when unreadable."""
    m = F.col(market) if isinstance(market, str) else market
    bitstamp = C.epoch_to_timestamp(C.json_text(v, "$.microtimestamp"), "us")
    cex = C.epoch_to_timestamp(C.json_text(v, "$.timestamp"), "s")
    coinbase = C.iso_to_timestamp(C.json_text(v, "$.time"))
    okcoin = C.epoch_to_timestamp(C.json_text(v, "$[0].data.timestamp"), "ms")
    obj, arr = S.is_object(v), S.is_array(v)
    return (F.when((m == "Bitstamp") & obj, bitstamp).when((m == "Cex") & obj, cex)
            .when((m == "Coinbase") & obj, coinbase).when((m == "okcoin") & arr, okcoin))


def venue_latency(feeds: DataFrame) -> DataFrame:
    """Per venue and minute of receipt, how long messages took from the venue's clock to ours."""
    msgs = S.with_parsed_payload(feeds)
    timed = S.distinct_messages(msgs.select("seq", "market", "received_at", venue_time("market", "_v").alias("_vt")).where(
        F.col("_vt").isNotNull()))
    lat = (F.unix_micros("received_at") - F.unix_micros("_vt")) / 1000.0
    return timed.select("market", F.date_trunc("minute", "received_at").alias("minute"),
                        lat.alias("_lat")).groupBy("market", "minute").agg(
        F.count(F.lit(1)).alias("messages"), F.avg("_lat").alias("avg_latency_ms"),
        F.max("_lat").alias("max_latency_ms"))


def session_summary(feeds: DataFrame) -> DataFrame:
    """Per collector session: venue, messages, blank payloads, symbols and time covered."""
    msgs = S.distinct_messages(feeds.select("seq", "session_id", "market", "symbol", "received_at",
                                            S.is_blank("payload").alias("_blank")))
    return msgs.groupBy("session_id").agg(
        F.max("market").alias("market"),
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(F.col("_blank"), 1)).alias("blank"),
        F.countDistinct("symbol").alias("symbols"),
        F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"),
        F.min("received_at").alias("first_received"), F.max("received_at").alias("last_received"))


def book_depth_stats(books: DataFrame) -> DataFrame:
    """Per venue and symbol, the shape of landed order books (rows of scan_order_books)."""
    usable = books.where(F.col("parsed") & F.col("bids").isNotNull() & F.col("asks").isNotNull())
    bid_prices = F.filter(F.transform("bids", lambda lvl: lvl["price"]), lambda p: p.isNotNull())
    ask_prices = F.filter(F.transform("asks", lambda lvl: lvl["price"]), lambda p: p.isNotNull())
    shaped = usable.select(
        "market", "symbol",
        F.array_size("bids").alias("_nb"), F.array_size("asks").alias("_na"),
        bid_prices.alias("_bp"), ask_prices.alias("_ap"))
    unsorted = F.col("_bp") != F.reverse(F.array_sort("_bp"))
    crossed = F.get(F.col("_bp"), 0) > F.get(F.col("_ap"), 0)
    return shaped.groupBy("market", "symbol").agg(
        F.count(F.lit(1)).alias("books"),
        F.avg("_nb").alias("avg_bid_levels"), F.avg("_na").alias("avg_ask_levels"),
        F.max(F.greatest("_nb", "_na")).alias("max_levels"),
        F.count(F.when((F.col("_nb") == 0) | (F.col("_na") == 0), 1)).alias("empty_sides"),
        F.count(F.when(unsorted, 1)).alias("unsorted_bids"),
        F.count(F.when(crossed, 1)).alias("crossed"))


# Reference SQL (DuckDB dialect) for the tests.
def _seconds_sql() -> str:
    from venuespread.operators.decode import QUOTES_SQL

    return f"SELECT DISTINCT market, product, quote_time FROM ({QUOTES_SQL}) q"


_GAPS_SQL = f"""
SELECT market, product, prev AS gap_start, quote_time AS gap_end,
  CAST(epoch(quote_time) - epoch(prev) AS BIGINT) AS gap_seconds
FROM (SELECT *, lag(quote_time) OVER (PARTITION BY market, product ORDER BY quote_time) AS prev
      FROM ({_seconds_sql()}) s) WHERE prev IS NOT NULL
"""

# Coverage of each listing: seconds quoted, first, last and longest silence.
LISTING_COVERAGE_SQL = f"""
WITH s AS ({_seconds_sql()}), g AS ({_GAPS_SQL})
SELECT s.market, s.product, count(*) AS seconds, min(quote_time) AS first_time, max(quote_time) AS last_time,
  coalesce(max(g.longest), 0) AS longest_gap_seconds
FROM s LEFT JOIN (SELECT market, product, max(gap_seconds) AS longest FROM g GROUP BY ALL) g USING (market, product)
GROUP BY s.market, s.product
"""

# Silences longer than 30 seconds.
FEED_GAPS_SQL = f"SELECT * FROM ({_GAPS_SQL}) g WHERE gap_seconds > 30"

# Per collector session: venue, messages, blanks, symbols, seq and time span.
SESSION_SUMMARY_SQL = """
SELECT session_id, max(market) AS market, count(*) AS messages,
  count(*) FILTER (WHERE payload IS NULL OR length(payload) = 0) AS blank,
  count(DISTINCT symbol) AS symbols, min(seq) AS first_seq, max(seq) AS last_seq,
  min(received_at) AS first_received, max(received_at) AS last_received
FROM (SELECT DISTINCT ON (seq) * FROM feed_messages) m GROUP BY session_id
"""

# Per venue and minute of receipt: delay from the venue's own clock, in milliseconds.
VENUE_LATENCY_SQL = """
WITH m AS (SELECT DISTINCT ON (seq) seq, market, received_at, payload FROM feed_messages),
v AS (
  SELECT market, received_at, CASE WHEN json_valid(payload) THEN CASE market
      WHEN 'Bitstamp' THEN make_timestamp(TRY_CAST(json_extract_string(payload, '$.microtimestamp') AS BIGINT))
      WHEN 'Cex' THEN make_timestamp(CAST(round(
        TRY_CAST(json_extract_string(payload, '$.timestamp') AS DOUBLE) * 1000000) AS BIGINT))
      WHEN 'Coinbase' THEN CAST(TRY_CAST(json_extract_string(payload, '$.time') AS TIMESTAMPTZ) AS TIMESTAMP)
      WHEN 'okcoin' THEN make_timestamp(
        TRY_CAST(json_extract_string(payload, '$[0].data.timestamp') AS BIGINT) * 1000)
    END END AS venue_time
  FROM m
)
SELECT market, date_trunc('minute', received_at) AS minute, count(*) AS messages,
  avg((epoch_us(received_at) - epoch_us(venue_time)) / 1000.0) AS avg_latency_ms,
  max((epoch_us(received_at) - epoch_us(venue_time)) / 1000.0) AS max_latency_ms
FROM v WHERE venue_time IS NOT NULL GROUP BY ALL
"""
