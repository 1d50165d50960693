"""Normalise landed venue messages into top-of-book quotes and route them.

Each venue's payload becomes the same quote: first price and level count of
each side, the product, and the receipt time cut to the second (the venue's own
time is never used).  Subscriptions come from the listings table, one row per
venue and product.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venuespread.functions import columns as C
from venuespread.sources import feeds as S

QUOTE_COLUMNS = ["seq", "element", "market", "product", "quote_time", "bid", "ask",
                 "bid_levels", "ask_levels", "topic", "key"]

EMPTY_SIDE_RULES = ("zero", "null")

SIDE = "struct<element:int,bid:decimal(18,8),ask:decimal(18,8),bid_levels:int,ask_levels:int>"


def filter_listings(feeds: DataFrame, listings: DataFrame) -> DataFrame:
    """Messages of subscribed products: market and symbol match a listing exactly."""
    subs = listings.select("market", "symbol", "product").dropDuplicates(["market", "symbol"])
    msgs = S.distinct_messages(feeds.select("seq", "market", "symbol"))
    return msgs.join(subs, ["market", "symbol"]).select("seq", "market", "symbol", "product")


def filter_channel(feeds: DataFrame, channel: str = "ticker") -> DataFrame:
    """Messages of one feed channel, blank payloads included."""
    picked = feeds.where(F.col("channel") == F.lit(channel))
    return S.distinct_messages(picked.select("seq", "market", "session_id", "symbol", "received_at"))


def time_key_present(market_col, v) -> object:
    """The venue's time key is present at the top level of an object payload (null value allowed)."""
    m = C.col(market_col)
    has = F.lit(False)
    for market, key in S.TIME_KEYS.items():
        has = F.when(m == market, C.json_has(v, f"$.{key}")).otherwise(has)
    return S.is_object(v) & has


def time_key_null(market_col, v) -> object:
    m = C.col(market_col)
    out = F.lit(False)
    for market, key in S.TIME_KEYS.items():
        out = F.when(m == market, C.json_is_null(v, f"$.{key}")).otherwise(out)
    return out


def require_time_key(feeds: DataFrame) -> DataFrame:
    """Book and ticker messages whose payload carries the venue's time key, a null value passing."""
    msgs = feeds.where(F.col("market").isin(*S.TIME_KEYS))
    kept = S.with_parsed_payload(msgs).where(time_key_present("market", "_v"))
    return S.distinct_messages(kept.select("seq", "market", time_key_null("market", "_v").alias("time_null")))


def side_quote(bids, asks) -> object:
    """First price (by position) and level count of two text-level sides."""
    return (C.first_level_price(bids), C.first_level_price(asks), C.level_count(bids), C.level_count(asks))


def normalize_order_book(feeds: DataFrame) -> DataFrame:
    """Bitstamp and Cex snapshots that carry their time key, one quote each; any symbol."""
    books = feeds.where(F.col("market").isin(*S.BOOK_MARKETS) & (F.col("channel") == S.BOOK_CHANNEL))
    parsed = S.with_parsed_payload(books).where(time_key_present("market", "_v"))
    levels = parsed.select("seq", "market", "symbol", "received_at",
                           C.json_levels("_v", "$.bids").alias("_b"), C.json_levels("_v", "$.asks").alias("_a"))
    bid, ask, nb, na = side_quote("_b", "_a")
    return S.distinct_messages(levels.select(
        "seq", "market", C.normalize_symbol("symbol").alias("product"),
        C.cut_to_second("received_at").alias("quote_time"),
        bid.alias("bid"), ask.alias("ask"), nb.alias("bid_levels"), na.alias("ask_levels")))


def ticker_has_prices(v) -> object:
    """A ticker object with its time key and both best prices present (values may be null)."""
    return S.is_object(v) & C.json_has(v, "$.time") & C.json_has(v, "$.best_bid") & C.json_has(v, "$.best_ask")


def ticker_is_quote(v) -> object:
    """A ticker that names its product as well; the product then comes from the message."""
    return ticker_has_prices(v) & C.json_has(v, "$.product_id")


def normalize_ticker(feeds: DataFrame) -> DataFrame:
    """Coinbase ticker messages with time, product_id and both best prices, one level each side."""
    msgs = feeds.where((F.col("market") == S.TICKER_MARKET) & (F.col("channel") == S.TICKER_CHANNEL))
    parsed = S.with_parsed_payload(msgs).where(ticker_is_quote("_v"))
    return S.distinct_messages(parsed.select(
        "seq", C.json_text("_v", "$.product_id").alias("product"),
        C.cut_to_second("received_at").alias("quote_time"),
        C.json_price("_v", "$.best_bid").alias("bid"), C.json_price("_v", "$.best_ask").alias("ask"),
        F.lit(1).alias("bid_levels"), F.lit(1).alias("ask_levels")))


def depth_quotes(v, channel) -> object:
    """Quotes of a depth frame's elements on the channel whose data has bids and asks lists.

    Returns an array of (element, bid, ask, bid_levels, ask_levels); elements of
    other channels (such as an addChannel acknowledgement) are skipped.
    """
    elems = F.transform(F.when(S.is_array(v), C.json_array(v)), lambda e, i: F.struct(
        i.alias("element"), C.json_text(e, "$.channel").alias("channel"),
        C.json_levels(e, "$.data.bids").alias("b"), C.json_levels(e, "$.data.asks").alias("a")))
    usable = F.filter(elems, lambda e: (e["channel"] == C.col(channel)) & e["b"].isNotNull() & e["a"].isNotNull())
    return F.transform(usable, lambda e: F.struct(
        e["element"].alias("element"),
        C.first_level_price(e["b"]).alias("bid"), C.first_level_price(e["a"]).alias("ask"),
        C.level_count(e["b"]).alias("bid_levels"), C.level_count(e["a"]).alias("ask_levels")))


def frame_is_parsed(v, channel) -> object:
    """A depth frame is parsed when it is a JSON array whose first element is an object on the channel."""
    first = F.try_variant_get(C.col(v), "$[0]", "variant")
    return F.coalesce(S.is_array(v) & (C.json_text(first, "$.channel") == C.col(channel)), F.lit(False))


def frame_has_book(v) -> object:
    """The first element's data holds bids and asks lists."""
    first = F.try_variant_get(C.col(v), "$[0]", "variant")
    return F.coalesce(C.json_levels(first, "$.data.bids").isNotNull()
                      & C.json_levels(first, "$.data.asks").isNotNull(), F.lit(False))


def normalize_depth(feeds: DataFrame) -> DataFrame:
    """okcoin depth frames: one quote per usable element, from that frame alone; snapshots included."""
    frames = feeds.where((F.col("market") == S.DEPTH_MARKET) & (F.col("channel") == S.DEPTH_CHANNEL))
    parsed = S.with_parsed_payload(frames)
    rows = parsed.select("seq", "received_at",
                         F.explode(depth_quotes("_v", F.lit(S.DEPTH_CHANNEL))).alias("q"))
    return S.distinct_messages(rows.select("seq", "q.element", F.lit("BTC-USD").alias("product"),
                       C.cut_to_second("received_at").alias("quote_time"),
                       "q.bid", "q.ask", "q.bid_levels", "q.ask_levels"))


def fill_empty_side(quotes: DataFrame, empty_side: str = "zero") -> DataFrame:
    """Price an empty side (count 0) by rule: 0 as the venue collector does, or null.

    Idempotent: sides with levels keep their price, empty sides get the same fill.
    """
    if empty_side not in EMPTY_SIDE_RULES:
        raise ValueError(f"empty_side must be one of {EMPTY_SIDE_RULES}")
    fill = F.lit(0).cast(C.PRICE_TYPE) if empty_side == "zero" else F.lit(None).cast(C.PRICE_TYPE)

    def priced(price, levels):
        return F.when(F.col(levels) == 0, fill).otherwise(F.col(price))

    return quotes.withColumn("bid", priced("bid", "bid_levels")).withColumn("ask", priced("ask", "ask_levels"))


def session_snapshots(frames: DataFrame) -> DataFrame:
    """Per okcoin depth session, the seq of its snapshot: its parsed frame of lowest seq.

    A grouped minimum, pre-aggregated on the map side; one row per session.
    ``frames`` must carry session_id, seq and a boolean ``parsed``.
    """
    return frames.where(F.col("parsed")).groupBy("session_id").agg(F.min("seq").alias("snapshot_seq"))


def depth_frames(feeds: DataFrame) -> DataFrame:
    """okcoin depth frames, once each, with parse flags and the snapshot marked."""
    frames = feeds.where((F.col("market") == S.DEPTH_MARKET) & (F.col("channel") == S.DEPTH_CHANNEL))
    flags = S.distinct_messages(S.with_parsed_payload(frames).select(
        "seq", "session_id", "received_at",
        frame_is_parsed("_v", F.lit(S.DEPTH_CHANNEL)).alias("parsed"),
        frame_has_book("_v").alias("has_book")))
    snaps = session_snapshots(flags)
    return flags.join(snaps, "session_id", "left").withColumn(
        "snapshot", F.coalesce(F.col("seq") == F.col("snapshot_seq"), F.lit(False)))


def skip_first_snapshot(feeds: DataFrame) -> DataFrame:
    """Parsed depth frames other than each session's snapshot."""
    frames = depth_frames(feeds)
    return frames.where(F.col("parsed") & ~F.col("snapshot")).select("seq", "session_id")


def listing_routes(listings: DataFrame) -> DataFrame:
    """Listings keyed by (market, symbol, channel) with the product, feed kind, topic and key."""
    return listings.select(
        "market", "symbol", "channel", F.col("product").alias("_product"), "feed",
        "topic", F.col("msg_key").alias("key")).dropDuplicates(["market", "symbol", "channel"])


def stage_messages(parsed: DataFrame) -> DataFrame:
    """Per message (listing columns joined, payload parsed as ``_v``): flags and its quotes array."""
    def book(sides):
        bid, ask, bid_levels, ask_levels = side_quote(sides["bids"], sides["asks"])
        return F.struct(F.lit(0).alias("element"), bid.alias("bid"), ask.alias("ask"), bid_levels.alias("bid_levels"), ask_levels.alias("ask_levels"))

    # Sides read once: inside a conditional branch Spark would read them again for every use.
    sides = F.struct(C.json_levels("_v", "$.bids").alias("bids"), C.json_levels("_v", "$.asks").alias("asks"))
    book_quote = F.transform(F.array(sides), book)
    ticker_quote = F.array(F.struct(F.lit(0).alias("element"),
                                    C.json_price("_v", "$.best_bid").alias("bid"),
                                    C.json_price("_v", "$.best_ask").alias("ask"),
                                    F.lit(1).alias("bid_levels"), F.lit(1).alias("ask_levels")))
    feed = F.col("feed")
    quotes = (F.when(feed == "book", book_quote)
              .when(feed == "ticker", ticker_quote)
              .when(feed == "depth", depth_quotes("_v", "channel"))).cast(f"array<{SIDE}>")
    return parsed.select(
        "seq", "session_id", "market", "channel", "feed", F.col("_product").alias("product"),
        "topic", "key", "received_at",
        "_blank",
        (S.is_object("_v") | S.is_array("_v")).alias("_json"),
        F.when(feed.isin("book", "ticker"), time_key_present("market", "_v")).alias("_time_key"),
        F.when(feed == "ticker", ticker_has_prices("_v")).alias("_ticker_ok"),
        # Depth frames count as parsed whether or not their symbol is listed: any of them can be the
        # session's snapshot.
        F.coalesce(F.when((F.col("market") == S.DEPTH_MARKET) & (F.col("channel") == S.DEPTH_CHANNEL),
                          frame_is_parsed("_v", F.lit(S.DEPTH_CHANNEL))), F.lit(False)).alias("parsed"),
        quotes.alias("quotes"),
    )


def reject_reason(snapshot) -> object:
    """The first reason a staged message yields no quote; null for a message with quotes."""
    return (F.when(F.col("feed").isNull(), F.lit("unlisted"))
            .when(F.col("_blank"), F.lit("blank"))
            .when(~F.col("_json"), F.lit("not_json"))
            .when(F.col("feed").isin("book", "ticker") & ~F.col("_time_key"), F.lit("no_time_key"))
            .when((F.col("feed") == "ticker") & ~F.col("_ticker_ok"), F.lit("missing_prices"))
            .when(C.col(snapshot), F.lit("snapshot"))
            .when(F.coalesce(F.array_size("quotes"), F.lit(0)) == 0, F.lit("no_quote")))


def depth_snapshots(landed: DataFrame) -> DataFrame:
    """Per depth session, its snapshot seq, parsing only the depth frames of ``landed``.

    The market and channel filter reaches the Parquet scan, so only okcoin
    depth payloads are parsed; a minimum is unchanged by copies, so no
    de-duplication is needed.
    """
    depth = landed.where((F.col("market") == S.DEPTH_MARKET) & (F.col("channel") == S.DEPTH_CHANNEL))
    flags = S.with_parsed_payload(depth).select(
        "session_id", "seq", frame_is_parsed("_v", F.lit(S.DEPTH_CHANNEL)).alias("parsed"))
    return session_snapshots(flags)


def ingest_messages(feeds: DataFrame, listings: DataFrame, snapshot_frames: DataFrame | None = None) -> DataFrame:
    """Every landed message with its quotes (an array) or the reason it yields none.

    Messages match listings on (market, symbol, channel) exactly.  Reasons, the
    first that applies: unlisted, blank, not_json, no_time_key, missing_prices
    (ticker without best_bid or best_ask), snapshot (a depth session's first
    parsed frame), no_quote (no element with a book).  ``snapshot_frames`` is the
    landed data to find depth snapshots in; by default ``feeds`` itself, but a
    caller that ingests a time slice passes the whole feed, of which only the
    depth frames of the slice's sessions (up to the slice's last seq) are read.

    Payloads are parsed once; the snapshot table (one row per depth session)
    comes from a second, selective read of the depth frames and is joined on
    session_id, which AQE turns into a broadcast join when it is small.
    """
    msgs = feeds.join(listing_routes(listings), ["market", "symbol", "channel"], "left")
    # Copies of a message stage identically, so de-duplicate the small staged rows, not payloads.
    staged = S.distinct_messages(stage_messages(S.with_parsed_payload(msgs)))
    if snapshot_frames is None:
        snaps = depth_snapshots(feeds)
    else:
        depth = feeds.where((F.col("market") == S.DEPTH_MARKET) & (F.col("channel") == S.DEPTH_CHANNEL))
        sessions = depth.groupBy("session_id").agg(F.max("seq").alias("_last"))
        last = sessions.agg(F.max("_last")).first()[0]
        source = snapshot_frames if last is None else snapshot_frames.where(F.col("seq") <= F.lit(last))
        snaps = depth_snapshots(source.join(sessions.select("session_id"), "session_id", "left_semi"))
    return with_snapshot_reason(staged, snaps)


def with_snapshot_reason(staged: DataFrame, snaps: DataFrame) -> DataFrame:
    """Staged messages with their reject reason, depth snapshots (session_id, snapshot_seq) marked.

    The snapshot table holds one row per session; joined on session_id, it is
    broadcast by AQE when small and skew-split when a session is hot.
    """
    merged = staged.join(snaps, "session_id", "left").withColumn(
        "_snapshot", F.coalesce((F.col("feed") == "depth") & (F.col("seq") == F.col("snapshot_seq")), F.lit(False)))
    return merged.select("seq", "session_id", "market", "channel", "product", "topic", "key",
                         "received_at", reject_reason("_snapshot").alias("reason"), "quotes")


def quote_rows(messages: DataFrame) -> DataFrame:
    """One row per (seq, element) of the messages that yield quotes."""
    msgs = messages.where(F.col("reason").isNull())
    rows = msgs.select("seq", "market", "product", "topic", "key",
                       C.cut_to_second("received_at").alias("quote_time"), F.explode("quotes").alias("q"))
    return rows.select("seq", F.col("q.element").alias("element"), "market", "product", "quote_time",
                       "q.bid", "q.ask", "q.bid_levels", "q.ask_levels", "topic", "key")


def ingest_venue_feeds(feeds: DataFrame, listings: DataFrame, snapshot_frames: DataFrame | None = None) -> DataFrame:
    """Typed top-of-book quotes of every listed message, routed by its listing.

    One row per (seq, element); element is the position in an okcoin frame and 0
    elsewhere.  An empty side gives a null price and count 0.
    """
    return quote_rows(ingest_messages(feeds, listings, snapshot_frames))


def rejected(messages: DataFrame) -> DataFrame:
    """The ingested messages that yield no quote, with the reason."""
    return messages.where(F.col("reason").isNotNull()).select("seq", "session_id", "market", "channel", "received_at", "reason")


def feed_rejects(feeds: DataFrame, listings: DataFrame) -> DataFrame:
    """The quarantine of ingestion: every message that yields no quote, with its reason."""
    return rejected(ingest_messages(feeds, listings))


def reconcile(landed: DataFrame, log: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Per venue and symbol, where landed messages went: the log, the quarantine, neither (lost) or more than once (doubled)."""
    written = log.groupBy("seq", "element").agg(F.count("*").alias("n")).groupBy("seq").agg(
        F.sum("n").alias("quotes"), (F.max("n") > 1).alias("repeated"))
    refused = quarantine.groupBy("seq").agg(F.count("*").alias("refused"))
    found = S.distinct_messages(landed.select("seq", "market", "symbol")).join(written, "seq", "left").join(refused, "seq", "left")
    in_log, in_quarantine = F.col("quotes").isNotNull(), F.col("refused").isNotNull()
    return found.groupBy("market", "symbol").agg(
        F.count("*").alias("landed"), F.count("quotes").alias("published"), F.coalesce(F.sum("quotes"), F.lit(0)).alias("quotes"),
        F.count("refused").alias("quarantined"), F.count_if(~in_log & ~in_quarantine).alias("lost"),
        F.count_if((in_log & in_quarantine) | F.coalesce("repeated", F.lit(False)) | (F.coalesce("refused", F.lit(0)) > 1)).alias("doubled"))


def route_quotes(quotes: DataFrame) -> DataFrame:
    """Each quote's topic and message key, as its venue publishes it."""
    return quotes.select("seq", "element", "market", "topic", "key")


def encode_quotes(quotes: DataFrame) -> DataFrame:
    """Quotes as keyed UTF-8 JSON wire quotes: seq, element, topic, key and value text.

    value holds exactly bids, len_bids, asks, len_asks, product, time and market;
    prices are written as numeric text (a null price as JSON null) so they read
    back to the same decimal.
    """
    def price_text(c):
        return F.col(c).cast("string")

    value = F.to_json(F.struct(
        price_text("bid").alias("bids"), F.col("bid_levels").alias("len_bids"),
        price_text("ask").alias("asks"), F.col("ask_levels").alias("len_asks"),
        F.col("product"), C.wire_time("quote_time").alias("time"), F.col("market"),
    ), {"ignoreNullFields": "false"})
    return quotes.select("seq", "element", "topic", "key", value.alias("value"))


# Reference SQL (DuckDB dialect) for the tests.
# Messages of subscribed (market, symbol) pairs.
FILTER_LISTINGS_SQL = """
SELECT m.seq, m.market, m.symbol, l.product
FROM (SELECT DISTINCT seq, market, symbol FROM feed_messages) m
JOIN (SELECT DISTINCT market, symbol, product FROM listings) l USING (market, symbol)
"""

# Messages of the ticker channel.
FILTER_CHANNEL_SQL = """
SELECT DISTINCT seq, market, session_id, symbol, received_at FROM feed_messages WHERE channel = 'ticker'
"""

# Book and ticker messages carrying the venue's time key, and whether its value is null.
REQUIRE_TIME_KEY_SQL = """
WITH m AS (
  SELECT DISTINCT ON (seq) seq, market, payload,
    CASE market WHEN 'Coinbase' THEN '$.time' ELSE '$.timestamp' END AS path
  FROM feed_messages WHERE market IN ('Bitstamp', 'Cex', 'Coinbase')
)
SELECT seq, market, json_type(payload, path) = 'NULL' AS time_null FROM m
WHERE CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' AND json_exists(payload, path) ELSE false END
"""

# Coinbase tickers with time, product_id and both best prices, one level each side.
NORMALIZE_TICKER_SQL = """
WITH m AS (
  SELECT DISTINCT ON (seq) seq, received_at, payload FROM feed_messages
  WHERE market = 'Coinbase' AND channel = 'ticker'
)
SELECT seq, json_extract_string(payload, '$.product_id') AS product, date_trunc('second', received_at) AS quote_time,
  CASE WHEN json_type(payload, '$.best_bid') <> 'BOOLEAN'
       THEN TRY_CAST(json_extract_string(payload, '$.best_bid') AS DECIMAL(18,8)) END AS bid,
  CASE WHEN json_type(payload, '$.best_ask') <> 'BOOLEAN'
       THEN TRY_CAST(json_extract_string(payload, '$.best_ask') AS DECIMAL(18,8)) END AS ask,
  1 AS bid_levels, 1 AS ask_levels
FROM m
WHERE CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' AND json_exists(payload, '$.time')
  AND json_exists(payload, '$.product_id') AND json_exists(payload, '$.best_bid')
  AND json_exists(payload, '$.best_ask') ELSE false END
"""

# Bitstamp and Cex snapshots with their time key, as first-level quotes.
NORMALIZE_ORDER_BOOK_SQL = """
WITH m AS (
  SELECT DISTINCT ON (seq) seq, market, symbol, received_at, payload FROM feed_messages
  WHERE market IN ('Bitstamp', 'Cex') AND channel = 'order_book'
)
SELECT seq, market, replace(symbol, '/', '-') AS product, date_trunc('second', received_at) AS quote_time,
  CASE WHEN json_type(payload, '$.bids[0][0]') NOT IN ('BOOLEAN', 'OBJECT', 'ARRAY')
       THEN TRY_CAST(json_extract_string(payload, '$.bids[0][0]') AS DECIMAL(18,8)) END AS bid,
  CASE WHEN json_type(payload, '$.asks[0][0]') NOT IN ('BOOLEAN', 'OBJECT', 'ARRAY')
       THEN TRY_CAST(json_extract_string(payload, '$.asks[0][0]') AS DECIMAL(18,8)) END AS ask,
  CAST(CASE WHEN json_type(payload, '$.bids') = 'ARRAY' THEN json_array_length(payload, '$.bids') ELSE 0 END
       AS INTEGER) AS bid_levels,
  CAST(CASE WHEN json_type(payload, '$.asks') = 'ARRAY' THEN json_array_length(payload, '$.asks') ELSE 0 END
       AS INTEGER) AS ask_levels
FROM m
WHERE CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' AND json_exists(payload, '$.timestamp')
  ELSE false END
"""
