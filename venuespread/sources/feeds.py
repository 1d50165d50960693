"""Typed views of landed venue messages: order books, tickers and depth frames.

Landed messages share one envelope (seq, market, session_id, channel, symbol,
received_at, payload); rows equal in seq are copies of one message.  Payloads
are parsed once into a semi-structured value, then read with fixed paths and
types, so a payload that is absent, truncated or of another shape yields nulls
and flags instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venuespread.functions import columns as C
from venuespread.sources.copies import one_row_each

BOOK_MARKETS = ("Bitstamp", "Cex")
TICKER_MARKET = "Coinbase"
DEPTH_MARKET = "okcoin"
BOOK_CHANNEL = "order_book"
TICKER_CHANNEL = "ticker"
DEPTH_CHANNEL = "ok_sub_spotusd_btc_usd_depth"

# The key that carries the venue's own time, by venue.
TIME_KEYS = {"Bitstamp": "timestamp", "Cex": "timestamp", "Coinbase": "time"}

LEVEL_TYPE = "array<struct<price:decimal(18,8),size:decimal(18,8)>>"


def distinct_messages(feeds: DataFrame) -> DataFrame:
    """One row per seq: copies of a landed message are identical rows (as are rows derived
    from them), so repeated whole rows are removed, as a hash aggregate."""
    return feeds.distinct()


def with_parsed_payload(feeds: DataFrame, name: str = "_v") -> DataFrame:
    """Replace the payload by its parse (null when blank or not exactly one JSON value), first character and blank flag.

    The result is fenced (see :func:`venuespread.functions.columns.fence`), so
    later filters on payload fields do not parse the payload again.
    """
    parsed = (feeds.withColumn(name, C.parse_json(F.col("payload")))
              .withColumn("_head", C.json_head("payload"))
              .withColumn("_blank", is_blank("payload")).drop("payload"))
    return C.fence(parsed)


def is_object(v, head: str = "_head") -> object:
    """The parsed payload is a JSON object: valid JSON whose text opens with a brace."""
    return F.coalesce(C.col(v).isNotNull() & (F.col(head) == "{"), F.lit(False))


def is_array(v, head: str = "_head") -> object:
    """The parsed payload is a JSON array: valid JSON whose text opens with a bracket."""
    return F.coalesce(C.col(v).isNotNull() & (F.col(head) == "["), F.lit(False))


def is_blank(payload="payload"):
    return C.col(payload).isNull() | (F.length(C.col(payload)) == 0)


def typed_levels(v, path: str):
    """A book side as ordered (price, size) decimals; null when absent, [] when empty."""
    return F.transform(C.json_levels(v, path), lambda lvl: F.struct(
        C.to_price(F.get(lvl, 0)).alias("price"), C.to_price(F.get(lvl, 1)).alias("size")))


def scan_order_books(feeds: DataFrame) -> DataFrame:
    """Bitstamp and Cex order-book messages with both sides as ordered price levels."""
    books = one_row_each(feeds.where(F.col("market").isin(*BOOK_MARKETS)
                                     & (F.col("channel") == BOOK_CHANNEL)), ["seq"])
    parsed = with_parsed_payload(books).withColumn("_obj", is_object("_v"))
    obj = F.col("_obj")
    book_time = C.epoch_to_timestamp(C.json_text("_v", "$.timestamp"), "s")
    return parsed.select(
        "seq", "session_id", "market", "symbol", "received_at",
        obj.alias("parsed"),
        (obj & C.json_has("_v", "$.timestamp")).alias("has_time"),
        F.when(obj, book_time).alias("book_time"),
        F.when(obj, typed_levels("_v", "$.bids")).alias("bids"),
        F.when(obj, typed_levels("_v", "$.asks")).alias("asks"),
    )


def scan_ticker_feed(feeds: DataFrame) -> DataFrame:
    """Coinbase messages of every channel as typed ticker rows."""
    msgs = distinct_messages(feeds.where(F.col("market") == TICKER_MARKET))
    parsed = with_parsed_payload(msgs).withColumn("_obj", is_object("_v"))
    obj = F.col("_obj")

    def field(expr):
        return F.when(obj, expr)

    return parsed.select(
        "seq", "session_id", "channel", "symbol", "received_at",
        obj.alias("parsed"),
        field(C.json_text("_v", "$.type")).alias("msg_type"),
        field(C.json_text("_v", "$.product_id")).alias("product_id"),
        field(C.json_price("_v", "$.best_bid")).alias("best_bid"),
        field(C.json_price("_v", "$.best_ask")).alias("best_ask"),
        (obj & C.json_has("_v", "$.time")).alias("has_time"),
        field(C.iso_to_timestamp(C.json_text("_v", "$.time"))).alias("venue_time"),
        field(C.json_text("_v", "$.sequence").try_cast("bigint")).alias("sequence"),
    )


def depth_elements(v) -> object:
    """A depth frame's elements when it is a non-empty JSON array of objects; else null."""
    arr = C.json_array(v)
    all_objects = F.forall(arr, lambda e: F.coalesce(C.json_is_object(e), F.lit(False)))
    return F.when(is_array(v) & all_objects & (F.array_size(arr) > 0), arr)


def scan_depth_feed(feeds: DataFrame) -> DataFrame:
    """okcoin frames unwrapped to one row per element; unreadable frames stay as flagged rows."""
    frames = one_row_each(feeds.where(F.col("market") == DEPTH_MARKET), ["seq"])
    parsed = with_parsed_payload(frames).withColumn("_elems", depth_elements("_v"))
    exploded = parsed.select(
        "seq", "session_id", "received_at", F.col("channel").alias("frame_channel"),
        F.col("_elems").isNull().alias("bad"),
        F.posexplode_outer("_elems").alias("element", "_e"),
    )
    return exploded.select(
        "seq", "session_id", "received_at", "frame_channel",
        F.col("element").cast("int").alias("element"), "bad",
        C.json_text("_e", "$.channel").alias("channel"),
        C.json_levels("_e", "$.data.bids").alias("bids"),
        C.json_levels("_e", "$.data.asks").alias("asks"),
    )
