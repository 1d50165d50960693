"""Fixed schemas of the landed tables and of the wire quote."""

from pyspark.sql import types as T

PRICE = T.DecimalType(18, 8)

LISTINGS = T.StructType([
    T.StructField("listing_id", T.LongType()),
    T.StructField("market", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("product", T.StringType()),
    T.StructField("feed", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("msg_key", T.StringType()),
])

FEED_MESSAGES = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("market", T.StringType()),
    T.StructField("session_id", T.LongType()),
    T.StructField("channel", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("payload", T.StringType()),
])

DEPTH_UPDATES = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("market", T.StringType()),
    T.StructField("session_id", T.LongType()),
    T.StructField("channel", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("product", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("payload", T.StringType()),
])

QUOTE_LOG = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
])

BATCH_WINNERS = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("seq", T.LongType()),
    T.StructField("market", T.StringType()),
    T.StructField("product", T.StringType()),
    T.StructField("quote_time", T.TimestampType()),
    T.StructField("bid", PRICE),
    T.StructField("ask", PRICE),
    T.StructField("bid_levels", T.IntegerType()),
    T.StructField("ask_levels", T.IntegerType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("quote_date", T.DateType()),
])

# The stored best-quote table: batch winners with the log position of the quote, which decides between equals.
BEST_QUOTES = T.StructType([
    *BATCH_WINNERS.fields,
    T.StructField("log_time", T.TimestampType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
])

VIEW_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("client_id", T.LongType()),
    T.StructField("product", T.StringType()),
])

FEED_INCIDENTS = T.StructType([
    T.StructField("incident_id", T.LongType()),
    T.StructField("market", T.StringType()),
    T.StructField("product", T.StringType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("ended_at", T.TimestampType()),
])

TABLES = {
    "listings": LISTINGS,
    "feed_messages": FEED_MESSAGES,
    "depth_updates": DEPTH_UPDATES,
    "quote_log": QUOTE_LOG,
    "standby_quote_log": QUOTE_LOG,
    "feed_incidents": FEED_INCIDENTS,
    "batch_winners": BATCH_WINNERS,
    "view_requests": VIEW_REQUESTS,
}

BEST_QUOTE_COLUMNS = ["id", "seq", "market", "product", "quote_time", "bid", "ask",
                      "bid_levels", "ask_levels", "batch_id", "quote_date"]
