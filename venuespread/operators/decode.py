"""Decode the quote log: message bytes to typed quotes, with a reason for every reject.

A message is one (topic, partition, offset); the log may hold identical copies of
a message (offsets read twice), which count once wherever counting matters.  The
wire quote is JSON whose prices and counts may be numbers or numeric text; it is
parsed once into a semi-structured value so that key presence and value types can
be tested exactly (a product written as a number is not a string).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venuespread.functions import columns as C
from venuespread.sources.copies import one_row_each

MESSAGE_KEY = ["topic", "partition", "offset"]
# Order that makes "the latest message" total: log time, then position in the log.
LATEST_ORDER = ["log_time", "topic", "partition", "offset"]

QUOTE_FIELDS = ["market", "product", "quote_time", "bid", "ask", "bid_levels", "ask_levels"]

DECODED_COLUMNS = ["topic", "partition", "offset", "log_time", "ok"] + QUOTE_FIELDS


def distinct_messages(df: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset).

    Copies of a message are identical rows, and so are the rows derived from
    them, so removing repeated whole rows is the same as keeping one row per
    key; it plans as a hash aggregate with map-side reduction rather than the
    sort-based aggregate that keeping the first row per key needs.
    """
    return df.distinct()


def decode_messages(log: DataFrame) -> DataFrame:
    """Decode every row of the log (copies included) into quote fields plus a reject reason.

    reason is the first failing check of: null, empty, not_json, missing_field,
    bad_time; it is null for a quote.  Output columns: topic, partition, offset,
    log_time, reason, ok and the quote fields (null when not ok).
    """
    text = log.select(
        *MESSAGE_KEY,
        F.col("timestamp").alias("log_time"),
        F.col("value").isNull().alias("_null"),
        (F.octet_length("value") == 0).alias("_empty"),
        F.col("value").cast("string").alias("_text"),
    )
    parsed = text.select(
        "*",
        C.parse_json(F.when(F.is_valid_utf8("_text"), F.col("_text"))).alias("_v"),
        C.json_head("_text").alias("_head"),
    ).drop("_text")
    fields = parsed.select(
        *MESSAGE_KEY, "log_time", "_null", "_empty",
        F.coalesce(F.col("_v").isNotNull() & (F.col("_head") == "{"), F.lit(False)).alias("_object"),
        C.json_string("_v", "$.market").alias("market"),
        C.json_string("_v", "$.product").alias("product"),
        C.json_string("_v", "$.time").alias("_time"),
        C.json_price("_v", "$.bids").alias("_bid"),
        C.json_price("_v", "$.asks").alias("_ask"),
        C.json_count("_v", "$.len_bids").alias("bid_levels"),
        C.json_count("_v", "$.len_asks").alias("ask_levels"),
    )
    quote_time = C.parse_wire_time("_time")
    reason = (F.when(F.col("_null"), F.lit("null"))
              .when(F.col("_empty"), F.lit("empty"))
              .when(~F.col("_object"), F.lit("not_json"))
              .when(F.col("market").isNull() | F.col("product").isNull() | F.col("_time").isNull(),
                    F.lit("missing_field"))
              .when(quote_time.isNull(), F.lit("bad_time")))
    staged = fields.select(
        *MESSAGE_KEY, "log_time", reason.alias("reason"),
        "market", "product", quote_time.alias("quote_time"),
        # A side whose level count is 0 carries a filled price, not a real one.
        F.when(F.coalesce(F.col("bid_levels"), F.lit(1)) != 0, F.col("_bid")).alias("bid"),
        F.when(F.coalesce(F.col("ask_levels"), F.lit(1)) != 0, F.col("_ask")).alias("ask"),
        "bid_levels", "ask_levels",
    )
    ok = F.col("reason").isNull()
    return C.fence(staged.select(
        *MESSAGE_KEY, "log_time", "reason", ok.alias("ok"),
        *[F.when(ok, F.col(c)).alias(c) for c in QUOTE_FIELDS],
    ))


def decode_quote(log: DataFrame) -> DataFrame:
    """One row per message: its position, log time, ok flag and typed quote fields."""
    return distinct_messages(decode_messages(log)).select(*DECODED_COLUMNS)


def quotes(log: DataFrame, distinct: bool = True) -> DataFrame:
    """The messages that decode, as quotes with their log position and log time.

    With distinct=False copies of a message stay; use it only ahead of operators
    that are unchanged by identical copies (maximum-by, latest-by, existence),
    which saves the de-duplication shuffle.
    """
    decoded = decode_messages(log).where(F.col("ok")).drop("ok", "reason")
    return distinct_messages(decoded) if distinct else decoded


def quote_rejects(log: DataFrame) -> DataFrame:
    """The quarantine: every message that does not decode, with the first reason it fails."""
    rejected = decode_messages(log).where(~F.col("ok")).select(
        *MESSAGE_KEY, F.col("log_time").alias("timestamp"), "reason")
    return distinct_messages(rejected)


def drop_blank_records(log: DataFrame) -> DataFrame:
    """Messages whose value is present and non-empty, before any parsing."""
    kept = log.where(F.col("value").isNotNull() & (F.octet_length("value") > 0))
    return distinct_messages(kept.select(*MESSAGE_KEY))


def delivery_audit(log: DataFrame) -> DataFrame:
    """Messages per topic, partition and decoded product; rejects count under a null product."""
    decoded = distinct_messages(decode_messages(log).select(*MESSAGE_KEY, "log_time", "product"))
    return decoded.groupBy("topic", "partition", "product").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.min("log_time").alias("first_at"),
        F.max("log_time").alias("last_at"),
    )


def scan_quote_topics(log: DataFrame, topics=("bids", "asks")) -> DataFrame:
    """Messages of the chosen topics, once each, with key and value as UTF-8 text.

    All topics are read in one scan; malformed bytes become U+FFFD, never dropped.
    """
    chosen = one_row_each(log.where(F.col("topic").isin(list(topics))), MESSAGE_KEY)
    return chosen.select(
        *MESSAGE_KEY, "timestamp",
        F.make_valid_utf8(F.col("key").cast("string")).alias("key"),
        F.make_valid_utf8(F.col("value").cast("string")).alias("value"),
    )


def duplicate_quote_messages(log: DataFrame) -> DataFrame:
    """Messages published more than once: the same key and value bytes at several offsets."""
    messages = distinct_messages(log.where(F.col("value").isNotNull())
                                 .select(*MESSAGE_KEY, "key", "value"))
    groups = messages.groupBy("topic", "partition", "key", "value").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
    ).where(F.col("copies") >= 2)
    return groups.select(
        "topic", "partition",
        F.make_valid_utf8(F.col("key").cast("string")).alias("key"),
        F.make_valid_utf8(F.col("value").cast("string")).alias("value"),
        "copies", "first_offset", "last_offset",
    )


# Reference SQL (DuckDB dialect, tables as views under their names), used by
# the tests to check these operators independently of Spark.

# Every message once, decoded: position, log time, first reject reason and quote fields.
DECODED_MESSAGES_SQL = r"""
WITH msg AS (
  SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", "timestamp", value
  FROM quote_log
),
txt AS (
  SELECT *, try(decode(value)) AS t FROM msg
),
js AS (
  SELECT *, CASE WHEN t IS NOT NULL AND json_valid(t) AND json_type(t) = 'OBJECT' THEN t END AS j FROM txt
),
f AS (
  SELECT topic, "partition", "offset", "timestamp", value, j,
    CASE WHEN json_type(j, '$.market') = 'VARCHAR' THEN json_extract_string(j, '$.market') END AS market,
    CASE WHEN json_type(j, '$.product') = 'VARCHAR' THEN json_extract_string(j, '$.product') END AS product,
    CASE WHEN json_type(j, '$.time') = 'VARCHAR' THEN json_extract_string(j, '$.time') END AS time_text,
    CASE WHEN json_type(j, '$.bids') <> 'BOOLEAN'
         THEN TRY_CAST(json_extract_string(j, '$.bids') AS DECIMAL(18,8)) END AS bid0,
    CASE WHEN json_type(j, '$.asks') <> 'BOOLEAN'
         THEN TRY_CAST(json_extract_string(j, '$.asks') AS DECIMAL(18,8)) END AS ask0,
    CASE WHEN json_type(j, '$.len_bids') <> 'BOOLEAN'
         THEN TRY_CAST(json_extract_string(j, '$.len_bids') AS INTEGER) END AS bid_levels,
    CASE WHEN json_type(j, '$.len_asks') <> 'BOOLEAN'
         THEN TRY_CAST(json_extract_string(j, '$.len_asks') AS INTEGER) END AS ask_levels
  FROM js
),
r AS (
  SELECT *,
    CASE WHEN regexp_full_match(time_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\+0000')
         THEN try_strptime(time_text, '%Y-%m-%dT%H:%M:%S+0000') END AS qt,
    CASE WHEN value IS NULL THEN 'null'
         WHEN octet_length(value) = 0 THEN 'empty'
         WHEN j IS NULL THEN 'not_json'
         WHEN market IS NULL OR product IS NULL OR time_text IS NULL THEN 'missing_field'
         WHEN try_strptime(time_text, '%Y-%m-%dT%H:%M:%S+0000') IS NULL
           OR NOT regexp_full_match(time_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\+0000')
           THEN 'bad_time' END AS reason
  FROM f
)
SELECT topic, "partition", "offset", "timestamp" AS log_time, reason, reason IS NULL AS ok,
  CASE WHEN reason IS NULL THEN market END AS market,
  CASE WHEN reason IS NULL THEN product END AS product,
  CASE WHEN reason IS NULL THEN qt END AS quote_time,
  CASE WHEN reason IS NULL AND coalesce(bid_levels, 1) <> 0 THEN bid0 END AS bid,
  CASE WHEN reason IS NULL AND coalesce(ask_levels, 1) <> 0 THEN ask0 END AS ask,
  CASE WHEN reason IS NULL THEN bid_levels END AS bid_levels,
  CASE WHEN reason IS NULL THEN ask_levels END AS ask_levels
FROM r
"""

DECODE_QUOTE_SQL = f"""
SELECT topic, "partition", "offset", log_time, ok, market, product, quote_time, bid, ask, bid_levels, ask_levels
FROM ({DECODED_MESSAGES_SQL}) d
"""

QUOTE_REJECTS_SQL = f"""
SELECT topic, "partition", "offset", log_time AS "timestamp", reason
FROM ({DECODED_MESSAGES_SQL}) d WHERE NOT ok
"""

DROP_BLANK_RECORDS_SQL = """
SELECT DISTINCT topic, "partition", "offset" FROM quote_log
WHERE value IS NOT NULL AND octet_length(value) > 0
"""

DELIVERY_AUDIT_SQL = f"""
SELECT topic, "partition", product, count(*) AS messages, min("offset") AS first_offset,
  max("offset") AS last_offset, min(log_time) AS first_at, max(log_time) AS last_at
FROM ({DECODED_MESSAGES_SQL}) d GROUP BY topic, "partition", product
"""

# Decoded quotes, one row per message.
QUOTES_SQL = f"SELECT * FROM ({DECODED_MESSAGES_SQL}) d WHERE ok"

DUPLICATE_QUOTE_MESSAGES_SQL = """
WITH msg AS (
  SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", key, value
  FROM quote_log WHERE value IS NOT NULL
)
SELECT topic, "partition", decode(key) AS key, decode(value) AS value, count(*) AS copies,
  min("offset") AS first_offset, max("offset") AS last_offset
FROM msg GROUP BY topic, "partition", key, value HAVING count(*) >= 2
"""
