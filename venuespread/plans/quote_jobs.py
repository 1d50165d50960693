"""Jobs over the quote log: decoding, quarantine, audits and best-quote choices.

Each job takes the session and the folder holding the landed tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venuespread.config import prepare_session
from venuespread.operators import decode as D
from venuespread.operators import selection as SEL
from venuespread.sources.tables import read_table


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare_session(spark)
    return read_table(spark, data_dir, "quote_log")


def decode_quote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every quote-log message, decoded to a typed quote or flagged as not decodable."""
    return D.decode_quote(_log(spark, data_dir))


def quote_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """The messages that cannot be decoded, each with the first reason it fails."""
    return D.quote_rejects(_log(spark, data_dir))


def drop_blank_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages whose value is neither null nor empty, before parsing."""
    return D.drop_blank_records(_log(spark, data_dir))


def scan_quote_topics(spark: SparkSession, data_dir: str, topics=("bids", "asks")) -> DataFrame:
    """Messages of the chosen topics once each, key and value as text."""
    return D.scan_quote_topics(_log(spark, data_dir), topics)


def delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages delivered per topic, partition and product; rejects under a null product."""
    return D.delivery_audit(_log(spark, data_dir))


def duplicate_quote_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Producer retries: the same key and value at several offsets of a partition."""
    return D.duplicate_quote_messages(_log(spark, data_dir))


def best_quote(spark: SparkSession, data_dir: str, policy: str = "widest") -> DataFrame:
    """Per second and product, the quote with the widest spread (the collector's rule)."""
    quotes = D.quotes(_log(spark, data_dir), distinct=False)
    return SEL.best_quote(quotes, policy).select(
        "quote_time", "product", *SEL.WINNER_FIELDS)


def best_quote_tightest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per second and product, the quote with the tightest spread (the stated goal)."""
    return best_quote(spark, data_dir, policy="tightest")


def best_quote_missing_ask(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seconds where some quote lacks an ask, and which quote survives there."""
    return SEL.best_quote_missing_ask(D.quotes(_log(spark, data_dir)))


def best_quote_per_batch(spark: SparkSession, data_dir: str, batch_seconds: int = 10) -> DataFrame:
    """Winners chosen inside each ten-second interval of log time, without state."""
    quotes = D.quotes(_log(spark, data_dir), distinct=False).withColumn(
        "batch_id", F.floor(F.unix_micros("log_time") / (batch_seconds * 1_000_000)).cast("bigint"))
    winners = SEL.best_quote(quotes, "widest", keys=("batch_id", "quote_time", "product"),
                             fields=("topic", "partition", "offset", "market", "bid", "ask"))
    return winners


def select_best_quotes_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The selection job's final table computed in one batch over the whole log."""
    from venuespread.streaming.quote_stream import SELECT_COLUMNS, choose_on_read, batch_winners

    decoded = D.decode_messages(_log(spark, data_dir))
    return choose_on_read(batch_winners(decoded)).select(*SELECT_COLUMNS)
