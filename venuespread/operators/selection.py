"""Choose the best quote of each second and product.

The rule, in order of precedence: a quote with an ask beats one without; then
the spread decides (``widest``: largest ask - bid, the collector's rule;
``tightest``: smallest ask - bid, the stated goal), compared exactly on decimals,
with a null difference losing to any number; then the latest message wins.

Selection is one ``max_by`` over a struct of the ordering keys.  It is an
ordinary declarative aggregate, so Spark pre-aggregates on the map side before
the single shuffle on (quote_time, product): a hot product or second costs one
row per map task, not all of its quotes in one task.  It is also
order-independent and idempotent, so choosing again over earlier winners plus new
quotes gives the same answer as choosing once over everything.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from venuespread.functions import columns as C
from venuespread.operators.decode import LATEST_ORDER

POLICIES = ("widest", "tightest")


def spread_order(policy: str = "widest", bid="bid", ask="ask") -> list[Column]:
    """Leading ordering keys of the rule: ask present, then the policy's spread key."""
    if policy not in POLICIES:
        raise ValueError(f"policy must be one of {POLICIES}, got {policy!r}")
    b, a = C.col(bid), C.col(ask)
    diff = (a - b) if policy == "widest" else (b - a)
    return [a.isNotNull(), diff]


def ordering_struct(order: Sequence[Column | str]) -> Column:
    """A struct of ordering keys; structs compare field by field, nulls lowest."""
    return F.struct(*[C.col(o).alias(f"k{i}") for i, o in enumerate(order)])


def choose(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
           fields: Sequence[str]) -> DataFrame:
    """Per group of keys, the fields of the row with the largest ordering struct.

    Rows with equal ordering are interchangeable only when they are identical, so
    the order should end in a unique message position.
    """
    winner = F.max_by(F.struct(*fields), ordering_struct(order)).alias("_winner")
    return df.groupBy(*keys).agg(winner).select(*keys, *[F.col(f"_winner.{f}").alias(f) for f in fields])


WINNER_FIELDS = ["topic", "partition", "offset", "market", "bid", "ask", "bid_levels", "ask_levels"]


def best_quote(quotes: DataFrame, policy: str = "widest",
               keys: Sequence[str] = ("quote_time", "product"),
               fields: Sequence[str] = tuple(WINNER_FIELDS)) -> DataFrame:
    """The best quote per key (default second and product) from decoded log quotes.

    Identical copies of a message do not change a maximum, so the input need not
    be de-duplicated.
    """
    order = spread_order(policy) + list(LATEST_ORDER)
    return choose(quotes, list(keys), order, list(fields))


def best_quote_missing_ask(quotes: DataFrame) -> DataFrame:
    """Seconds where some quote lacks an ask: quote counts and which quote survives.

    Counts need one row per message, so the input must be de-duplicated.
    """
    order = spread_order("widest") + list(LATEST_ORDER)
    ordering = ordering_struct(order)
    grouped = quotes.groupBy("quote_time", "product").agg(
        F.count(F.lit(1)).alias("quotes"),
        F.count("ask").alias("with_ask"),
        F.max_by(F.struct("topic", "partition", "offset", "market", "ask"), ordering).alias("_w"),
    )
    return grouped.where(F.col("with_ask") < F.col("quotes")).select(
        "quote_time", "product", "quotes", "with_ask",
        "_w.topic", "_w.partition", "_w.offset", "_w.market",
        F.col("_w.ask").isNull().alias("ask_null"),
    )


def read_stored_prices(stored: DataFrame) -> DataFrame:
    """Stored best-quote rows with zero-filled prices (level count 0) read as null."""
    return stored.withColumn("bid", C.level_price_or_null("bid", "bid_levels")) \
                 .withColumn("ask", C.level_price_or_null("ask", "ask_levels"))


def choose_stored(stored: DataFrame, keys: Sequence[str] = ("quote_time", "product"),
                  fields: Sequence[str] | None = None) -> DataFrame:
    """Choose again among stored winners: ask present, widest spread, then the latest by seq or log position.

    Rows repeated by a batch written twice are identical and do not change the
    maximum.  Prices are read with :func:`read_stored_prices` first.
    """
    prices = read_stored_prices(stored)
    if fields is None:
        fields = [c for c in prices.columns if c not in keys]
    order = spread_order("widest") + [c for c in ("seq", *LATEST_ORDER) if c in prices.columns]
    return choose(prices, list(keys), order, list(fields))


# Reference SQL (DuckDB dialect) for the tests: the rule as row_number() = 1.
def _best_quote_sql(spread: str) -> str:
    from venuespread.operators.decode import QUOTES_SQL

    return f"""
SELECT quote_time, product, topic, "partition", "offset", market, bid, ask, bid_levels, ask_levels
FROM (
  SELECT *, row_number() OVER (PARTITION BY quote_time, product ORDER BY
    ask IS NOT NULL DESC, {spread} DESC NULLS LAST, log_time DESC, topic DESC, "partition" DESC, "offset" DESC) AS rn
  FROM ({QUOTES_SQL}) q
) WHERE rn = 1
"""


# Per second and product, the quote with the widest spread.
BEST_QUOTE_SQL = _best_quote_sql("ask - bid")
# Per second and product, the quote with the tightest spread.
BEST_QUOTE_TIGHTEST_SQL = _best_quote_sql("bid - ask")


def _missing_ask_sql() -> str:
    from venuespread.operators.decode import QUOTES_SQL

    return f"""
WITH q AS ({QUOTES_SQL}),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY quote_time, product ORDER BY
    ask IS NOT NULL DESC, ask - bid DESC NULLS LAST, log_time DESC, topic DESC, "partition" DESC, "offset" DESC) AS rn,
    count(*) OVER (PARTITION BY quote_time, product) AS quotes,
    count(ask) OVER (PARTITION BY quote_time, product) AS with_ask
  FROM q
)
SELECT quote_time, product, quotes, with_ask, topic, "partition", "offset", market, ask IS NULL AS ask_null
FROM ranked WHERE rn = 1 AND with_ask < quotes
"""


# Seconds where some quote lacks an ask, and the surviving quote.
BEST_QUOTE_MISSING_ASK_SQL = _missing_ask_sql()


def _per_batch_sql() -> str:
    from venuespread.operators.decode import QUOTES_SQL

    return f"""
SELECT batch_id, quote_time, product, topic, "partition", "offset", market, bid, ask FROM (
  SELECT *, row_number() OVER (PARTITION BY batch_id, quote_time, product ORDER BY
    ask IS NOT NULL DESC, ask - bid DESC NULLS LAST, log_time DESC, topic DESC, "partition" DESC, "offset" DESC) AS rn
  FROM (SELECT *, CAST(floor(epoch_us(log_time) / 10000000) AS BIGINT) AS batch_id FROM ({QUOTES_SQL}) q0) q
) WHERE rn = 1
"""


# Winners chosen within each ten-second interval of log time.
BEST_QUOTE_PER_BATCH_SQL = _per_batch_sql()

# Stored rows chosen again per (quote_time, product): zero fills null, widest spread, highest seq.
STORED_WINNERS_SQL = """
SELECT * FROM (
  SELECT id, seq, market, product, quote_time,
    CASE WHEN coalesce(bid_levels, 1) <> 0 THEN bid END AS bid, CASE WHEN coalesce(ask_levels, 1) <> 0 THEN ask END AS ask,
    bid_levels, ask_levels, quote_date,
    row_number() OVER (PARTITION BY quote_time, product ORDER BY
      (CASE WHEN coalesce(ask_levels, 1) <> 0 THEN ask END) IS NOT NULL DESC,
      (CASE WHEN coalesce(ask_levels, 1) <> 0 THEN ask END) - (CASE WHEN coalesce(bid_levels, 1) <> 0 THEN bid END) DESC NULLS LAST,
      seq DESC) AS rn
  FROM batch_winners
) WHERE rn = 1
"""
