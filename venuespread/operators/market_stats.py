"""Cross-venue statistics over decoded quotes.

Where a statistic needs "a venue's quote" for a second, it is the venue's latest
message of that second, found with one pre-aggregated ``max_by``; the later
steps then work on at most one row per venue, so groups stay as small as the
number of venues however busy a product or second is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from venuespread.config import work_dir
from venuespread.functions import columns as C
from venuespread.operators.decode import LATEST_ORDER
from venuespread.operators.selection import choose, ordering_struct

# Coins compared with their USD price implied through BTC.
PARITY_COINS = ("ETH", "LTC", "BCH")


def latest_per_venue(quotes: DataFrame, keys=("quote_time", "product", "market"),
                     fields=("bid", "ask")) -> DataFrame:
    """Each venue's latest message per key, by (log_time, topic, partition, offset)."""
    return choose(quotes, list(keys), list(LATEST_ORDER), list(fields))


def best_bid_best_ask(quotes: DataFrame) -> DataFrame:
    """Per second and product: highest bid and its venue, lowest ask and its venue."""
    latest = [F.col(c) for c in LATEST_ORDER]
    bid_order = F.when(F.col("bid").isNotNull(), F.struct(F.col("bid"), *latest))
    ask_order = F.when(F.col("ask").isNotNull(), F.struct((-F.col("ask")).alias("neg_ask"), *latest))
    out = quotes.groupBy("quote_time", "product").agg(
        F.max("bid").alias("best_bid"),
        F.max_by("market", bid_order).alias("bid_market"),
        F.min("ask").alias("best_ask"),
        F.max_by("market", ask_order).alias("ask_market"),
    )
    return out.select("quote_time", "product", "best_bid", "bid_market", "best_ask", "ask_market",
                      (F.col("best_bid") > F.col("best_ask")).alias("crossed"))


def venue_spread_stats(quotes: DataFrame) -> DataFrame:
    """Per venue and product: quotes, priced and crossed quotes, and spread statistics."""
    spread = C.spread_pct("bid", "ask")
    return quotes.withColumn("_s", spread).groupBy("market", "product").agg(
        F.count(F.lit(1)).alias("quotes"),
        F.count("_s").alias("priced"),
        F.count(F.when(F.col("bid") > F.col("ask"), 1)).alias("crossed"),
        F.avg("_s").alias("avg_spread_pct"),
        F.min("_s").alias("min_spread_pct"),
        F.max("_s").alias("max_spread_pct"),
    )


def recommend_venue(winners: DataFrame) -> DataFrame:
    """Per product and hour, the venue with the most winning seconds (ties: smallest name)."""
    per_venue = winners.withColumn("hour", F.date_trunc("hour", "quote_time")) \
        .groupBy("hour", "product", "market").agg(F.count(F.lit(1)).alias("seconds_won"))
    per_hour = per_venue.groupBy("hour", "product").agg(
        F.sum("seconds_won").alias("seconds"),
        F.min(F.struct((-F.col("seconds_won")).alias("neg"), F.col("market"))).alias("_top"))
    return per_hour.select(
        "hour", "product", F.col("_top.market").alias("market"),
        (-F.col("_top.neg")).alias("seconds_won"), F.col("seconds").cast("bigint").alias("seconds"),
        ((-F.col("_top.neg")) / F.col("seconds")).cast("double").alias("share"))


def cross_venue_arbitrage(quotes: DataFrame) -> DataFrame:
    """Seconds where one venue's bid exceeds another venue's ask for the same product.

    After the latest-per-venue step a (second, product) holds one row per venue,
    so the self-join pairs at most venues x venues rows per group.
    """
    venue = latest_per_venue(quotes)
    buy = venue.where(F.col("ask").isNotNull()).select(
        "quote_time", "product", F.col("market").alias("buy_market"), "ask")
    sell = venue.where(F.col("bid").isNotNull()).select(
        "quote_time", "product", F.col("market").alias("sell_market"), "bid")
    pairs = buy.join(sell, ["quote_time", "product"]).where(
        (F.col("buy_market") != F.col("sell_market")) & (F.col("bid") > F.col("ask")))
    return pairs.select("quote_time", "product", "buy_market", "sell_market", "ask", "bid",
                        C.spread_pct("bid", "ask").alias("edge_pct"))


def triangular_parity(quotes: DataFrame) -> DataFrame:
    """Per venue and second, each coin's USD mid against its mid implied through BTC.

    One aggregation keyed by (second, venue) picks, for every product at once,
    the mid of the venue's latest message of that product.
    """
    mid = C.mid_price("bid", "ask")
    latest = ordering_struct(LATEST_ORDER)
    products = sorted({f"{c}-USD" for c in PARITY_COINS} | {f"{c}-BTC" for c in PARITY_COINS} | {"BTC-USD"})
    aggs = [F.max_by(mid, F.when(F.col("product") == p, latest)).alias(p) for p in products]
    mids = quotes.groupBy("quote_time", "market").agg(*aggs)
    rows = F.explode(F.array(*[F.struct(F.lit(c).alias("coin"), F.col(f"`{c}-USD`").alias("usd_mid"),
                                        (F.col(f"`{c}-BTC`") * F.col("`BTC-USD`")).alias("implied_mid"))
                               for c in PARITY_COINS]))
    out = mids.select("quote_time", "market", rows.alias("r")).select("quote_time", "market", "r.*")
    out = out.where(F.col("usd_mid").isNotNull() & F.col("implied_mid").isNotNull())
    return out.withColumn("deviation_pct", C.relative_pct("usd_mid", "implied_mid"))


def mid_price_bars(quotes: DataFrame) -> DataFrame:
    """One-minute open, high, low and close of each listing's mid price."""
    priced = quotes.where(F.col("bid").isNotNull() & F.col("ask").isNotNull()).select(
        "*", C.mid_price("bid", "ask").alias("mid"), F.date_trunc("minute", "quote_time").alias("minute"))
    order = ordering_struct(["quote_time"] + list(LATEST_ORDER))
    return priced.groupBy("minute", "market", "product").agg(
        F.min_by("mid", order).alias("open"),
        F.max("mid").alias("high"),
        F.min("mid").alias("low"),
        F.max_by("mid", order).alias("close"),
        F.count(F.lit(1)).alias("quotes"),
    )


def venue_price_deviation(quotes: DataFrame) -> DataFrame:
    """Each venue's mid against the median mid across venues, per second and product."""
    venue = latest_per_venue(quotes).withColumn("mid", C.mid_price("bid", "ask")).where(F.col("mid").isNotNull())
    grouped = venue.groupBy("quote_time", "product").agg(
        F.array_sort(F.collect_list(F.struct("mid", "market"))).alias("_venues"))
    n = F.size("_venues")
    middle = [F.get("_venues", F.floor((n - odd) / 2).cast("int"))["mid"] for odd in (1, 0)]
    rows = grouped.where(n >= 2).select(
        "quote_time", "product", (0.5 * middle[0] + 0.5 * middle[1]).alias("median_mid"), F.explode("_venues").alias("v"))
    return rows.select("quote_time", "product", "v.market", "v.mid", "median_mid",
                       C.relative_pct("v.mid", "median_mid").alias("deviation_pct"))


def conversion_rates(quotes: DataFrame) -> DataFrame:
    """Per second, the best rate of every ordered currency pair over venues.

    A quote of X-Y with bid and ask above 0 converts X to Y at bid and Y to X at 1 / ask.
    """
    venue = latest_per_venue(quotes)
    parts = F.split(F.col("product"), "-", 2)
    usable = venue.where((F.col("bid") > 0) & (F.col("ask") > 0) & (F.array_size(parts) == 2)).select(
        "quote_time", parts[0].alias("x"), parts[1].alias("y"), "bid", "ask")
    edges = usable.select("quote_time", F.explode(F.array(
        F.struct(F.col("x").alias("src"), F.col("y").alias("dst"), F.col("bid").cast("double").alias("rate")),
        F.struct(F.col("y").alias("src"), F.col("x").alias("dst"),
                 F.try_divide(F.lit(1.0), F.col("ask").cast("double")).alias("rate")),
    )).alias("e")).select("quote_time", "e.*")
    return edges.groupBy("quote_time", "src", "dst").agg(F.max("rate").alias("rate"))


def currency_cycle_arbitrage(quotes: DataFrame, max_length: int | None = None) -> DataFrame:
    """Per second, the most profitable closed loop of conversions and its gain.

    Paths grow by one conversion at a time along the rates that their second
    really has, each from the smallest of its currencies.  Of the paths that start
    and end alike and visit the same currencies only the best goes on, as any
    continuation suits them all.
    """
    work_dir(quotes.sparkSession)
    rates = conversion_rates(quotes).checkpoint()
    paths = rates.where("src < dst").select(
        "quote_time", F.col("src").alias("start"), F.col("dst").alias("end"), F.array("src", "dst").alias("visited"),
        (-F.col("rate")).alias("loss"), F.concat_ws(">", "src", "dst").alias("path"))
    cycles, length = None, 2
    while True:
        back = rates.select("quote_time", F.col("src").alias("end"), F.col("dst").alias("start"), "rate")
        closed = paths.join(back, ["quote_time", "start", "end"]).groupBy("quote_time").agg(
            F.min(F.struct((F.col("loss") * F.col("rate")).alias("loss"), F.concat_ws(">", "path", "start").alias("cycle"))).alias("best"))
        cycles = closed if cycles is None else cycles.unionByName(closed)
        length += 1
        if max_length is not None and length > max_length:
            break
        onward = rates.select("quote_time", F.col("src").alias("end"), "dst", "rate")
        longer = paths.join(onward, ["quote_time", "end"]).where((F.col("dst") > F.col("start")) & ~F.array_contains("visited", F.col("dst")))
        grown = longer.groupBy("quote_time", "start", F.col("dst").alias("end"), F.array_sort(F.array_append("visited", F.col("dst"))).alias("visited")).agg(
            F.min(F.struct((F.col("loss") * F.col("rate")).alias("loss"), F.concat_ws(">", "path", "dst").alias("path"))).alias("best"))
        paths = grown.select("quote_time", "start", "end", "visited", "best.loss", "best.path").checkpoint()
        if paths.isEmpty():
            break
    best = cycles.groupBy("quote_time").agg(F.min("best").alias("best"))
    return best.select("quote_time", (-F.col("best.loss")).alias("best_gain"), F.col("best.cycle").alias("cycle"))


def venue_win_share(winners: DataFrame) -> DataFrame:
    """Per product and venue, seconds won and the share of the product's seconds."""
    won = winners.groupBy("product", "market").agg(F.count(F.lit(1)).alias("seconds_won"))
    total = F.sum("seconds_won").over(Window.partitionBy("product"))
    return won.withColumn("share", (F.col("seconds_won") / total).cast("double"))


# Reference SQL (DuckDB dialect) for the tests.
def _quotes_sql() -> str:
    from venuespread.operators.decode import QUOTES_SQL

    return QUOTES_SQL


_SPREAD = "CASE WHEN ask <> 0 THEN (CAST(bid AS DOUBLE) / CAST(ask AS DOUBLE) - 1) * 100 END"
_MID = "(CAST(bid AS DOUBLE) + CAST(ask AS DOUBLE)) / 2"
_LATEST_DESC = 'log_time DESC, topic DESC, "partition" DESC, "offset" DESC'

# Each venue's latest message per (quote_time, product, market).
VENUE_QUOTES_SQL = f"""
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY quote_time, product, market ORDER BY {_LATEST_DESC}) AS vrn
  FROM ({_quotes_sql()}) q
) WHERE vrn = 1
"""

# Highest bid and lowest ask per second and product, with the venues quoting them.
BEST_BID_BEST_ASK_SQL = f"""
WITH q AS ({_quotes_sql()}),
b AS (SELECT quote_time, product, bid AS best_bid, market AS bid_market FROM (
  SELECT *, row_number() OVER (PARTITION BY quote_time, product ORDER BY bid DESC, {_LATEST_DESC}) AS rn
  FROM q WHERE bid IS NOT NULL) WHERE rn = 1),
a AS (SELECT quote_time, product, ask AS best_ask, market AS ask_market FROM (
  SELECT *, row_number() OVER (PARTITION BY quote_time, product ORDER BY ask ASC, {_LATEST_DESC}) AS rn
  FROM q WHERE ask IS NOT NULL) WHERE rn = 1),
k AS (SELECT DISTINCT quote_time, product FROM q)
SELECT k.quote_time, k.product, best_bid, bid_market, best_ask, ask_market, best_bid > best_ask AS crossed
FROM k LEFT JOIN b USING (quote_time, product) LEFT JOIN a USING (quote_time, product)
"""

# Quoted spread statistics per venue and product.
VENUE_SPREAD_STATS_SQL = f"""
SELECT market, product, count(*) AS quotes, count({_SPREAD}) AS priced,
  count(*) FILTER (WHERE bid > ask) AS crossed, avg({_SPREAD}) AS avg_spread_pct,
  min({_SPREAD}) AS min_spread_pct, max({_SPREAD}) AS max_spread_pct
FROM ({_quotes_sql()}) q GROUP BY market, product
"""


def _recommend_sql() -> str:
    from venuespread.operators.selection import BEST_QUOTE_TIGHTEST_SQL

    return f"""
WITH v AS (
  SELECT date_trunc('hour', quote_time) AS hour, product, market, count(*) AS seconds_won
  FROM ({BEST_QUOTE_TIGHTEST_SQL}) w GROUP BY ALL
),
h AS (SELECT hour, product, sum(seconds_won) AS seconds FROM v GROUP BY ALL)
SELECT hour, product, market, seconds_won, CAST(seconds AS BIGINT) AS seconds,
  CAST(seconds_won AS DOUBLE) / seconds AS share
FROM (SELECT v.*, h.seconds, row_number() OVER (PARTITION BY v.hour, v.product
        ORDER BY seconds_won DESC, market ASC) AS rn FROM v JOIN h USING (hour, product))
WHERE rn = 1
"""


# Per product and hour, the venue most often quoting the tightest spread.
RECOMMEND_VENUE_SQL = _recommend_sql()

# Cross-venue arbitrage: one venue's bid above another venue's ask in the same second.
CROSS_VENUE_ARBITRAGE_SQL = f"""
WITH v AS ({VENUE_QUOTES_SQL})
SELECT b.quote_time, b.product, b.market AS buy_market, s.market AS sell_market, b.ask, s.bid,
  (CAST(s.bid AS DOUBLE) / CAST(b.ask AS DOUBLE) - 1) * 100 AS edge_pct
FROM v b JOIN v s ON b.quote_time = s.quote_time AND b.product = s.product AND b.market <> s.market
WHERE b.ask IS NOT NULL AND s.bid IS NOT NULL AND s.bid > b.ask
"""

# A coin's USD mid against its mid implied through BTC, per venue and second.
TRIANGULAR_PARITY_SQL = f"""
WITH v AS (SELECT quote_time, market, product, {_MID} AS mid FROM ({VENUE_QUOTES_SQL}) x),
c AS (SELECT * FROM (VALUES ('ETH'), ('LTC'), ('BCH')) t(coin))
SELECT u.quote_time, u.market, c.coin, u.mid AS usd_mid, x.mid * b.mid AS implied_mid,
  (u.mid / (x.mid * b.mid) - 1) * 100 AS deviation_pct
FROM c
JOIN v u ON u.product = c.coin || '-USD'
JOIN v x ON x.product = c.coin || '-BTC' AND x.quote_time = u.quote_time AND x.market = u.market
JOIN v b ON b.product = 'BTC-USD' AND b.quote_time = u.quote_time AND b.market = u.market
WHERE u.mid IS NOT NULL AND x.mid IS NOT NULL AND b.mid IS NOT NULL
"""

# One-minute OHLC bars of the mid price per listing.
MID_PRICE_BARS_SQL = f"""
SELECT date_trunc('minute', quote_time) AS minute, market, product,
  arg_min({_MID}, (quote_time, log_time, topic, "partition", "offset")) AS open,
  max({_MID}) AS high, min({_MID}) AS low,
  arg_max({_MID}, (quote_time, log_time, topic, "partition", "offset")) AS close,
  count(*) AS quotes
FROM ({_quotes_sql()}) q WHERE bid IS NOT NULL AND ask IS NOT NULL GROUP BY ALL
"""

# Each venue's mid against the median of the venues' mids.
VENUE_PRICE_DEVIATION_SQL = f"""
WITH v AS (SELECT quote_time, product, market, {_MID} AS mid FROM ({VENUE_QUOTES_SQL}) x WHERE {_MID} IS NOT NULL),
m AS (SELECT quote_time, product, median(mid) AS median_mid, count(*) AS n FROM v GROUP BY ALL)
SELECT v.quote_time, v.product, v.market, v.mid, m.median_mid, (v.mid / m.median_mid - 1) * 100 AS deviation_pct
FROM v JOIN m USING (quote_time, product) WHERE m.n >= 2
"""

# Seconds won per product and venue, and the share of the product's seconds.
def _win_share_sql() -> str:
    from venuespread.operators.selection import STORED_WINNERS_SQL

    return f"""
SELECT product, market, count(*) AS seconds_won,
  CAST(count(*) AS DOUBLE) / sum(count(*)) OVER (PARTITION BY product) AS share
FROM ({STORED_WINNERS_SQL}) w GROUP BY product, market
"""


VENUE_WIN_SHARE_SQL = _win_share_sql()
