"""Dashboard reports over the stored best-quote table.

The dashboard asks for one product and a moment ``as_of``; its lookback keeps
stored rows strictly between ``hi - 50 s`` and ``hi``, where hi is as_of cut to
the second.  Filters name both ``quote_time`` and the ``quote_date`` partition
column, because Spark does not derive a partition filter from a time filter.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venuespread.functions import columns as C
from venuespread.operators.selection import choose_stored

LOOKBACK_SECONDS = 50
REFRESH_SECONDS = 10
DEFAULT_PRODUCT = "BTC-USD"
DEFAULT_AS_OF = "2025-02-17T09:01:00Z"


def as_instant(value) -> dt.datetime:
    """A moment given as ISO text or datetime, as an aware UTC datetime."""
    if isinstance(value, dt.datetime):
        moment = value
    else:
        moment = dt.datetime.fromisoformat(str(value).replace("Z", "+00:00"))
    if moment.tzinfo is None:
        moment = moment.replace(tzinfo=dt.timezone.utc)
    return moment.astimezone(dt.timezone.utc)


def lookback_bounds(as_of, seconds: int = LOOKBACK_SECONDS) -> tuple[dt.datetime, dt.datetime]:
    """(lo, hi): hi is as_of cut to the second, lo is hi minus the lookback."""
    hi = as_instant(as_of).replace(microsecond=0)
    return hi - dt.timedelta(seconds=seconds), hi


def between_exclusive(df: DataFrame, lo, hi, time_col: str = "quote_time",
                      date_col: str | None = "quote_date") -> DataFrame:
    """Rows with lo < time < hi (either bound may be None), plus the matching date-partition filter."""
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (F.col(time_col) > F.lit(lo))
        if date_col:
            cond = cond & (F.col(date_col) >= F.lit(lo.date()))
    if hi is not None:
        cond = cond & (F.col(time_col) < F.lit(hi))
        if date_col:
            cond = cond & (F.col(date_col) <= F.lit(hi.date()))
    return df.where(cond)


def scan_best_quotes(stored: DataFrame, product: str | None = None, lo=None, hi=None) -> DataFrame:
    """Stored rows of one product (None: all) with lo < quote_time < hi, as stored."""
    lo = as_instant(lo) if lo is not None else None
    hi = as_instant(hi) if hi is not None else None
    rows = stored if product is None else stored.where(F.col("product") == F.lit(product))
    return between_exclusive(rows, lo, hi)


def recent_quotes(stored: DataFrame, product: str = DEFAULT_PRODUCT, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The lookback's stored rows of one product, repeats included, all columns unchanged."""
    lo, hi = lookback_bounds(as_of)
    return scan_best_quotes(stored, product, lo, hi)


def spread_series(stored: DataFrame, product: str = DEFAULT_PRODUCT, as_of=DEFAULT_AS_OF) -> DataFrame:
    """One point per stored lookback row: seq, time, venue and percentage spread, as drawn."""
    rows = recent_quotes(stored, product, as_of)
    return rows.select("seq", "quote_time", "market", C.spread_pct("bid", "ask").alias("spread_pct"))


def spread_report(stored: DataFrame, product: str = DEFAULT_PRODUCT, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The best venue of each second of the lookback and its percentage spread."""
    rows = recent_quotes(stored, product, as_of)
    winners = choose_stored(rows, keys=["quote_time"], fields=["market", "bid", "ask"])
    return winners.select("quote_time", "market", C.spread_pct("bid", "ask").alias("spread_pct"))


def second_winners(stored: DataFrame) -> DataFrame:
    """The winner of every stored (quote_time, product), chosen again on read."""
    return choose_stored(stored, keys=["quote_time", "product"], fields=["market", "bid", "ask"])


def serve_view_requests(requests: DataFrame, stored: DataFrame) -> DataFrame:
    """Each request's spread series: the winners of the seconds in its lookback.

    A request is expanded to the 50 second buckets its lookback can touch.  The
    stored table is first cut down to the (product, date, second) buckets some
    request needs (a semi-join that AQE broadcasts when the requests are few, and
    whose date key lets Spark prune date partitions), winners are chosen only
    there, and buckets are equi-joined back to winners: no range join, and no
    skew on a popular product, because the second is part of every key.
    """
    hi = F.date_trunc("second", F.col("requested_at"))
    req = requests.where(F.col("product").isNotNull() & (F.col("product") != "")).select(
        "request_id", "product", hi.alias("_hi"))
    offsets = F.sequence(F.lit(1), F.lit(LOOKBACK_SECONDS))
    buckets = req.select("request_id", "product", "_hi", F.explode(offsets).alias("_back")).select(
        "request_id", "product", "_hi",
        F.timestamp_seconds(F.unix_seconds("_hi") - F.col("_back")).alias("_bucket"))
    buckets = buckets.withColumn("quote_date", F.to_date("_bucket"))
    needed = buckets.select("product", "quote_date", "_bucket").distinct()
    candidates = stored.withColumn("_bucket", F.date_trunc("second", "quote_time")).join(
        needed, ["product", "quote_date", "_bucket"], "left_semi")
    winners = second_winners(candidates).withColumn("_bucket", F.date_trunc("second", "quote_time"))
    joined = buckets.drop("quote_date").join(winners, ["product", "_bucket"])
    in_range = joined.where(
        (F.col("quote_time") > F.col("_hi") - F.expr(f"INTERVAL {LOOKBACK_SECONDS} SECONDS"))
        & (F.col("quote_time") < F.col("_hi")))
    return in_range.select("request_id", "quote_time", "market",
                           C.spread_pct("bid", "ask").alias("spread_pct"))


def rolling_spread_series(stored: DataFrame) -> DataFrame:
    """Every product's 50-second view refreshed every 10 seconds, as a sliding window.

    A window ending at e holds e - 50 s < quote_time < e.  Winners are chosen
    once per second, then each is placed in the windows that contain it; Spark's
    sliding window is closed at its start, so rows at exactly the start are
    removed to keep the lower bound open.
    """
    winners = second_winners(stored)
    windows = winners.select(
        "*", F.window("quote_time", f"{LOOKBACK_SECONDS} seconds", f"{REFRESH_SECONDS} seconds").alias("w"))
    return windows.where(F.col("quote_time") > F.col("w.start")).select(
        F.col("w.end").alias("window_end"), "product", "quote_time", "market",
        C.spread_pct("bid", "ask").alias("spread_pct"))


# Reference SQL (DuckDB dialect) for the tests, with the default product and moment.
_SPREAD_SQL = "CASE WHEN ask <> 0 THEN (CAST(bid AS DOUBLE) / CAST(ask AS DOUBLE) - 1) * 100 END"
_LOOKBACK_SQL = ("product = 'BTC-USD' AND quote_time > TIMESTAMPTZ '2025-02-17 09:00:10+00' "
                 "AND quote_time < TIMESTAMPTZ '2025-02-17 09:01:00+00'")

# The lookback's stored rows.
RECENT_QUOTES_SQL = f"SELECT * FROM batch_winners WHERE {_LOOKBACK_SQL}"

# The lookback's stored rows as chart points.
SPREAD_SERIES_SQL = f"""
SELECT seq, quote_time, market, {_SPREAD_SQL} AS spread_pct FROM batch_winners WHERE {_LOOKBACK_SQL}
"""


def _winners_sql() -> str:
    from venuespread.operators.selection import STORED_WINNERS_SQL

    return STORED_WINNERS_SQL


# The best venue of each second of the lookback.
SPREAD_REPORT_SQL = f"""
SELECT quote_time, market, {_SPREAD_SQL} AS spread_pct FROM ({_winners_sql()}) w WHERE {_LOOKBACK_SQL}
"""

# The spread series of every dashboard request.
SERVE_VIEW_REQUESTS_SQL = f"""
WITH w AS ({_winners_sql()}),
r AS (
  SELECT request_id, product, date_trunc('second', requested_at) AS hi FROM view_requests
  WHERE product IS NOT NULL AND product <> ''
)
SELECT r.request_id, w.quote_time, w.market, {_SPREAD_SQL} AS spread_pct
FROM r JOIN w ON w.product = r.product AND w.quote_time > r.hi - INTERVAL 50 SECOND AND w.quote_time < r.hi
"""

# Every product's 50-second view at each 10-second window end.
ROLLING_SPREAD_SERIES_SQL = f"""
SELECT to_timestamp((floor(epoch(quote_time) / 10) + k) * 10) AS window_end, product, quote_time, market,
  {_SPREAD_SQL} AS spread_pct
FROM ({_winners_sql()}) w, range(1, 6) t(k)
WHERE (floor(epoch(quote_time) / 10) + k) * 10 - 50 < epoch(quote_time)
"""

# All stored rows: no product and no time bounds given.
SCAN_BEST_QUOTES_SQL = "SELECT * FROM batch_winners"
