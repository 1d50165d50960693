"""Approximate statistics and reproducible samples, for audits and service sizing.

Sketches (HyperLogLog++ for distinct counts, Greenwald-Khanna for quantiles)
are mergeable aggregate buffers: they are built on the map side and merged
after the shuffle, so memory per group is fixed however large the group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venuespread.functions import columns as C

# Relative standard deviation of the distinct-count sketch; 2% is four of them.
DISTINCT_RSD = 0.005
# Quantile sketch accuracy: the rank error is at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def request_load(requests: DataFrame) -> DataFrame:
    """Requests and distinct browser sessions per minute and product, exactly."""
    return requests.groupBy(F.date_trunc("minute", "requested_at").alias("minute"), "product").agg(
        F.count(F.lit(1)).alias("requests"), F.countDistinct("client_id").alias("clients"))


def approx_distinct_clients(requests: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Requests per hour and product, with the distinct browser sessions estimated."""
    return requests.groupBy(F.date_trunc("hour", "requested_at").alias("hour"), "product").agg(
        F.count(F.lit(1)).alias("requests"),
        F.approx_count_distinct("client_id", rsd).alias("approx_clients"))


def approx_active_seconds(quotes: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per venue and product: exact quote count and estimated distinct seconds quoted."""
    return quotes.groupBy("market", "product").agg(
        F.count(F.lit(1)).alias("quotes"),
        F.approx_count_distinct("quote_time", rsd).alias("approx_seconds"))


def approx_spread_quantiles(quotes: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per venue and product: defined spreads n, and estimated 50th, 90th and 99th percentiles."""
    spreads = quotes.select("market", "product", C.spread_pct("bid", "ask").alias("s")).where(
        F.col("s").isNotNull())
    q = F.percentile_approx("s", [0.5, 0.9, 0.99], accuracy)
    out = spreads.groupBy("market", "product").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return out.select("market", "product", "n", F.col("_q")[0].alias("p50"),
                      F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def sample_fraction_key(seed: int, *cols) -> object:
    """A uniform number in [0, 1) from a hash of the row's identity and the seed.

    Unlike ``rand(seed)`` it does not depend on how the input is partitioned, so
    the same seed and input give the same sample on any cluster.
    """
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])
    return F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)


def sample_quotes(quotes: DataFrame, fraction: float = 0.01, seed: int = 42,
                  identity=("topic", "partition", "offset")) -> DataFrame:
    """Each quote kept independently with probability ``fraction``, reproducibly."""
    return quotes.where(sample_fraction_key(seed, *identity) < F.lit(fraction))


# Reference SQL (DuckDB dialect): exact requests and distinct sessions per minute and product.
REQUEST_LOAD_SQL = """
SELECT date_trunc('minute', requested_at) AS minute, product, count(*) AS requests,
  count(DISTINCT client_id) AS clients
FROM view_requests GROUP BY ALL
"""
