"""Learned and statistical views of venue behaviour: forecast of the best venue, spread anomalies.

Both are built from grouped aggregates and equi-joins on (product, second) or
(venue, product, minute), so they scale with the quote log.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from venuespread.functions import columns as C
from venuespread.operators.selection import best_quote

PERIOD_SECONDS = 60  # of quotes that a forecast looks back on

# A quote is flagged when its spread or mid is this many standard deviations from its venue's baseline.
ANOMALY_THRESHOLD = 4.0
BASELINE_MINUTES = 10
BASELINE_QUOTES = 30  # fewer say too little about how much a venue's quotes vary


def usual_venues(winners: DataFrame) -> DataFrame:
    """Per product and period, the venue that won most seconds of all earlier periods; null in the first.

    winners: product, period, market.  Ties go to the venue name last in byte order.
    """
    venues = winners.groupBy("product").agg(F.collect_set("market").alias("venues"))
    every = winners.select("product", "period").distinct().join(venues, "product").select("product", "period", F.explode("venues").alias("market"))
    counts = winners.groupBy("product", "period", "market").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("product", "market").orderBy("period").rowsBetween(Window.unboundedPreceding, -1)
    won = every.join(counts, ["product", "period", "market"], "left").withColumn("won", F.sum(F.coalesce("n", F.lit(0))).over(earlier))
    return won.where("won IS NOT NULL").groupBy("product", "period").agg(F.max_by("market", F.struct("won", "market")).alias("usual_market"))


def forecast_best_venue(quotes: DataFrame, period_seconds: int = PERIOD_SECONDS) -> DataFrame:
    """Predict which venue holds the tightest quote of each second from the quotes of earlier periods alone.

    The prediction is the venue with the smallest mean ask - bid in the period
    before (ties: the name first in byte order), or the usual venue, which won
    most seconds so far, where that period has no quote.  The usual venue stands
    beside it: where a venue's spread says nothing about its next one, no forecast
    beats that guess.  Seconds of a product's first period have no forecast.
    """
    period = F.floor(F.unix_seconds("quote_time") / period_seconds).alias("period")
    winners = best_quote(quotes, "tightest").select("product", "quote_time", "market", period)
    means = quotes.where("bid IS NOT NULL AND ask IS NOT NULL").groupBy("product", period, "market").agg(F.avg(C.signed_spread("bid", "ask")).alias("mean"))
    recent = means.groupBy("product", (F.col("period") + 1).alias("period")).agg(F.min_by("market", F.struct("mean", "market")).alias("recent_market"))
    known = winners.join(usual_venues(winners), ["product", "period"]).join(recent, ["product", "period"], "left")
    predicted = F.coalesce("recent_market", "usual_market")
    return known.select("product", "quote_time", predicted.alias("predicted_market"), "usual_market", F.col("market").alias("actual_market"),
                        (predicted == F.col("market")).alias("hit"), (F.col("usual_market") == F.col("market")).alias("usual_hit"))


def forecast_accuracy(forecasts: DataFrame) -> DataFrame:
    """Per product, the share of seconds that the forecast and the usual venue get right."""
    return forecasts.groupBy("product").agg(
        F.count(F.lit(1)).alias("seconds"), F.avg(F.col("hit").cast("double")).alias("accuracy"),
        F.avg(F.col("usual_hit").cast("double")).alias("usual_accuracy"))


def spread_anomaly_scores(quotes: DataFrame, baseline_minutes: int = BASELINE_MINUTES,
                          threshold: float = ANOMALY_THRESHOLD) -> DataFrame:
    """Score each quote against its venue's behaviour over the preceding minutes.

    Per (venue, product, minute) the count, mean and variance of spread_pct and mid
    are aggregated; the summaries of the ``baseline_minutes`` before a minute are
    merged to its baseline around their common mean, which stays exact when
    prices are large and vary little.  A quote's score is the larger absolute
    z-score of its spread and mid; without a baseline of 30 quotes it is null.
    """
    priced = quotes.select(
        "topic", "partition", "offset", "market", "product", "quote_time",
        C.spread_pct("bid", "ask").alias("spread_pct"), C.mid_price("bid", "ask").alias("mid"),
        F.date_trunc("minute", "quote_time").alias("minute"))
    minutes = priced.groupBy("market", "product", "minute").agg(*[
        F.struct(F.count(c).alias("n"), F.avg(c).alias("mean"), F.var_pop(c).alias("var")).alias(c) for c in ("spread_pct", "mid")])
    w = (Window.partitionBy("market", "product").orderBy(F.unix_seconds("minute"))
         .rangeBetween(-60 * baseline_minutes, -60))
    before = minutes.select("market", "product", "minute", *[F.collect_list(c).over(w).alias(c) for c in ("spread_pct", "mid")])

    def total(parts, of):
        return F.aggregate(F.filter(parts, lambda p: p["n"] > 0), F.lit(0.0), lambda acc, p: acc + of(p))

    for c in ("spread_pct", "mid"):
        before = before.withColumn("n", total(c, lambda p: p["n"])).withColumn("mean", F.try_divide(total(c, lambda p: p["n"] * p["mean"]), "n"))
        squares = total(c, lambda p: p["n"] * (p["var"] + (p["mean"] - F.col("mean")) * (p["mean"] - F.col("mean"))))
        enough = F.col("n") >= BASELINE_QUOTES
        before = before.withColumn(f"mean_{c}", F.when(enough, F.col("mean"))).withColumn(f"std_{c}", F.when(enough, F.sqrt(squares / (F.col("n") - 1))))
    base = before.select("market", "product", "minute", F.col("mean_spread_pct").alias("mean_spread"), F.col("std_spread_pct").alias("std_spread"),
                         "mean_mid", "std_mid")
    scored = priced.join(base, ["market", "product", "minute"], "left")

    def z(x, mean, std):
        return F.when(F.col(std) > 0, F.try_divide(F.abs(F.col(x) - F.col(mean)), F.col(std)))

    score = F.greatest(z("spread_pct", "mean_spread", "std_spread"), z("mid", "mean_mid", "std_mid"))
    return scored.select("topic", "partition", "offset", "market", "product", "quote_time", "spread_pct", "mid",
                         z("spread_pct", "mean_spread", "std_spread").alias("spread_z"),
                         z("mid", "mean_mid", "std_mid").alias("mid_z"), score.alias("score"),
                         F.coalesce(score > threshold, F.lit(False)).alias("anomaly"))


THRESHOLDS = range(2, 11)


def tune_feed_alerts(scores: DataFrame, incidents: DataFrame, thresholds: Sequence[int] = THRESHOLDS) -> DataFrame:
    """What alerts at several thresholds of the anomaly score would have found of recorded incidents, per venue.

    An alert is a quote whose score is above the threshold.  One row per threshold
    and venue with any scored quote: incidents in which a scored quote lies, those
    found by an alert, the mean seconds from an incident's start to its first alert,
    alerts, and alerts outside all incidents.
    """
    # Operators record few incidents, so each quote can carry those of its venue and product.
    listed = incidents.groupBy("market", "product").agg(F.collect_list(F.struct("incident_id", "started_at", "ended_at")).alias("periods"))
    inside = F.filter(F.coalesce("periods", F.array()), lambda p: (F.col("quote_time") >= p["started_at"]) & (p["ended_at"].isNull() | (F.col("quote_time") < p["ended_at"])))
    quotes = scores.where("score IS NOT NULL").join(listed, ["market", "product"], "left").select("market", "quote_time", "score", inside.alias("during"))

    def by_threshold(columns) -> Column:
        return F.explode(F.array(*[F.struct(F.lit(t).alias("threshold"), *columns(t)) for t in thresholds])).alias("at")

    alerts = quotes.groupBy("market").agg(*[
        a for t in thresholds for a in (F.count_if(F.col("score") > t).alias(f"all_{t}"), F.count_if((F.col("score") > t) & (F.size("during") == 0)).alias(f"false_{t}"))])
    alerts = alerts.select("market", by_threshold(lambda t: (F.col(f"all_{t}").alias("alerts"), F.col(f"false_{t}").alias("false_alerts")))).select("market", "at.*")
    seen = quotes.select("market", "quote_time", "score", F.explode("during").alias("incident")).groupBy("market", "incident.incident_id").agg(
        F.min("incident.started_at").alias("started_at"), *[F.min(F.when(F.col("score") > t, F.col("quote_time"))).alias(f"first_{t}") for t in thresholds])
    delays = seen.select("market", by_threshold(lambda t: (((F.unix_micros(f"first_{t}") - F.unix_micros("started_at")) / 1e6).alias("delay"),))).select("market", "at.*")
    found = delays.groupBy("market", "threshold").agg(F.count("*").alias("incidents"), F.count("delay").alias("found"), F.avg("delay").alias("mean_delay_seconds"))
    return alerts.join(found, ["market", "threshold"], "left").select(
        "threshold", "market", F.coalesce("incidents", F.lit(0)).alias("incidents"), F.coalesce("found", F.lit(0)).alias("found"), "mean_delay_seconds", "alerts", "false_alerts")
