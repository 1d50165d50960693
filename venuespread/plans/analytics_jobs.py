"""Analytics jobs over the quote log, the stored best quotes and dashboard requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from venuespread.config import prepare_session
from venuespread.operators import compaction as CP
from venuespread.operators import decode as D
from venuespread.operators import feed_quality as FQ
from venuespread.operators import market_stats as M
from venuespread.operators import models
from venuespread.operators import order_fill as OF
from venuespread.operators import selection as SEL
from venuespread.operators import sketches as SK
from venuespread.operators import trades
from venuespread.operators import venue_advice as VA
from venuespread.sources.tables import read_table


def _quotes(spark: SparkSession, data_dir: str, distinct: bool = True) -> DataFrame:
    prepare_session(spark)
    return D.quotes(read_table(spark, data_dir, "quote_log"), distinct=distinct)


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare_session(spark)
    return read_table(spark, data_dir, "view_requests")


def best_bid_best_ask(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per second and product, where to sell (highest bid) and where to buy (lowest ask)."""
    return M.best_bid_best_ask(_quotes(spark, data_dir, distinct=False))


def venue_spread_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per venue and product, quoted spread statistics."""
    return M.venue_spread_stats(_quotes(spark, data_dir))


def recommend_venue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product and hour, the venue that most often quoted the tightest spread."""
    winners = SEL.best_quote(_quotes(spark, data_dir, distinct=False), "tightest")
    return M.recommend_venue(winners)


def cross_venue_arbitrage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seconds where one venue's bid exceeds another venue's ask."""
    return M.cross_venue_arbitrage(_quotes(spark, data_dir, distinct=False))


def triangular_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per venue and second, each coin's USD price against its price implied through BTC."""
    return M.triangular_parity(_quotes(spark, data_dir, distinct=False))


def mid_price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-minute OHLC bars of each listing's mid price."""
    return M.mid_price_bars(_quotes(spark, data_dir))


def venue_price_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each venue's mid against the median mid across venues."""
    return M.venue_price_deviation(_quotes(spark, data_dir, distinct=False))


def currency_cycle_arbitrage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per second, the most profitable loop of currency conversions across venues."""
    return M.currency_cycle_arbitrage(_quotes(spark, data_dir, distinct=False))


def backtest_venue_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much better the venue advised from the minute before was than the others."""
    return VA.backtest_venue_advice(_quotes(spark, data_dir, distinct=False))


def venue_lead_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which venue's prices move first: correlations of price changes some seconds apart."""
    return VA.venue_lead_lag(_quotes(spark, data_dir, distinct=False))


def best_venue_for_size(spark: SparkSession, data_dir: str, quantity: float = 10) -> DataFrame:
    """Per minute and product, the venue that fills an order of this size at the best average price."""
    prepare_session(spark)
    return OF.best_venue_for_size(read_table(spark, data_dir, "depth_updates"), quantity)


def split_order_across_venues(spark: SparkSession, data_dir: str, quantity: float = 25) -> DataFrame:
    """Per minute and product, how an order too large for one venue is filled best on all of them."""
    prepare_session(spark)
    return OF.split_order_across_venues(read_table(spark, data_dir, "depth_updates"), quantity)


def advise_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every dashboard request, the venue to buy on and the venue to sell on at that moment."""
    return VA.advise_requests(_requests(spark, data_dir), _quotes(spark, data_dir, distinct=False))


def traded_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trades, units traded and their average price per minute, venue and product."""
    prepare_session(spark)
    return trades.traded_volume(read_table(spark, data_dir, "feed_messages"), read_table(spark, data_dir, "listings"))


def tune_feed_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """What alerts on the standby collectors' quotes would have found of the recorded incidents, by threshold and venue."""
    prepare_session(spark)
    scores = models.spread_anomaly_scores(D.quotes(read_table(spark, data_dir, "standby_quote_log")))
    return models.tune_feed_alerts(scores, read_table(spark, data_dir, "feed_incidents"))


def listing_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per venue and product, how continuously it was quoted."""
    return FQ.listing_coverage(_quotes(spark, data_dir, distinct=False))


def feed_gaps(spark: SparkSession, data_dir: str, min_gap_seconds: int = 30) -> DataFrame:
    """Every silence longer than the threshold in a venue's quotes of a product."""
    return FQ.feed_gaps(_quotes(spark, data_dir, distinct=False), min_gap_seconds)


def approx_spread_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per venue and product, estimated spread percentiles with a bounded rank error."""
    return SK.approx_spread_quantiles(_quotes(spark, data_dir))


def approx_active_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per venue and product, quotes and an estimate of distinct seconds quoted."""
    return SK.approx_active_seconds(_quotes(spark, data_dir))


def sample_quotes_per_venue(spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A reproducible random sample of decoded quotes from every venue."""
    prepare_session(spark)
    decoded = D.decode_messages(read_table(spark, data_dir, "quote_log"))
    sampled = SK.sample_quotes(decoded.where("ok"), fraction, seed)
    return D.distinct_messages(sampled).select("topic", "partition", "offset", "market", "product",
                                               "quote_time", "bid", "ask")


def request_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests and distinct browser sessions per minute and product."""
    return SK.request_load(_requests(spark, data_dir))


def approx_distinct_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests and estimated distinct browser sessions per hour and product."""
    return SK.approx_distinct_clients(_requests(spark, data_dir))


def _stored(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare_session(spark)
    return read_table(spark, data_dir, "batch_winners")


def compact_best_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored table rewritten to one winner per second and product."""
    return CP.compact_best_quotes(_stored(spark, data_dir))


def venue_win_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product and venue, the seconds it held the stored best quote and its share."""
    return M.venue_win_share(CP.compact_best_quotes(_stored(spark, data_dir)))


def forecast_best_venue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecasts of which venue holds the tightest quote of each second, beside the usual venue and the real one."""
    return models.forecast_best_venue(_quotes(spark, data_dir))


def spread_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every quote scored against its venue's recent spread and price behaviour."""
    return models.spread_anomaly_scores(_quotes(spark, data_dir))
