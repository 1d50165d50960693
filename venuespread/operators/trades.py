"""Trades that venues report in their feeds: Coinbase with each ticker, okcoin in lists of their own."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venuespread.functions import columns as C
from venuespread.sources import feeds as S

TRADES_CHANNEL = "ok_sub_spotusd_btc_usd_trades"


def reported_trades(feeds: DataFrame) -> DataFrame:
    """(received_at, market, symbol, price, size) of every trade with a price and size above 0, each message once."""
    ticker = (F.col("market") == S.TICKER_MARKET) & (F.col("channel") == S.TICKER_CHANNEL)
    listed = (F.col("market") == S.DEPTH_MARKET) & (F.col("channel") == TRADES_CHANNEL)

    def trade(value, price: str, size: str):
        return F.struct(C.json_price(value, price).alias("price"), C.json_price(value, size).alias("size"))

    elements = F.filter(C.json_array("_v"), lambda e: C.json_text(e, "$.channel") == TRADES_CHANNEL)
    in_lists = F.flatten(F.transform(elements, lambda e: F.transform(F.coalesce(C.json_array(e, "$.data"), F.array()), lambda t: trade(t, "$[1]", "$[2]"))))
    trades = F.when(ticker & S.is_object("_v"), F.array(trade("_v", "$.price", "$.last_size"))).when(listed & S.is_array("_v"), in_lists)
    messages = S.with_parsed_payload(feeds.where(ticker | listed)).select("seq", "received_at", "market", "symbol", trades.alias("trades"))
    found = S.distinct_messages(messages).select("received_at", "market", "symbol", F.inline("trades"))
    return found.where("price > 0 AND size > 0")


def traded_volume(feeds: DataFrame, listings: DataFrame) -> DataFrame:
    """Per minute, venue and product: trades, units traded and their average price."""
    products = listings.select("market", "symbol", "product").distinct()
    trades = reported_trades(feeds).join(products, ["market", "symbol"])
    volume = F.sum("size").cast("double")
    value = F.sum(F.col("price").cast("double") * F.col("size").cast("double"))
    return trades.groupBy(F.date_trunc("minute", "received_at").alias("minute"), "market", "product").agg(
        F.count("*").alias("trades"), volume.alias("volume"), (value / volume).alias("avg_price"))
