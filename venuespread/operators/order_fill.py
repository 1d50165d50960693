"""Filling an order of a given size at the best average price, on one venue or on all, from recorded depth updates."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from venuespread.functions import columns as C
from venuespread.operators.prefix import next_in_order
from venuespread.sources import feeds as S


def readable_frames(updates: DataFrame) -> DataFrame:
    """Frames whose first element holds both book sides, with the minute of receipt; copies stay."""
    first = F.try_variant_get("_v", F.lit("$[0]"), "variant")
    frames = S.with_parsed_payload(updates).where(S.is_array("_v")).select(
        "seq", "session_id", "market", "product", F.date_trunc("minute", "received_at").alias("minute"),
        C.json_levels(first, "$.data.bids").alias("bids"), C.json_levels(first, "$.data.asks").alias("asks"))
    return frames.where("bids IS NOT NULL AND asks IS NOT NULL")


def books_at_minute_ends(frames: DataFrame) -> DataFrame:
    """(minute, market, product, side, price, size): each venue's whole book after its last frame by seq of every minute.

    A level is live from the frame that sets it to the next one that names it.
    Each session's few closing frames are looked up in that range, so no session
    is replayed in one task.
    """
    closing = frames.groupBy("minute", "market", "product").agg(F.max(F.struct("seq", "session_id")).alias("last"))
    cuts = closing.groupBy("last.session_id").agg(F.collect_list(F.struct("last.seq", "minute", "market", "product")).alias("cuts"))
    sides = frames.select("session_id", "seq", F.explode(F.create_map(F.lit("buy"), "asks", F.lit("sell"), "bids")).alias("side", "levels"))
    levels = sides.select("session_id", "seq", "side", F.posexplode("levels").alias("place", "level")).select(
        "session_id", "seq", "side", "place", C.to_price(F.get("level", 0)).alias("price"), C.to_price(F.get("level", 1)).alias("size"))
    # The last mention within a frame counts; copies of a frame say the same.
    changes = levels.where("price IS NOT NULL").groupBy("session_id", "side", "price", "seq").agg(F.max_by("size", "place").alias("size"))
    live = next_in_order(changes, ["session_id", "side", "price"], "seq", "until").where("size > 0").join(cuts, "session_id")
    inside = F.filter("cuts", lambda cut: (cut["seq"] >= F.col("seq")) & (F.col("until").isNull() | (cut["seq"] < F.col("until"))))
    return live.select("side", "price", "size", F.explode(inside).alias("cut")).select("cut.minute", "cut.market", "cut.product", "side", "price", "size")


def best_venue_for_size(updates: DataFrame, quantity: float = 10) -> DataFrame:
    """Per minute, product and side, the venue that fills `quantity` units at the best average price.

    Buying takes the lowest asks first, selling the highest bids.  A side that
    holds less cannot fill the order; ties go to the first name.
    """
    wanted = F.lit(Decimal(str(quantity))).cast("decimal(18,8)")
    buys = F.col("side") == "buy"
    books = books_at_minute_ends(readable_frames(updates)).withColumn("rank", F.when(buys, F.col("price")).otherwise(-F.col("price")))
    better = Window.partitionBy("minute", "market", "product", "side").orderBy("rank").rowsBetween(Window.unboundedPreceding, -1)
    taken = books.withColumn("before", F.coalesce(F.sum("size").over(better), F.lit(0))).where(F.col("before") < wanted).withColumn(
        "taken", F.least("size", wanted - F.col("before")).cast("decimal(18,8)"))
    fills = taken.groupBy("minute", "market", "product", "side").agg(F.sum("taken").alias("filled"), F.sum(F.col("taken") * F.col("rank")).alias("cost"))
    best = fills.where(F.col("filled") == wanted).groupBy("minute", "product", "side").agg(
        F.min(F.struct("cost", "market")).alias("best"), F.count("*").cast("int").alias("markets"))
    return best.select("minute", "product", "side", "best.market", (F.abs("best.cost").cast("double") / F.lit(float(quantity))).alias("avg_price"), "markets")


def split_order_across_venues(updates: DataFrame, quantity: float = 25) -> DataFrame:
    """Per minute, product and side, how much of an order each venue fills, and its average price, when all venues' levels are taken best first.

    Of equal prices, those of the venue first by name are taken first.  An order
    that all venues together cannot fill gives no rows.
    """
    wanted, order = F.lit(Decimal(str(quantity))).cast("decimal(18,8)"), ["minute", "product", "side"]
    rank = F.when(F.col("side") == "buy", F.col("price")).otherwise(-F.col("price"))
    books = books_at_minute_ends(readable_frames(updates)).withColumn("rank", rank)
    better = Window.partitionBy(*order).orderBy("rank", "market").rowsBetween(Window.unboundedPreceding, -1)
    taken = books.withColumn("before", F.coalesce(F.sum("size").over(better), F.lit(0))).where(F.col("before") < wanted).withColumn(
        "taken", F.least("size", wanted - F.col("before")).cast("decimal(18,8)"))
    fills = taken.groupBy(*order, "market").agg(F.sum("taken").alias("filled"), F.sum(F.col("taken") * F.col("price")).alias("cost"))
    whole = fills.withColumn("in_all", F.sum("filled").over(Window.partitionBy(*order))).where(F.col("in_all") == wanted)
    filled = F.col("filled").cast("double")
    return whole.select(*order, "market", filled.alias("filled"), (F.col("cost").cast("double") / filled).alias("avg_price"))
