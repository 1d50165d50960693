"""Rebuild each okcoin depth session's full order book and its true best prices.

A session's snapshot (its first parsed frame) sets the book; every later frame
with a book updates it level by level: a size of 0 removes the price level,
any other size sets it.  The feed does not always say that a level has gone, so
a new price also removes what it crosses: an ask removes the bids at or above
it, a bid the older asks at or below it.  A book is therefore never crossed.

A session is replayed in parts of a fixed number of frames, all parts at once.
A first pass replays each part from an empty book and keeps how it leaves the
levels it touches, with its lowest ask and highest bid.  From these, joins and
windows find the book that each part opens with, and a second pass replays the
parts from there.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from venuespread.config import work_dir
from venuespread.functions import columns as C
from venuespread.operators.prefix import counts_before
from venuespread.operators import venues as V
from venuespread.sources import feeds as S

PART_FRAMES = 4096
PRICE = pa.decimal128(18, 8)
CLOSING = ("session_id bigint, part bigint, is_ask boolean, price decimal(18,8), live boolean, "
           "lowest_ask decimal(18,8), highest_bid decimal(18,8)")
BOOK = ("session_id bigint, seq bigint, received_at timestamp, best_bid decimal(18,8), best_ask decimal(18,8), "
        "bid_levels bigint, ask_levels bigint")


def applied_frames(feeds: DataFrame) -> DataFrame:
    """Depth frames that change the book: the snapshot and later frames with a book, once each."""
    frames = feeds.where((F.col("market") == S.DEPTH_MARKET) & (F.col("channel") == S.DEPTH_CHANNEL))
    parsed = S.with_parsed_payload(frames)
    elems = F.filter(C.json_array("_v"), lambda e: (C.json_text(e, "$.channel") == S.DEPTH_CHANNEL)
                     & C.json_levels(e, "$.data.bids").isNotNull() & C.json_levels(e, "$.data.asks").isNotNull())
    staged = S.distinct_messages(parsed.select(
        "session_id", "seq", "received_at",
        V.frame_is_parsed("_v", F.lit(S.DEPTH_CHANNEL)).alias("parsed"),
        V.frame_has_book("_v").alias("has_book"),
        F.transform(elems, lambda e: F.struct(
            S.typed_levels(e, "$.data.bids").alias("bids"), S.typed_levels(e, "$.data.asks").alias("asks"))
        ).alias("elements")))
    snaps = V.session_snapshots(staged)
    marked = staged.join(snaps, "session_id").where(F.col("seq") >= F.col("snapshot_seq"))
    return marked.where(F.col("parsed") & ((F.col("seq") == F.col("snapshot_seq")) | F.col("has_book"))).drop(
        "parsed", "has_book", "snapshot_seq")


def numbered_parts(frames: DataFrame, part_frames: int) -> DataFrame:
    """Frames with their session's part and their levels in order: side, price and whether the level is set."""
    def levels(side: str, is_ask: bool):
        return lambda e: F.transform(F.filter(e[side], lambda x: x["price"].isNotNull()), lambda x: F.struct(
            F.lit(is_ask).alias("is_ask"), x["price"].alias("price"), (F.coalesce(x["size"], F.lit(0)) != 0).alias("live")))

    both = F.concat(F.flatten(F.transform("elements", levels("bids", False))), F.flatten(F.transform("elements", levels("asks", True))))
    counted = counts_before(frames.select("session_id", "seq", "received_at", both.alias("levels"), F.lit(True).alias("frame")),
                            "session_id", "seq", ["frame"])
    return counted.select("session_id", F.floor(F.col("frame_before") / part_frames).alias("part"), "seq", "received_at", "levels")


class Book:
    """The live prices of both sides, in ascending order."""

    def __init__(self, bids=(), asks=()):
        self.bids, self.asks = sorted(bids), sorted(asks)

    def apply(self, levels: list[dict]) -> tuple:
        """Apply one frame; returns its lowest ask, its highest bid and the levels it mentions."""
        mentioned = {(x["is_ask"], x["price"]): x["live"] for x in levels}  # the last mention of a price wins
        ask = min((p for (is_ask, p), live in mentioned.items() if is_ask and live), default=None)
        bid = max((p for (is_ask, p), live in mentioned.items() if not is_ask and live and (ask is None or p < ask)), default=None)
        if ask is not None:
            del self.bids[bisect_left(self.bids, ask):]
        if bid is not None:
            del self.asks[:bisect_right(self.asks, bid)]
        for (is_ask, price), live in mentioned.items():
            side = self.asks if is_ask else self.bids
            at = bisect_left(side, price)
            there = at < len(side) and side[at] == price
            if there and not live:
                del side[at]
            elif live and not there and (is_ask or ask is None or price < ask):
                side.insert(at, price)
        return ask, bid, mentioned.keys()


def closing_levels(frames: pa.Table) -> pa.Table:
    """How one part leaves every level it touches, and the part's lowest ask and highest bid."""
    book, touched, lowest, highest = Book(), set(), [], []
    for levels in frames.sort_by("seq")["levels"]:
        ask, bid, mentioned = book.apply(levels.as_py())
        touched |= mentioned
        lowest += [ask] if ask is not None else []
        highest += [bid] if bid is not None else []
    live = {(False, p) for p in book.bids} | {(True, p) for p in book.asks}
    rows, n = list(touched), len(touched)
    return pa.table({
        "session_id": pa.array([frames["session_id"][0].as_py()] * n, pa.int64()), "part": pa.array([frames["part"][0].as_py()] * n, pa.int64()),
        "is_ask": pa.array([r[0] for r in rows], pa.bool_()), "price": pa.array([r[1] for r in rows], PRICE),
        "live": pa.array([r in live for r in rows], pa.bool_()),
        "lowest_ask": pa.array([min(lowest, default=None)] * n, PRICE), "highest_bid": pa.array([max(highest, default=None)] * n, PRICE)})


def opening_levels(closing: DataFrame, frames: DataFrame) -> DataFrame:
    """The live levels (session_id, part, is_ask, price) that each part after a session's first opens with.

    A level lives on through the parts behind the one that set it, up to the next
    that touches it, unless a part between them crosses it.
    """
    level = Window.partitionBy("session_id", "is_ask", "price").orderBy("part")
    last = frames.groupBy("session_id").agg(F.max("part").alias("last"))
    held = closing.withColumn("until", F.lead("part").over(level)).where("live").join(last, "session_id").where("part < last")
    later = held.select("session_id", "is_ask", "price", F.col("part").alias("set_in"),
                        F.explode(F.sequence(F.col("part") + 1, F.coalesce("until", "last"))).alias("part"))
    limits = closing.groupBy("session_id", "part").agg(F.min("lowest_ask").alias("lowest_ask"), F.max("highest_bid").alias("highest_bid"))
    crossed = F.coalesce(F.when(F.col("is_ask"), F.col("highest_bid") >= F.col("price")).otherwise(F.col("lowest_ask") <= F.col("price")), F.lit(False))
    earlier = Window.partitionBy("session_id", "is_ask", "price", "set_in").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    passed = later.join(limits, ["session_id", "part"], "left").withColumn("gone", F.coalesce(F.max(crossed).over(earlier), F.lit(False)))
    return passed.where("NOT gone").select("session_id", "part", "is_ask", "price")


def replay_part(frames: pa.Table, opening: pa.Table) -> pa.Table:
    """The best prices and level counts after every frame of one part."""
    held = list(zip(opening["is_ask"].to_pylist(), opening["price"].to_pylist()))
    book, rows = Book([p for is_ask, p in held if not is_ask], [p for is_ask, p in held if is_ask]), []
    frames = frames.sort_by("seq")
    for levels in frames["levels"]:
        book.apply(levels.as_py())
        rows.append((book.bids[-1] if book.bids else None, book.asks[0] if book.asks else None, len(book.bids), len(book.asks)))
    bids, asks, n_bids, n_asks = zip(*rows) if rows else ((),) * 4
    return pa.table({
        "session_id": frames["session_id"], "seq": frames["seq"], "received_at": frames["received_at"],
        "best_bid": pa.array(bids, PRICE), "best_ask": pa.array(asks, PRICE),
        "bid_levels": pa.array(n_bids, pa.int64()), "ask_levels": pa.array(n_asks, pa.int64())})


def rebuild_depth_book(feeds: DataFrame, part_frames: int = PART_FRAMES) -> DataFrame:
    """After every applied frame of every session: best bid, best ask and live level counts."""
    work_dir(feeds.sparkSession)
    frames = numbered_parts(applied_frames(feeds), part_frames).checkpoint()
    closing = frames.groupBy("session_id", "part").applyInArrow(closing_levels, CLOSING)
    opening = opening_levels(closing.checkpoint(), frames)
    return frames.groupBy("session_id", "part").cogroup(opening.groupBy("session_id", "part")).applyInArrow(replay_part, BOOK)
