"""Plain-Python versions of the feed jobs, row by row, to check the Spark jobs against.

They read the same Parquet tables with pandas and follow the rules literally;
they are slow and only meant for the small test tables.
"""

from __future__ import annotations

import decimal
import json
import os

import pandas as pd

DEPTH_CHANNEL = "ok_sub_spotusd_btc_usd_depth"
TIME_KEYS = {"Bitstamp": "timestamp", "Cex": "timestamp", "Coinbase": "time"}
EIGHT = decimal.Decimal("0.00000001")
TOO_LARGE = decimal.Decimal(10) ** 10


def table(data_dir: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(os.path.join(data_dir, f"{name}.parquet"))


def messages(data_dir: str) -> list[dict]:
    """Landed messages once per seq, in seq order."""
    df = table(data_dir, "feed_messages").drop_duplicates("seq").sort_values("seq")
    return df.to_dict("records")


def parse(payload):
    if payload is None or payload == "":
        return None
    try:
        return json.loads(payload)
    except ValueError:
        return None


def price(value):
    if value is None or isinstance(value, bool) or isinstance(value, (dict, list)):
        return None
    try:
        d = decimal.Decimal(str(value).strip())
    except decimal.InvalidOperation:
        return None
    if not d.is_finite():
        return None
    d = d.quantize(EIGHT, rounding=decimal.ROUND_HALF_UP)
    return None if abs(d) >= TOO_LARGE else d


def side(levels):
    """(first price, count) of a side; an empty or absent side gives (None, 0)."""
    if not isinstance(levels, list) or not levels:
        return None, 0
    first = levels[0]
    return (price(first[0]) if isinstance(first, list) and first else None), len(levels)


def second(ts):
    return pd.Timestamp(ts).tz_convert("UTC").tz_localize(None).floor("s").to_pydatetime()


def depth_first_on_channel(parsed, channel) -> bool:
    return (isinstance(parsed, list) and len(parsed) > 0 and isinstance(parsed[0], dict)
            and parsed[0].get("channel") == channel)


def has_book(element) -> bool:
    data = element.get("data") if isinstance(element, dict) else None
    return isinstance(data, dict) and isinstance(data.get("bids"), list) and isinstance(data.get("asks"), list)


def snapshot_seqs(msgs) -> set:
    """Per depth session, the seq of its first parsed frame."""
    first = {}
    for m in msgs:
        if m["market"] == "okcoin" and m["channel"] == DEPTH_CHANNEL and m["session_id"] not in first:
            if depth_first_on_channel(parse(m["payload"]), DEPTH_CHANNEL):
                first[m["session_id"]] = m["seq"]
    return set(first.values())


def ingest(data_dir: str) -> list[tuple]:
    listings = {(r["market"], r["symbol"], r["channel"]): r for r in table(data_dir, "listings").to_dict("records")}
    msgs = messages(data_dir)
    snaps = snapshot_seqs(msgs)
    rows = []
    for m in msgs:
        lst = listings.get((m["market"], m["symbol"], m["channel"]))
        if lst is None:
            continue
        p = parse(m["payload"])
        quotes = []
        if lst["feed"] == "book":
            if isinstance(p, dict) and "timestamp" in p:
                (bid, nb), (ask, na) = side(p.get("bids")), side(p.get("asks"))
                quotes.append((0, bid, ask, nb, na))
        elif lst["feed"] == "ticker":
            if isinstance(p, dict) and "time" in p and "best_bid" in p and "best_ask" in p:
                quotes.append((0, price(p["best_bid"]), price(p["best_ask"]), 1, 1))
        elif lst["feed"] == "depth":
            if isinstance(p, list) and m["seq"] not in snaps:
                for i, e in enumerate(p):
                    if isinstance(e, dict) and e.get("channel") == lst["channel"] and has_book(e):
                        (bid, nb), (ask, na) = side(e["data"]["bids"]), side(e["data"]["asks"])
                        quotes.append((i, bid, ask, nb, na))
        for element, bid, ask, nb, na in quotes:
            rows.append((m["seq"], element, m["market"], lst["product"], second(m["received_at"]),
                         bid, ask, nb, na, lst["topic"], lst["msg_key"]))
    return rows


def depth_health(data_dir: str) -> tuple[list[tuple], list[tuple]]:
    """(per-session health rows, per-streak rows) by walking each session in seq order."""
    msgs = [m for m in messages(data_dir) if m["market"] == "okcoin" and m["channel"] == DEPTH_CHANNEL]
    sessions = {}
    for m in msgs:
        sessions.setdefault(m["session_id"], []).append(m)
    health, streaks = [], []
    for sid, frames in sessions.items():
        seen = False
        bad = quotes = streak = max_streak = 0
        trip = None
        run = []
        for m in frames:
            p = parse(m["payload"])
            parsed = depth_first_on_channel(p, DEPTH_CHANNEL)
            if parsed and not seen:
                seen = True
                continue
            if parsed and has_book(p[0]):
                quotes += 1
                streak = 0
                if run:
                    streaks.append((sid, run[0], run[-1], len(run), len(run) >= 11))
                run = []
            else:
                bad += 1
                streak += 1
                run.append(m["seq"])
                max_streak = max(max_streak, streak)
                if streak == 11 and trip is None:
                    trip = m["seq"]
        if run:
            streaks.append((sid, run[0], run[-1], len(run), len(run) >= 11))
        health.append((sid, len(frames), bad, quotes, max_streak, max_streak >= 11, trip))
    return health, streaks


def normalize_order_book(data_dir: str) -> list[tuple]:
    rows = []
    for m in messages(data_dir):
        if m["market"] in ("Bitstamp", "Cex") and m["channel"] == "order_book":
            p = parse(m["payload"])
            if isinstance(p, dict) and "timestamp" in p:
                (bid, nb), (ask, na) = side(p.get("bids")), side(p.get("asks"))
                rows.append((m["seq"], m["market"], m["symbol"].replace("/", "-"), second(m["received_at"]),
                             bid, ask, nb, na))
    return rows


def require_time_key(data_dir: str) -> list[tuple]:
    rows = []
    for m in messages(data_dir):
        key = TIME_KEYS.get(m["market"])
        if key:
            p = parse(m["payload"])
            if isinstance(p, dict) and key in p:
                rows.append((m["seq"], m["market"], p[key] is None))
    return rows


def rebuild_books(data_dir: str) -> list[tuple]:
    """Replay each depth session frame by frame with a dict per side."""
    msgs = [m for m in messages(data_dir) if m["market"] == "okcoin" and m["channel"] == DEPTH_CHANNEL]
    books, rows = {}, []
    for m in msgs:
        p = parse(m["payload"])
        sid = m["session_id"]
        parsed = depth_first_on_channel(p, DEPTH_CHANNEL)
        if sid not in books:
            if not parsed:
                continue
            books[sid] = {"bid": {}, "ask": {}}
        elif not (parsed and has_book(p[0])):
            continue
        frame = {"bid": {}, "ask": {}}
        for e in p:
            if isinstance(e, dict) and e.get("channel") == DEPTH_CHANNEL and has_book(e):
                for side_name, key in (("bid", "bids"), ("ask", "asks")):
                    for lvl in e["data"][key]:
                        px = price(lvl[0]) if isinstance(lvl, list) and lvl else None
                        if px is not None:
                            frame[side_name][px] = price(lvl[1]) if len(lvl) > 1 else None
        # A new ask removes all bids at or above it, then a new bid the older asks at or below it.
        book = books[sid]
        book["bid"] |= frame["bid"]
        new_asks = [px for px, size in frame["ask"].items() if size]
        book["bid"] = {px: size for px, size in book["bid"].items() if size and all(px < a for a in new_asks)}
        new_bids = [px for px in frame["bid"] if px in book["bid"]]
        book["ask"] = {px: size for px, size in book["ask"].items() if all(px > b for b in new_bids)} | frame["ask"]
        book["ask"] = {px: size for px, size in book["ask"].items() if size}
        bids, asks = books[sid]["bid"], books[sid]["ask"]
        rows.append((sid, m["seq"], max(bids) if bids else None, min(asks) if asks else None, len(bids), len(asks)))
    return rows


def book_depth_stats(data_dir: str) -> list[tuple]:
    groups = {}
    for m in messages(data_dir):
        if m["market"] in ("Bitstamp", "Cex") and m["channel"] == "order_book":
            p = parse(m["payload"])
            if not isinstance(p, dict) or not isinstance(p.get("bids"), list) or not isinstance(p.get("asks"), list):
                continue
            bids, asks = p["bids"], p["asks"]
            bp = [x for x in (price(lvl[0]) if isinstance(lvl, list) and lvl else None for lvl in bids) if x is not None]
            ap = [x for x in (price(lvl[0]) if isinstance(lvl, list) and lvl else None for lvl in asks) if x is not None]
            g = groups.setdefault((m["market"], m["symbol"]), [])
            g.append((len(bids), len(asks), any(a < b for a, b in zip(bp, bp[1:])),
                      bool(bp and ap and bp[0] > ap[0])))
    rows = []
    for (market, symbol), g in groups.items():
        rows.append((market, symbol, len(g), sum(x[0] for x in g) / len(g), sum(x[1] for x in g) / len(g),
                     max(max(x[0], x[1]) for x in g), sum(1 for x in g if x[0] == 0 or x[1] == 0),
                     sum(1 for x in g if x[2]), sum(1 for x in g if x[3])))
    return rows


def venue_latency(data_dir: str) -> list[tuple]:
    groups = {}
    for m in messages(data_dir):
        p = parse(m["payload"])
        venue = None
        try:
            if m["market"] == "Bitstamp" and isinstance(p, dict) and p.get("microtimestamp") is not None:
                venue = pd.Timestamp(int(str(p["microtimestamp"])), unit="us", tz="UTC")
            elif m["market"] == "Cex" and isinstance(p, dict) and p.get("timestamp") is not None:
                venue = pd.Timestamp(float(str(p["timestamp"])), unit="s", tz="UTC")
            elif m["market"] == "Coinbase" and isinstance(p, dict) and isinstance(p.get("time"), str):
                venue = pd.Timestamp(p["time"])
            elif (m["market"] == "okcoin" and isinstance(p, list) and p and isinstance(p[0], dict)
                  and isinstance(p[0].get("data"), dict) and p[0]["data"].get("timestamp") is not None):
                venue = pd.Timestamp(int(str(p[0]["data"]["timestamp"])), unit="ms", tz="UTC")
        except (ValueError, TypeError):
            venue = None
        if venue is None:
            continue
        received = pd.Timestamp(m["received_at"]).tz_convert("UTC")
        lat = (received - venue) / pd.Timedelta(microseconds=1) / 1000.0
        minute = received.floor("min").tz_localize(None).to_pydatetime()
        groups.setdefault((m["market"], minute), []).append(lat)
    return [(k[0], k[1], len(v), sum(v) / len(v), max(v)) for k, v in groups.items()]


def _levels(side):
    if not isinstance(side, list):
        return None
    out = []
    for lvl in side:
        if not isinstance(lvl, list):
            return None
        out.append((price(lvl[0]) if lvl else None, price(lvl[1]) if len(lvl) > 1 else None))
    return out


def _epoch_seconds(value):
    if value is None or isinstance(value, bool):
        return None
    try:
        return pd.Timestamp(float(str(value)), unit="s").to_pydatetime()
    except ValueError:
        return None


def scan_order_books(data_dir: str) -> list[tuple]:
    rows = []
    for m in messages(data_dir):
        if m["market"] in ("Bitstamp", "Cex") and m["channel"] == "order_book":
            p = parse(m["payload"])
            ok = isinstance(p, dict)
            received = pd.Timestamp(m["received_at"]).tz_convert("UTC").tz_localize(None).to_pydatetime()
            rows.append((m["seq"], m["session_id"], m["market"], m["symbol"], received, ok,
                         ok and "timestamp" in p, _epoch_seconds(p.get("timestamp")) if ok else None,
                         _levels(p.get("bids")) if ok else None, _levels(p.get("asks")) if ok else None))
    return rows


def _text(value):
    if value is None:
        return None
    return value if isinstance(value, str) else json.dumps(value)


def scan_ticker_feed(data_dir: str) -> list[tuple]:
    rows = []
    for m in messages(data_dir):
        if m["market"] != "Coinbase":
            continue
        p = parse(m["payload"])
        ok = isinstance(p, dict)
        g = p.get if ok else (lambda k: None)
        venue_time = None
        if ok and isinstance(g("time"), str):
            try:
                venue_time = pd.Timestamp(g("time")).tz_convert("UTC").tz_localize(None).to_pydatetime()
            except ValueError:
                venue_time = None
        seq_no = g("sequence")
        received = pd.Timestamp(m["received_at"]).tz_convert("UTC").tz_localize(None).to_pydatetime()
        rows.append((m["seq"], m["session_id"], m["channel"], m["symbol"], received, ok, _text(g("type")),
                     _text(g("product_id")), price(g("best_bid")), price(g("best_ask")), ok and "time" in p,
                     venue_time, int(seq_no) if isinstance(seq_no, int) and not isinstance(seq_no, bool) else None))
    return rows


def scan_depth_feed(data_dir: str) -> list[tuple]:
    rows = []
    for m in messages(data_dir):
        if m["market"] != "okcoin":
            continue
        p = parse(m["payload"])
        received = pd.Timestamp(m["received_at"]).tz_convert("UTC").tz_localize(None).to_pydatetime()
        base = (m["seq"], m["session_id"], received, m["channel"])
        if isinstance(p, list) and p and all(isinstance(e, dict) for e in p):
            for i, e in enumerate(p):
                data = e.get("data")

                def text_levels(side):
                    if not isinstance(data, dict) or not isinstance(data.get(side), list):
                        return None
                    if not all(isinstance(lvl, list) for lvl in data[side]):
                        return None
                    return [[x if isinstance(x, str) else json.dumps(x) for x in lvl] for lvl in data[side]]

                rows.append(base + (i, False, _text(e.get("channel")), text_levels("bids"), text_levels("asks")))
        else:
            rows.append(base + (None, True, None, None, None))
    return rows


def normalize_depth(data_dir: str) -> list[tuple]:
    rows = []
    for m in messages(data_dir):
        if m["market"] == "okcoin" and m["channel"] == DEPTH_CHANNEL:
            p = parse(m["payload"])
            if isinstance(p, list):
                for i, e in enumerate(p):
                    if isinstance(e, dict) and e.get("channel") == DEPTH_CHANNEL and has_book(e):
                        (bid, nb), (ask, na) = side(e["data"]["bids"]), side(e["data"]["asks"])
                        rows.append((m["seq"], i, "BTC-USD", second(m["received_at"]), bid, ask, nb, na))
    return rows


def fill_empty_side(data_dir: str, empty_side: str = "zero") -> list[tuple]:
    fill = decimal.Decimal(0).quantize(EIGHT) if empty_side == "zero" else None
    quotes = [(r[0], 0, r[4], r[5], r[6], r[7]) for r in normalize_order_book(data_dir)]
    quotes += [(r[0], r[1], r[4], r[5], r[6], r[7]) for r in normalize_depth(data_dir)]
    return [(seq, el, fill if nb == 0 else bid, fill if na == 0 else ask, nb, na)
            for seq, el, bid, ask, nb, na in quotes]
