"""Venue advice, order fills, reconciliation and reject rates against SQL and plain-Python versions."""

from __future__ import annotations

import datetime as dt
import math
import os
import shutil
from collections import Counter, defaultdict
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from venuespread.operators import decode as D
from venuespread.operators import market_stats as M
from venuespread.operators import models as MD
from venuespread.plans import analytics_jobs, feed_jobs, stream_jobs
from venuespread.sources.tables import read_table

from tests.feed_reference import parse, price, table


def filled(book: dict, side: str, quantity: Decimal):
    """Average price of filling the quantity from a book side, or None."""
    left, cost = quantity, Decimal(0)
    for level in sorted(book, reverse=side == "sell"):
        part = min(left, book[level])
        left, cost = left - part, cost + part * level
    return None if left else cost / quantity


def closing_books(data_dir: str) -> dict:
    """(minute, product, market): the book after the venue's last readable frame of the minute, frame by frame."""
    books, closing = defaultdict(lambda: {"bids": {}, "asks": {}}), {}
    for m in table(data_dir, "depth_updates").drop_duplicates("seq").sort_values("seq").to_dict("records"):
        frame = parse(m["payload"])
        data = frame[0].get("data") if isinstance(frame, list) and frame and isinstance(frame[0], dict) else None
        if not isinstance(data, dict) or not all(isinstance(data.get(s), list) for s in ("bids", "asks")):
            continue
        book = books[m["session_id"]]
        for side in ("bids", "asks"):
            for level in data[side]:
                book[side].pop(price(level[0]), None)
                if price(level[1]):
                    book[side][price(level[0])] = price(level[1])
        closing[m["received_at"].floor("min").tz_localize(None).to_pydatetime(), m["product"], m["market"]] = {s: dict(levels) for s, levels in book.items()}
    return closing


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_split_orders_by_replay(spark, request, which):
    data_dir, expected, offers = request.getfixturevalue(which), {}, defaultdict(list)
    for (minute, product, market), book in closing_books(data_dir).items():
        offers[minute, product, "buy"] += [(p, market, p, size) for p, size in book["asks"].items()]
        offers[minute, product, "sell"] += [(-p, market, p, size) for p, size in book["bids"].items()]
    for key, levels in offers.items():
        left, fills = Decimal(25), defaultdict(lambda: [Decimal(0), Decimal(0)])
        for _, market, at, size in sorted(levels):
            taken = min(left, size)
            if taken:
                fills[market][0] += taken
                fills[market][1] += taken * at
            left -= taken
        if not left:
            expected.update({(*key, market): (float(n), float(cost / n)) for market, (n, cost) in fills.items()})
    found = {tuple(r)[:4]: (r.filled, r.avg_price) for r in analytics_jobs.split_order_across_venues(spark, data_dir).collect()}
    assert found.keys() == expected.keys() and len({k[3] for k in found}) > 1
    assert all(found[k] == pytest.approx(expected[k], rel=1e-12) for k in found)


CHANNEL = "ok_sub_spotusd_btc_usd_trades"
# Made up for the test: one and several trades, ids sent again, numbers, other channels and lists that hold no trade.
TRADES = [f'[{{"channel":"{CHANNEL}","data":[["1","6458.14","0.5","09:07:51","ask"]]}}]', f'[{{"channel":"{CHANNEL}","data":[["1",10,2,"x","bid"],["1","20","0"],["2","0","1"],["3","30.5","1.5"]]}}]',
          f'[{{"channel":"x","data":[["1","1","1"]]}},{{"channel":"{CHANNEL}","data":[["4","7","1"]]}}]', f'[{{"channel":"{CHANNEL}","data":[]}}]', "[", None]


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_traded_volume_message_by_message(spark, request, tmp_path, which):
    source, data_dir, expected = request.getfixturevalue(which), str(tmp_path), defaultdict(lambda: [0, Decimal(0), Decimal(0)])
    feeds = pq.read_table(os.path.join(source, "feed_messages.parquet"))
    okcoin = next(r for r in feeds.to_pylist() if r["market"] == "okcoin")
    rows = [{**okcoin, "seq": -i, "channel": CHANNEL, "payload": p} for i, p in enumerate(TRADES, 1)]
    pq.write_table(pa.concat_tables([feeds, pa.Table.from_pylist(rows + rows[:1], feeds.schema)]), tmp_path / "feed_messages.parquet")
    shutil.copy(os.path.join(source, "listings.parquet"), tmp_path)
    products = {(r["market"], r["symbol"]): r["product"] for r in table(data_dir, "listings").to_dict("records")}
    for m in table(data_dir, "feed_messages").drop_duplicates("seq").to_dict("records"):
        found, trades, product = parse(m["payload"]), [], products.get((m["market"], m["symbol"]))
        if (m["market"], m["channel"]) == ("Coinbase", "ticker") and isinstance(found, dict):
            trades = [(found.get("price"), found.get("last_size"))]
        elif (m["market"], m["channel"]) == ("okcoin", CHANNEL) and isinstance(found, list):
            trades = [(t[1], t[2]) for e in found if e.get("channel") == CHANNEL for t in e["data"]]
        for at, size in trades:
            if product and at is not None and size is not None and price(str(at)) > 0 and price(str(size)) > 0:
                total = expected[m["received_at"].floor("min").tz_localize(None).to_pydatetime(), m["market"], product]
                total[0] += 1
                total[1] += price(str(size))
                total[2] += price(str(size)) * price(str(at))
    found = {tuple(r)[:3]: tuple(r)[3:] for r in analytics_jobs.traded_volume(spark, data_dir).collect()}
    assert found.keys() == expected.keys() and {k[1] for k in found} == {"Coinbase", "okcoin"}
    assert all(found[k] == pytest.approx((n, float(volume), float(value / volume)), rel=1e-9) for k, (n, volume, value) in expected.items())


def test_alert_thresholds_by_going_through_all_quotes(spark, sf_mid):
    quotes = MD.spread_anomaly_scores(D.quotes(read_table(spark, sf_mid, "standby_quote_log"))).where("score IS NOT NULL").collect()
    incidents = read_table(spark, sf_mid, "feed_incidents").collect()
    found = {(r.threshold, r.market): tuple(r)[2:] for r in analytics_jobs.tune_feed_alerts(spark, sf_mid).collect()}
    assert found.keys() == {(t, q.market) for t in range(2, 11) for q in quotes}

    def inside(q, i):
        return (q.market, q.product) == (i.market, i.product) and i.started_at <= q.quote_time and (i.ended_at is None or q.quote_time < i.ended_at)

    for (threshold, market), row in found.items():
        mine = [q for q in quotes if q.market == market]
        alerts = [q for q in mine if q.score > threshold]
        seen = [i for i in incidents if any(inside(q, i) for q in mine)]
        first = [min((q.quote_time for q in alerts if inside(q, i)), default=None) for i in seen]
        delays = [(at - i.started_at).total_seconds() for at, i in zip(first, seen) if at]
        assert row[:2] + row[3:] == (len(seen), len(delays), len(alerts), sum(not any(inside(q, i) for i in incidents) for q in alerts))
        assert row[2] == (pytest.approx(sum(delays) / len(delays)) if delays else None)
    assert sum(row[1] for row in found.values()) > 0


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_best_venue_for_size_by_replay(spark, request, which):
    data_dir, quantity = request.getfixturevalue(which), Decimal(10)
    closing = {key: {"buy": filled(book["asks"], "buy", quantity), "sell": filled(book["bids"], "sell", quantity)} for key, book in closing_books(data_dir).items()}
    expected = defaultdict(list)
    for (minute, product, market), prices in closing.items():
        for side, value in prices.items():
            if value is not None:
                expected[minute, product, side].append((value if side == "buy" else -value, market))
    rows = analytics_jobs.best_venue_for_size(spark, data_dir).collect()
    found = {(r.minute, r.product, r.side): r for r in rows}
    assert found.keys() == expected.keys() and len(rows) == len(expected)
    for key, offers in expected.items():
        value, market = min(offers)
        assert (found[key].market, found[key].markets) == (market, len(offers))
        assert math.isclose(found[key].avg_price, abs(value), rel_tol=1e-12)


def test_ingest_reconciles_and_repeats_without_change(spark, sf_small, tmp_path):
    store = str(tmp_path / "store")
    first = sorted(feed_jobs.reconcile_ingest(spark, sf_small, store).collect())
    assert sorted(feed_jobs.reconcile_ingest(spark, sf_small, store).collect()) == first
    landed = Counter((m["market"], m["symbol"]) for m in table(sf_small, "feed_messages").drop_duplicates("seq").to_dict("records"))
    assert {(r.market, r.symbol): r.landed for r in first} == landed
    assert all(r.lost == r.doubled == 0 and r.landed == r.published + r.quarantined for r in first)
    assert sum(r.quotes for r in first) == feed_jobs.publish_quotes(spark, sf_small).count()


def test_reject_rates_match_the_batch_quarantine(spark, sf_small):
    expected = Counter((r.received_at.replace(second=0, microsecond=0), r.market, r.reason) for r in feed_jobs.feed_rejects(spark, sf_small).collect())
    landed = Counter((m["received_at"].floor("min").tz_localize(None).to_pydatetime(), m["market"])
                     for m in table(sf_small, "feed_messages").drop_duplicates("seq").to_dict("records"))
    rows = stream_jobs.stream_reject_rates(spark, sf_small).collect()
    assert {(r.minute, r.market, r.reason): r.messages for r in rows} == expected
    assert all(r.landed == landed[r.minute, r.market] and math.isclose(r.share, r.messages / r.landed) for r in rows)


QUOTE = "topic string, partition int, offset long, log_time timestamp, market string, product string, quote_time timestamp, bid decimal(18,8), ask decimal(18,8)"


def test_cycles_over_many_currencies(spark):
    """Made-up quotes: every currency trades in USD, and each with the next one."""
    names, at = [f"C{i:02}" for i in range(11)], dt.datetime(2025, 1, 1)
    products = [f"{c}-USD" for c in names] + [f"{a}-{b}" for a, b in zip(names, names[1:])]
    rows = [("asks", 0, i, at, "Cex", p, at, Decimal("1.01") if p[-3:] != "USD" else Decimal(1), Decimal("1.02") if p[-3:] != "USD" else Decimal(1))
            for i, p in enumerate(products)]
    found = M.currency_cycle_arbitrage(spark.createDataFrame(rows, QUOTE)).collect()
    assert len(found) == 1 and found[0].cycle == ">".join([*names, "USD", names[0]]) and math.isclose(found[0].best_gain, 1.01**10)


def test_a_broken_feed_is_flagged(spark):
    """Made-up quotes: a steady venue whose price then loses a digit."""
    at = dt.datetime(2025, 1, 1)
    rows = [("asks", 0, i, at, "Cex", "BTC-USD", at + dt.timedelta(seconds=5 * i), Decimal(60_000 + i % 7) / (10 if i == 110 else 1),
             Decimal(60_010 + i % 5) / (10 if i == 110 else 1)) for i in range(120)]
    scores = {r.offset: r for r in MD.spread_anomaly_scores(spark.createDataFrame(rows, QUOTE)).collect()}
    assert [i for i, r in scores.items() if r.anomaly] == [110]
    assert scores[5].score is None
