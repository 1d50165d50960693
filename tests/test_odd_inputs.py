"""Every job runs over tables with made-up hostile rows appended, without raising."""

from __future__ import annotations

import datetime as dt
import inspect
import os
import shutil
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from venuespread.plans import analytics_jobs, feed_jobs, quote_jobs, store_jobs, stream_jobs

T = dt.datetime(2025, 2, 17, 9, 0, 30, tzinfo=dt.timezone.utc)

# Made-up payloads for the test: extreme numbers, wrong types, deep nesting and broken text.
ODD_PAYLOADS = [
    ("Bitstamp", "order_book", "BTC/USD", '{"timestamp": "1e400", "microtimestamp": "99999999999999999999", '
                                          '"bids": [["1e30", "x"]], "asks": [[null, 1], []]}'),
    ("Cex", "order_book", "BTC/USD", '{"timestamp": -1e18, "bids": "none", "asks": [["0", "0"]]}'),
    ("Cex", "order_book", "ETH/USD", '{"timestamp": true, "bids": [[1, 2, 3, 4]], "asks": [[{"p": 1}]]}'),
    ("Coinbase", "ticker", "BTC-USD", '{"type": 5, "time": "not a time", "product_id": null, '
                                      '"best_bid": "0", "best_ask": "0", "sequence": "12x"}'),
    ("Coinbase", "ticker", "BTC-USD", '{"time": "2025-02-17T09:00:30Z", "best_bid": {"a": 1}, "best_ask": []}'),
    ("okcoin", "ok_sub_spotusd_btc_usd_depth", "btc_usd",
     '[{"channel": "ok_sub_spotusd_btc_usd_depth", "data": {"bids": [["0", "0"]], "asks": [["-5", "1"]], '
     '"timestamp": 1e300}}]'),
    ("okcoin", "ok_sub_spotusd_btc_usd_depth", "btc_usd", '[[], {}, 7]'),
    ("okcoin", "ok_sub_spotusd_btc_usd_depth", "btc_usd", '[' * 50 + ']' * 50),
    ("okcoin", "ok_sub_spotusd_btc_usd_trades", "btc_usd", '[{"channel": "x", "data": [[1, 2]]}]'),
    ("Nowhere", "order_book", "BTC/USD", '{"timestamp": 1}'),
]

ODD_VALUES = [
    b'{"bids": 0, "len_bids": 1, "asks": 0, "len_asks": 1, "product": "BTC-USD", '
    b'"time": "2025-02-17T09:00:30+0000", "market": "Cex"}',
    b'{"bids": 1e30, "len_bids": "99999999999", "asks": -1, "len_asks": 1, "product": "ETH-BTC", '
    b'"time": "2025-02-17T09:00:30+0000", "market": "Zero"}',
    b'{"bids": "5", "asks": "0.000000001", "product": "X", "time": "2025-02-17T09:00:30+0000", "market": "M"}',
    b'{"bids": null, "asks": null, "product": "BTC-USD", "time": "9999-12-31T23:59:59+0000", "market": "Cex"}',
    b"\xc3\x28",
]


@pytest.fixture(scope="module")
def hostile_dir(sf_small):
    folder = tempfile.mkdtemp(prefix="hostile-")
    for name in ("listings", "batch_winners", "view_requests", "feed_incidents"):
        shutil.copy(os.path.join(sf_small, f"{name}.parquet"), folder)
    feeds = pq.read_table(os.path.join(sf_small, "feed_messages.parquet"))
    top = max(feeds.column("seq").to_pylist()) + 1
    extra = pa.table({
        "seq": pa.array([top + i for i in range(len(ODD_PAYLOADS))], pa.int64()),
        "market": [m for m, _, _, _ in ODD_PAYLOADS],
        "session_id": pa.array([999_999] * len(ODD_PAYLOADS), pa.int64()),
        "channel": [c for _, c, _, _ in ODD_PAYLOADS],
        "symbol": [s for _, _, s, _ in ODD_PAYLOADS],
        "received_at": pa.array([T] * len(ODD_PAYLOADS), feeds.schema.field("received_at").type),
        "payload": [p for _, _, _, p in ODD_PAYLOADS],
    }).cast(feeds.schema)
    pq.write_table(pa.concat_tables([feeds, extra]), os.path.join(folder, "feed_messages.parquet"))
    updates = pq.read_table(os.path.join(sf_small, "depth_updates.parquet"))
    odd = updates.slice(0, 1).to_pylist()[0]
    frames = [p for m, _, _, p in ODD_PAYLOADS if m == "okcoin"] + [None, "", "[{"]
    top = max(updates.column("seq").to_pylist()) + 1
    extra = pa.Table.from_pylist([{**odd, "seq": top + i, "payload": p} for i, p in enumerate(frames)], updates.schema)
    pq.write_table(pa.concat_tables([updates, extra]), os.path.join(folder, "depth_updates.parquet"))
    rows = pa.table({
        "key": pa.array([b"k"] * len(ODD_VALUES), pa.binary()),
        "value": pa.array(ODD_VALUES, pa.binary()),
        "topic": ["asks"] * len(ODD_VALUES),
        "partition": pa.array([9] * len(ODD_VALUES), pa.int32()),
        "offset": pa.array(range(len(ODD_VALUES)), pa.int64()),
        "timestamp": pa.array([T] * len(ODD_VALUES), pa.timestamp("us", "UTC")),
    })
    for name in ("quote_log", "standby_quote_log"):
        log = pq.read_table(os.path.join(sf_small, f"{name}.parquet"))
        pq.write_table(pa.concat_tables([log, rows.cast(log.schema)]), os.path.join(folder, f"{name}.parquet"))
    return folder


def _jobs():
    for module in (quote_jobs, store_jobs, feed_jobs, analytics_jobs, stream_jobs):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if not name.startswith("_") and fn.__module__ == module.__name__:
                yield f"{module.__name__.rsplit('.', 1)[-1]}.{name}", fn


JOBS = sorted(_jobs())


@pytest.mark.parametrize("name,job", JOBS, ids=[n for n, _ in JOBS])
def test_job_runs_on_hostile_rows(spark, hostile_dir, name, job):
    df = job(spark, hostile_dir)
    df.write.format("noop").mode("overwrite").save()
