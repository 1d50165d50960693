"""Plain-Python decoding of quote-log messages, to check the Spark decoder against."""

from __future__ import annotations

import datetime as dt
import json
import re

import pandas as pd

from tests.feed_reference import price, table

WIRE_TIME = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\+0000")


def count(value):
    if value is None or isinstance(value, (bool, dict, list, float)):
        return None
    try:
        number = int(str(value).strip())
    except ValueError:
        return None
    return number if -2**31 <= number < 2**31 else None


def decode_one(value):
    """(reason, fields) for one message value."""
    if value is None:
        return "null", None
    if len(value) == 0:
        return "empty", None
    try:
        text = bytes(value).decode("utf-8")
        doc = json.loads(text)
    except (UnicodeDecodeError, ValueError):
        return "not_json", None
    if not isinstance(doc, dict):
        return "not_json", None
    market, product, time = doc.get("market"), doc.get("product"), doc.get("time")
    if not all(isinstance(x, str) for x in (market, product, time)):
        return "missing_field", None
    if not WIRE_TIME.fullmatch(time):
        return "bad_time", None
    try:
        quote_time = dt.datetime.strptime(time[:19], "%Y-%m-%dT%H:%M:%S")
    except ValueError:
        return "bad_time", None
    nb, na = count(doc.get("len_bids")), count(doc.get("len_asks"))
    bid = None if nb == 0 else price(doc.get("bids"))
    ask = None if na == 0 else price(doc.get("asks"))
    return None, (market, product, quote_time, bid, ask, nb, na)


def decode_quote(data_dir: str) -> list[tuple]:
    log = table(data_dir, "quote_log").drop_duplicates(["topic", "partition", "offset"])
    rows = []
    for r in log.itertuples(index=False):
        reason, fields = decode_one(r.value)
        log_time = pd.Timestamp(r.timestamp).tz_convert("UTC").tz_localize(None).to_pydatetime()
        rows.append((r.topic, r.partition, r.offset, log_time, reason is None) + (fields or (None,) * 7))
    return rows
