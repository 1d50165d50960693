"""Venue forecast and anomaly scores against brute-force pandas versions."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter, defaultdict
from decimal import Decimal

import pandas as pd
import pytest
from pyspark.sql import functions as F

from venuespread.operators import decode as D
from venuespread.operators import models as MD
from venuespread.operators import selection as SEL
from venuespread.sources.tables import read_table


@pytest.fixture(scope="module")
def quotes(spark, sf_mid):
    return D.quotes(read_table(spark, sf_mid, "quote_log"))


def test_forecast_matches_brute_force(spark, quotes):
    got = {(r.product, r.quote_time): (r.predicted_market, r.usual_market, r.actual_market, r.hit, r.usual_hit)
           for r in MD.forecast_best_venue(quotes).collect()}
    winners = sorted(((r.product, r.quote_time, r.market) for r in SEL.best_quote(quotes, "tightest").collect()))
    spreads = defaultdict(lambda: defaultdict(list))
    for r in quotes.where("bid IS NOT NULL AND ask IS NOT NULL").collect():
        spreads[r.product, int(r.quote_time.timestamp()) // 60][r.market].append(r.ask - r.bid)
    expected = {}
    for product, moment, market in winners:
        period = int(moment.timestamp()) // 60
        won = Counter(m for p, t, m in winners if p == product and int(t.timestamp()) // 60 < period)
        if won:
            usual = max((n, m) for m, n in won.items())[1]
            means = [(sum(x) / len(x), m) for m, x in spreads.get((product, period - 1), {}).items()]
            predicted = min(means)[1] if means else usual
            expected[product, moment] = predicted, usual, market, predicted == market, usual == market
    assert got == expected


def test_forecast_follows_venues_that_change(spark):
    """Made-up quotes: two venues take turns of ten minutes at being the tighter one."""
    start = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(m, "A-B", start + dt.timedelta(seconds=s), Decimal(100), Decimal(101 + (s // 600 + i) % 2), start, "t", 0, 2 * s + i)
            for s in range(0, 7200, 5) for i, m in enumerate(("x", "y"))]
    quotes = spark.createDataFrame(rows, "market string, product string, quote_time timestamp, bid decimal(18,8), ask decimal(18,8), "
                                         "log_time timestamp, topic string, partition int, offset bigint").withColumns(
        {"bid_levels": F.lit(1), "ask_levels": F.lit(1)})
    found = MD.forecast_accuracy(MD.forecast_best_venue(quotes)).first()
    assert found.accuracy > 0.85 > 0.7 > found.usual_accuracy
    assert MD.forecast_best_venue(quotes.limit(0)).count() == 0


def test_anomaly_scores_match_brute_force(spark, quotes):
    got = MD.spread_anomaly_scores(quotes).toPandas().set_index(["topic", "partition", "offset"])
    q = quotes.toPandas()
    q["spread"] = [None if (b is None or a is None or a == 0) else (float(b) / float(a) - 1) * 100
                   for b, a in zip(q.bid, q.ask)]
    q["mid"] = [None if (b is None or a is None) else (float(b) + float(a)) / 2 for b, a in zip(q.bid, q.ask)]
    q["minute"] = pd.to_datetime(q["quote_time"]).dt.floor("min")
    checked = 0
    for key, grp in q.groupby(["market", "product"]):
        for r in grp.sample(min(len(grp), 15), random_state=1).itertuples():
            base = grp[(grp.minute >= r.minute - pd.Timedelta(minutes=10)) & (grp.minute < r.minute)]
            s = base["spread"].dropna().astype(float)
            if len(s) >= MD.BASELINE_QUOTES and s.std() > 0 and r.spread is not None and not pd.isna(r.spread):
                expect = abs(r.spread - s.mean()) / s.std()
                actual = got.loc[(r.topic, r.partition, r.offset), "spread_z"]
                assert math.isclose(actual, expect, rel_tol=1e-6, abs_tol=1e-9)
                checked += 1
    assert checked > 20
