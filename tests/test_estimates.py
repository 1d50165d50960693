"""Sketch-based and sampled jobs held to their stated error bounds; arbitrage loops by brute force."""

from __future__ import annotations

import itertools
import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from venuespread.operators import decode as D
from venuespread.operators import market_stats as M
from venuespread.plans import analytics_jobs
from venuespread.sources.tables import read_table


@pytest.fixture(params=["sf_mid", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def within(approx, exact):
    if exact < 50:
        return exact - 1 <= approx <= exact + 1
    return abs(approx - exact) <= 0.02 * exact


def test_approx_distinct_clients(spark, data_dir):
    got = analytics_jobs.approx_distinct_clients(spark, data_dir)
    req = read_table(spark, data_dir, "view_requests")
    exact = req.groupBy(F.date_trunc("hour", "requested_at").alias("hour"), "product").agg(
        F.countDistinct("client_id").alias("exact"), F.count(F.lit(1)).alias("n"))
    g = {(r.hour, r.product): r for r in got.collect()}
    e = {(r.hour, r.product): r for r in exact.collect()}
    assert g.keys() == e.keys()
    for k in g:
        assert g[k].requests == e[k].n
        assert within(g[k].approx_clients, e[k].exact)


def test_approx_active_seconds(spark, data_dir):
    got = {(r.market, r.product): r for r in analytics_jobs.approx_active_seconds(spark, data_dir).collect()}
    q = D.quotes(read_table(spark, data_dir, "quote_log"))
    exact = {(r.market, r.product): r for r in q.groupBy("market", "product").agg(
        F.count(F.lit(1)).alias("quotes"), F.countDistinct("quote_time").alias("secs")).collect()}
    assert got.keys() == exact.keys()
    for k, r in got.items():
        assert r.quotes == exact[k].quotes
        assert within(r.approx_seconds, exact[k].secs)


def test_approx_spread_quantiles_rank_error(spark, data_dir):
    got = analytics_jobs.approx_spread_quantiles(spark, data_dir).collect()
    q = D.quotes(read_table(spark, data_dir, "quote_log")).select(
        "market", "product", ((F.col("bid").cast("double") / F.col("ask").cast("double") - 1) * 100).alias("s"),
        "ask").where(F.col("s").isNotNull() & (F.col("ask") != 0)).toPandas()
    for r in got:
        values = sorted(q[(q["market"] == r.market) & (q["product"] == r["product"])]["s"])
        n = len(values)
        assert r.n == n
        for pct, est in ((50, r.p50), (90, r.p90), (99, r.p99)):
            target = math.ceil(pct / 100 * n)
            ranks = [i + 1 for i, v in enumerate(values) if math.isclose(v, est, rel_tol=1e-12, abs_tol=1e-15)]
            assert ranks, (r.market, pct)
            assert min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9


def test_sample_is_reproducible_and_bounded(spark, data_dir):
    a = analytics_jobs.sample_quotes_per_venue(spark, data_dir, fraction=0.2, seed=7)
    b = analytics_jobs.sample_quotes_per_venue(spark, data_dir, fraction=0.2, seed=7)
    key = ["topic", "partition", "offset"]
    rows_a = sorted(tuple(r) for r in a.collect())
    assert rows_a == sorted(tuple(r) for r in b.collect())
    assert a.groupBy(*key).count().where("count > 1").count() == 0
    decoded = D.decode_quote(read_table(spark, data_dir, "quote_log")).where("ok")
    joined = a.join(decoded.select(*key, F.col("market").alias("m2"), F.col("bid").alias("b2")), key)
    assert joined.count() == a.count()
    assert joined.where(~F.col("market").eqNullSafe(F.col("m2")) | ~F.col("bid").eqNullSafe(F.col("b2"))).count() == 0
    counts = {r.market: r["count"] for r in decoded.groupBy("market").count().collect()}
    kept = {r.market: r["count"] for r in a.groupBy("market").count().collect()}
    for market, n in counts.items():
        assert abs(kept.get(market, 0) - n * 0.2) <= 4 * math.sqrt(n * 0.2) + 1


def test_currency_cycles_by_brute_force(spark, sf_mid):
    q = D.quotes(read_table(spark, sf_mid, "quote_log"))
    got = {r.quote_time: r for r in M.currency_cycle_arbitrage(q).collect()}
    rates = M.conversion_rates(q).toPandas()
    checked = 0
    for t, grp in rates.groupby("quote_time"):
        edge = {(r.src, r.dst): r.rate for r in grp.itertuples()}
        nodes = sorted({a for a, _ in edge} | {b for _, b in edge})
        best = None
        for k in range(2, len(nodes) + 1):
            for perm in itertools.permutations(nodes, k):
                if perm[0] != min(perm):
                    continue
                hops = list(zip(perm, perm[1:] + perm[:1]))
                if all(h in edge for h in hops):
                    gain = math.prod(edge[h] for h in hops)
                    best = gain if best is None else max(best, gain)
        t = pd.Timestamp(t).to_pydatetime()
        if best is None:
            assert t not in got
            continue
        assert math.isclose(got[t].best_gain, best, rel_tol=1e-12)
        cyc = got[t].cycle.split(">")
        assert cyc[0] == cyc[-1] and len(set(cyc[:-1])) == len(cyc) - 1
        assert math.isclose(math.prod(edge[(a, b)] for a, b in zip(cyc, cyc[1:])), best, rel_tol=1e-12)
        checked += 1
    assert checked > 50
