"""Physical plans: one shuffle per choice, filters at the scan, no Python in batch jobs."""

from __future__ import annotations

import inspect
import re

import pytest

from venuespread.plans import analytics_jobs, feed_jobs, quote_jobs, store_jobs


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def formatted(df) -> str:
    return df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))


def test_best_quote_shuffles_once_on_its_key(spark, sf_mid):
    text = formatted(quote_jobs.best_quote(spark, sf_mid))
    hashed = re.findall(r"hashpartitioning\(([^)]*)\)", text)
    assert len(hashed) == 1 and "quote_time" in hashed[0] and "product" in hashed[0], hashed
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_lookback_filters_reach_the_scan(spark, sf_mid):
    text = formatted(store_jobs.recent_quotes(spark, sf_mid))
    pushed = re.search(r"PushedFilters: \[(.*)\]", text).group(1)
    for expected in ("EqualTo(product,BTC-USD)", "GreaterThan(quote_time", "LessThan(quote_time",
                     "GreaterThanOrEqual(quote_date", "LessThanOrEqual(quote_date"):
        assert expected in pushed, pushed
    assert "ReadSchema" in text


def test_raw_feed_report_filters_receipt_time_at_the_scan(spark, sf_mid):
    text = formatted(feed_jobs.feeds_to_spread_series(spark, sf_mid))
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(received_at", text)
    assert re.search(r"PushedFilters: \[[^\]]*LessThan\(received_at", text)


def test_projection_prunes_columns(spark, sf_mid):
    text = formatted(analytics_jobs.request_load(spark, sf_mid))
    schema = re.search(r"ReadSchema: (struct<[^\n]*>)", text).group(1)
    assert "request_id" not in schema and "client_id" in schema


BATCH_JOBS = sorted(
    (f"{m.__name__.rsplit('.', 1)[-1]}.{n}", f)
    for m in (quote_jobs, store_jobs, feed_jobs, analytics_jobs)
    for n, f in inspect.getmembers(m, inspect.isfunction)
    if not n.startswith("_") and f.__module__ == m.__name__
    and n not in ("select_best_quotes", "write_best_quotes", "backfill_best_quotes"))


@pytest.mark.parametrize("name,job", BATCH_JOBS, ids=[n for n, _ in BATCH_JOBS])
def test_batch_jobs_run_without_python_workers(spark, sf_mid, name, job):
    text = plan_text(job(spark, sf_mid))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert node not in text, (name, node)
