"""Feed-health, ticker and stream jobs against reference SQL over the same tables."""

from __future__ import annotations

import pytest

from venuespread.operators import depth_feed as DFH
from venuespread.operators import feed_quality as FQ
from venuespread.operators import venues as V
from venuespread.plans import feed_jobs, store_jobs, stream_jobs
from venuespread.streaming import feed_stream as FS
from venuespread.streaming import quote_stream as QS

from tests.oracle import check_against_sql

CASES = [
    ("normalize_order_book", feed_jobs.normalize_order_book, V.NORMALIZE_ORDER_BOOK_SQL),
    ("venue_latency", feed_jobs.venue_latency, FQ.VENUE_LATENCY_SQL),
    ("require_time_key", feed_jobs.require_time_key, V.REQUIRE_TIME_KEY_SQL),
    ("normalize_ticker", feed_jobs.normalize_ticker, V.NORMALIZE_TICKER_SQL),
    ("skip_first_snapshot", feed_jobs.skip_first_snapshot, DFH.SKIP_FIRST_SNAPSHOT_SQL),
    ("depth_feed_health", feed_jobs.depth_feed_health, DFH.DEPTH_FEED_HEALTH_SQL),
    ("feed_error_streaks", feed_jobs.feed_error_streaks, DFH.FEED_ERROR_STREAKS_SQL),
    ("select_best_quotes", store_jobs.select_best_quotes, QS.SELECT_BEST_QUOTES_SQL),
    ("backfill_best_quotes", store_jobs.backfill_best_quotes, QS.SELECT_BEST_QUOTES_SQL),
    ("stream_quotes", stream_jobs.stream_quotes, QS.STREAM_QUOTES_SQL),
    ("stream_late_quote_monitor", stream_jobs.stream_late_quote_monitor, QS.STREAM_LATE_QUOTE_MONITOR_SQL),
    ("stream_venue_win_counts", stream_jobs.stream_venue_win_counts, QS.STREAM_VENUE_WIN_COUNTS_SQL),
    ("stream_feed_volume", stream_jobs.stream_feed_volume, FS.STREAM_FEED_VOLUME_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_matches_reference_sql(spark, request, which, name, job, sql):
    data_dir = request.getfixturevalue(which)
    check_against_sql(job(spark, data_dir), data_dir, sql, context=f"{name}@{which}")
