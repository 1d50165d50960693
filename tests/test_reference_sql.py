"""Store, report, statistics and feed jobs against reference SQL over the same tables."""

from __future__ import annotations

import pytest

from venuespread.operators import compaction as CP
from venuespread.operators import feed_quality as FQ
from venuespread.operators import market_stats as M
from venuespread.operators import reports as R
from venuespread.operators import sketches as SK
from venuespread.operators import venues as V
from venuespread.plans import analytics_jobs, feed_jobs, store_jobs
from venuespread.sources import best_quote_store as store

from tests.oracle import check_against_sql

CASES = [
    ("recent_quotes", store_jobs.recent_quotes, R.RECENT_QUOTES_SQL),
    ("spread_series", store_jobs.spread_series, R.SPREAD_SERIES_SQL),
    ("spread_report", store_jobs.spread_report, R.SPREAD_REPORT_SQL),
    ("serve_view_requests", store_jobs.serve_view_requests, R.SERVE_VIEW_REQUESTS_SQL),
    ("rolling_spread_series", store_jobs.rolling_spread_series, R.ROLLING_SPREAD_SERIES_SQL),
    ("scan_best_quotes", store_jobs.scan_best_quotes, R.SCAN_BEST_QUOTES_SQL),
    ("preview_batch", store_jobs.preview_batch, store.PREVIEW_BATCH_SQL),
    ("compact_best_quotes", analytics_jobs.compact_best_quotes, CP.COMPACT_BEST_QUOTES_SQL),
    ("venue_win_share", analytics_jobs.venue_win_share, M.VENUE_WIN_SHARE_SQL),
    ("best_bid_best_ask", analytics_jobs.best_bid_best_ask, M.BEST_BID_BEST_ASK_SQL),
    ("venue_spread_stats", analytics_jobs.venue_spread_stats, M.VENUE_SPREAD_STATS_SQL),
    ("recommend_venue", analytics_jobs.recommend_venue, M.RECOMMEND_VENUE_SQL),
    ("cross_venue_arbitrage", analytics_jobs.cross_venue_arbitrage, M.CROSS_VENUE_ARBITRAGE_SQL),
    ("triangular_parity", analytics_jobs.triangular_parity, M.TRIANGULAR_PARITY_SQL),
    ("mid_price_bars", analytics_jobs.mid_price_bars, M.MID_PRICE_BARS_SQL),
    ("venue_price_deviation", analytics_jobs.venue_price_deviation, M.VENUE_PRICE_DEVIATION_SQL),
    ("listing_coverage", analytics_jobs.listing_coverage, FQ.LISTING_COVERAGE_SQL),
    ("feed_gaps", analytics_jobs.feed_gaps, FQ.FEED_GAPS_SQL),
    ("session_summary", feed_jobs.session_summary, FQ.SESSION_SUMMARY_SQL),
    ("request_load", analytics_jobs.request_load, SK.REQUEST_LOAD_SQL),
    ("filter_listings", feed_jobs.filter_listings, V.FILTER_LISTINGS_SQL),
    ("filter_channel", feed_jobs.filter_channel, V.FILTER_CHANNEL_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_matches_reference_sql(spark, request, which, name, job, sql):
    data_dir = request.getfixturevalue(which)
    check_against_sql(job(spark, data_dir), data_dir, sql, context=f"{name}@{which}")
