"""Quote-log decoding and best-quote selection against reference SQL."""

from __future__ import annotations

import pytest

from venuespread.operators import decode as D
from venuespread.operators import selection as SEL
from venuespread.plans import quote_jobs

from tests.oracle import check_against_sql

CASES = [
    ("decode_quote", quote_jobs.decode_quote, D.DECODE_QUOTE_SQL),
    ("quote_rejects", quote_jobs.quote_rejects, D.QUOTE_REJECTS_SQL),
    ("drop_blank_records", quote_jobs.drop_blank_records, D.DROP_BLANK_RECORDS_SQL),
    ("delivery_audit", quote_jobs.delivery_audit, D.DELIVERY_AUDIT_SQL),
    ("duplicate_quote_messages", quote_jobs.duplicate_quote_messages, D.DUPLICATE_QUOTE_MESSAGES_SQL),
    ("best_quote", quote_jobs.best_quote, SEL.BEST_QUOTE_SQL),
    ("best_quote_tightest", quote_jobs.best_quote_tightest, SEL.BEST_QUOTE_TIGHTEST_SQL),
    ("best_quote_missing_ask", quote_jobs.best_quote_missing_ask, SEL.BEST_QUOTE_MISSING_ASK_SQL),
    ("best_quote_per_batch", quote_jobs.best_quote_per_batch, SEL.BEST_QUOTE_PER_BATCH_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_matches_reference_sql(spark, request, which, name, job, sql):
    data_dir = request.getfixturevalue(which)
    check_against_sql(job(spark, data_dir), data_dir, sql, context=f"{name}@{which}")
