"""Jobs over the stored best-quote table: dashboard reads, compaction and shares."""

from __future__ import annotations

import datetime as dt
import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venuespread.config import prepare_session, new_run_dir
from venuespread.operators import decode as D
from venuespread.operators import reports as R
from venuespread.operators.compaction import compact_table
from venuespread.sources import best_quote_store as store
from venuespread.sources.tables import read_table, stream_landed_table, stream_table
from venuespread.streaming import quote_stream as QS
from venuespread.streaming import runner


def _stored(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare_session(spark)
    return read_table(spark, data_dir, "batch_winners")


def recent_quotes(spark: SparkSession, data_dir: str, product: str = R.DEFAULT_PRODUCT,
                  as_of=R.DEFAULT_AS_OF) -> DataFrame:
    """Stored rows of one product in the 50 seconds before as_of, bounds exclusive."""
    return R.recent_quotes(_stored(spark, data_dir), product, as_of)


def spread_series(spark: SparkSession, data_dir: str, product: str = R.DEFAULT_PRODUCT,
                  as_of=R.DEFAULT_AS_OF) -> DataFrame:
    """The lookback's stored rows as chart points: time, venue, percentage spread."""
    return R.spread_series(_stored(spark, data_dir), product, as_of)


def spread_report(spark: SparkSession, data_dir: str, product: str = R.DEFAULT_PRODUCT,
                  as_of=R.DEFAULT_AS_OF) -> DataFrame:
    """The best venue of each second of the lookback, with its percentage spread."""
    return R.spread_report(_stored(spark, data_dir), product, as_of)


def serve_view_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The spread series of every dashboard request, for its product and moment."""
    stored = _stored(spark, data_dir)
    requests = read_table(spark, data_dir, "view_requests")
    return R.serve_view_requests(requests, stored)


def rolling_spread_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every product's 50-second view at every 10-second refresh."""
    return R.rolling_spread_series(_stored(spark, data_dir))


def scan_best_quotes(spark: SparkSession, data_dir: str, product: str | None = None,
                     lo=None, hi=None) -> DataFrame:
    """Stored rows of one product and time range, with all their columns (None: no restriction)."""
    return R.scan_best_quotes(_stored(spark, data_dir), product, lo, hi)


def preview_batch(spark: SparkSession, data_dir: str, batch_id: int | None = None) -> DataFrame:
    """The first twenty stored rows of one batch (default: the smallest batch id)."""
    return store.preview_batch(_stored(spark, data_dir), batch_id)


def write_best_quotes(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Append the stored winners to a date-partitioned table and read it back.

    Without ``table_path`` a fresh table under the shared work folder is used.
    """
    path = table_path or new_run_dir(spark, "best_quotes")
    store.append_best_quotes(_stored(spark, data_dir), path)
    return store.read_best_quotes(spark, path)


def select_best_quotes(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Replay the quote log as a stream through the selection job; read the final table.

    The job appends per-batch winners; the read chooses again, which makes the
    result independent of batch boundaries, late messages and restarts.
    """
    prepare_session(spark)
    run_dir = run_dir or new_run_dir(spark, "select_best_quotes")
    table, rejects, checkpoint = runner.paths(run_dir, "best_quotes", "rejects", "checkpoint")
    query = QS.start_select_best_quotes(stream_landed_table(spark, data_dir, "quote_log"),
                                        table, rejects, checkpoint, available_now=True)
    runner.run_to_end(query)
    return QS.served_best_quotes(spark, table)


def backfill_best_quotes(spark: SparkSession, data_dir: str, date_from=None, date_to=None,
                         table_path: str | None = None) -> DataFrame:
    """Recompute best quotes of a date range from the whole log in one batch.

    With ``table_path`` the result replaces exactly the dates in range of that
    table, those that now have no quote included; the returned rows are the
    recomputed ones.
    """
    prepare_session(spark)
    seen = store.live_folders(spark, table_path) if table_path else None
    winners = QS.batch_winners(D.decode_messages(read_table(spark, data_dir, "quote_log")))
    if date_from is not None:
        winners = winners.where(F.col("quote_date") >= F.lit(R.as_instant(f"{date_from}T00:00:00").date()))
    if date_to is not None:
        winners = winners.where(F.col("quote_date") <= F.lit(R.as_instant(f"{date_to}T00:00:00").date()))
    if table_path:
        store.replace_dates(winners, table_path, date_from or dt.date.min, date_to, seen)
    return QS.choose_on_read(winners)


STAGE_CUT = "2025-02-17T09:01:00Z"


def operate_best_quote_table(spark: SparkSession, data_dir: str, cut=STAGE_CUT, run_dir: str | None = None) -> DataFrame:
    """A life of the best-quote table in four stages, with the rows that it serves after each.

    Log messages before ``cut`` are selected as a stream (streamed), every date is
    recomputed from them (backfilled), the table is compacted (compacted), and the
    stream goes on from its checkpoint with the other messages (resumed).
    """
    prepare_session(spark)
    run_dir = run_dir or new_run_dir(spark, "operate_best_quotes")
    table, rejects, checkpoint = runner.paths(run_dir, "best_quotes", "rejects", "checkpoint")
    landed = os.path.join(run_dir, "quote_log.parquet")
    log, early = read_table(spark, data_dir, "quote_log"), F.col("timestamp") < F.lit(R.as_instant(cut))
    served = []

    def land_and_select(messages: DataFrame) -> None:
        messages.write.mode("append").parquet(landed)
        runner.run_to_end(QS.start_select_best_quotes(stream_table(spark, landed, "quote_log"), table, rejects, checkpoint, available_now=True))

    def serve(stage: str) -> None:
        rows = QS.served_best_quotes(spark, table)
        served.append(rows.select(F.lit(stage).alias("stage"), "quote_time", "product", "market", "bid", "ask", "bid_levels", "ask_levels"))

    land_and_select(log.where(early))
    serve("streamed")
    backfill_best_quotes(spark, run_dir, table_path=table)
    serve("backfilled")
    compact_table(spark, table)
    serve("compacted")
    land_and_select(log.where(~early))
    serve("resumed")
    return reduce(DataFrame.unionByName, served)
