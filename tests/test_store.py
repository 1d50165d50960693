"""The best-quote store: appends, compaction by upsert, backfill of date partitions, stream counters."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from venuespread.operators import compaction as CP
from venuespread.plans import quote_jobs, store_jobs, stream_jobs
from venuespread.sources import best_quote_store as store
from venuespread.sources.tables import read_table
from venuespread.streaming import quote_stream as QS

from tests.oracle import assert_same, spark_rows


def test_append_reads_back_and_doubles(spark, sf_mid):
    path = tempfile.mkdtemp(prefix="store-") + "/t"
    rows = read_table(spark, sf_mid, "batch_winners")
    store.append_best_quotes(rows, path)
    cols = rows.columns
    assert_same(spark_rows(store.read_best_quotes(spark, path), cols), spark_rows(rows, cols), cols, "append")
    store.append_best_quotes(rows, path)
    assert store.read_best_quotes(spark, path).count() == 2 * rows.count()


def test_upsert_equals_compacting_everything(spark, sf_mid):
    path = tempfile.mkdtemp(prefix="compact-") + "/t"
    rows = read_table(spark, sf_mid, "batch_winners")
    first, second = rows.where(F.col("batch_id") % 2 == 0), rows.where(F.col("batch_id") % 2 == 1)
    CP.upsert_compacted(spark, path, first)
    CP.upsert_compacted(spark, path, second)
    CP.upsert_compacted(spark, path, second)
    got = store.read_best_quotes(spark, path).select(*CP.COMPACT_COLUMNS)
    expected = CP.compact_best_quotes(rows)
    cols = CP.COMPACT_COLUMNS
    assert_same(spark_rows(got, cols), spark_rows(expected, cols), cols, "upsert")
    again = CP.compact_best_quotes(got.withColumn("batch_id", F.lit(0).cast("bigint")))
    assert_same(spark_rows(again, cols), spark_rows(expected, cols), cols, "compact is idempotent")


def test_backfill_replaces_only_dates_in_range(spark, sf_mid):
    path = tempfile.mkdtemp(prefix="backfill-") + "/t"
    full = quote_jobs.select_best_quotes_batch(spark, sf_mid)
    # A made-up row on another date, which the backfill must leave alone.
    other = full.limit(1).withColumn("quote_time", F.lit(dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)))
    store.append_best_quotes(other, path)
    store.append_best_quotes(full.limit(5), path)
    day = full.select(F.min("quote_date")).first()[0]
    store_jobs.backfill_best_quotes(spark, sf_mid, day, day, table_path=path)
    store_jobs.backfill_best_quotes(spark, sf_mid, day, day, table_path=path)
    table = store.read_best_quotes(spark, path, full.schema)
    assert table.where(F.col("quote_date") == F.lit(dt.date(2020, 1, 1))).count() == 1
    cols = full.columns
    assert_same(spark_rows(table.where(F.col("quote_date") == F.lit(day)).select(*cols), cols),
                spark_rows(full.where(F.col("quote_date") == F.lit(day)), cols), cols, "backfill")


def test_backfill_clears_dates_without_quotes(spark, sf_mid, tmp_path):
    path = str(tmp_path / "t")
    full = quote_jobs.select_best_quotes_batch(spark, sf_mid)
    # A made-up stale row on a date that the quote log does not have.
    stale = full.limit(1).withColumn("quote_time", F.lit(dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)))
    store.append_best_quotes(stale, path)
    before = store.read_best_quotes(spark, path, full.schema)
    store_jobs.backfill_best_quotes(spark, sf_mid, dt.date(2020, 1, 1), dt.date(2020, 1, 2), table_path=path)
    assert store.read_best_quotes(spark, path, full.schema).count() == 0
    assert before.count() == 1  # a reader that started earlier keeps its rows
    store_jobs.backfill_best_quotes(spark, sf_mid, table_path=path)
    assert store.read_best_quotes(spark, path, full.schema).count() == full.count()


def test_unfinished_write_is_not_seen(spark, sf_mid, tmp_path):
    path = str(tmp_path / "t")
    rows = read_table(spark, sf_mid, "batch_winners")
    assert store.read_best_quotes(spark, path).count() == 0
    store.append_best_quotes(rows, path)
    # Rows whose writer was lost before it added them to the log.
    rows.write.partitionBy("quote_date").parquet(path + "/data/written=lost")
    assert store.read_best_quotes(spark, path).count() == rows.count()


SERVED = ["quote_time", "product", "market", "bid", "ask", "bid_levels", "ask_levels"]


def test_table_serves_the_right_rows_through_its_life(spark, sf_mid, tmp_path):
    """Streamed, backfilled, compacted and streamed on: always the winners of the messages selected so far."""
    run = str(tmp_path / "run")
    found = store_jobs.operate_best_quote_table(spark, sf_mid, run_dir=run).persist()
    log = read_table(spark, sf_mid, "quote_log")
    early = log.where(F.col("timestamp") < F.lit(dt.datetime(2025, 2, 17, 9, 1, tzinfo=dt.timezone.utc)))
    early.write.parquet(str(tmp_path / "early" / "quote_log.parquet"))
    before = spark_rows(quote_jobs.select_best_quotes_batch(spark, str(tmp_path / "early")), SERVED)
    after = spark_rows(quote_jobs.select_best_quotes_batch(spark, sf_mid), SERVED)
    assert 0 < len(before) < len(after)
    for stage, expected in (("streamed", before), ("backfilled", before), ("compacted", before), ("resumed", after)):
        assert_same(spark_rows(found.where(F.col("stage") == stage), SERVED), expected, SERVED, stage)
    # The table goes on: compacting and backfilling it again changes nothing that it serves.
    table = run + "/best_quotes"
    CP.compact_table(spark, table)
    stored = store.read_best_quotes(spark, table)
    assert stored.count() == stored.select("quote_time", "product").distinct().count() == len(after)
    store_jobs.backfill_best_quotes(spark, sf_mid, table_path=table)
    assert_same(spark_rows(QS.served_best_quotes(spark, table), SERVED), after, SERVED, "again")


def test_a_batch_is_stored_once_and_the_log_stays_short(spark, sf_small, tmp_path, monkeypatch):
    monkeypatch.setattr(store, "EPOCH_WRITES", 3)
    path, rows = str(tmp_path / "t"), read_table(spark, sf_small, "batch_winners").limit(3).persist()
    for batch in range(9):
        for _ in range(2):
            store.append_best_quotes(rows, path, "made-up query", batch)
        store.append_best_quotes(rows, path, "another", 0)
    assert store.read_best_quotes(spark, path).count() == 3 * 10
    CP.compact_table(spark, path)
    store.append_best_quotes(rows, path, "made-up query", 8)
    assert store.read_best_quotes(spark, path).count() == 3
    assert len(store._epochs(spark, path)) == 2


def test_winners_stored_during_a_replacement_stay(spark, sf_small, tmp_path):
    path, rows = str(tmp_path / "t"), read_table(spark, sf_small, "batch_winners")
    first, second = rows.where("batch_id % 2 = 0"), rows.where("batch_id % 2 = 1")
    store.append_best_quotes(first, path)
    seen = store.live_folders(spark, path)
    store.append_best_quotes(second, path)  # a stream's batch, while a backfill is at work
    store.replace_dates(first, path, dt.date.min, seen=seen)
    assert store.read_best_quotes(spark, path).count() == rows.count()


def test_stream_win_counts_equal_batch_counts(spark, sf_mid):
    got = stream_jobs.stream_venue_win_counts(spark, sf_mid)
    expected = QS.win_counts(quote_jobs.select_best_quotes_batch(spark, sf_mid))
    cols = ["minute", "product", "market", "seconds_won"]
    assert_same(spark_rows(got, cols), spark_rows(expected, cols), cols, "win counts")


def test_win_counts_write_one_file_per_minute(spark, odd_dir, tmp_path):
    """However many tasks choose the winners, a minute's rows are written together."""
    got = stream_jobs.stream_venue_win_counts(spark, odd_dir, str(tmp_path))
    expected = QS.win_counts(quote_jobs.select_best_quotes_batch(spark, odd_dir))
    assert_same(spark_rows(got, expected.columns), spark_rows(expected, expected.columns), expected.columns, "win counts")
    for table in ("winners", "counts"):
        minutes = list((tmp_path / table).glob("minute_id=*"))
        assert minutes and all(len(list(m.glob("*.parquet"))) == 1 for m in minutes), table


def test_stream_feed_volume_equals_batch(spark, sf_mid):
    got = stream_jobs.stream_feed_volume(spark, sf_mid)
    feeds = read_table(spark, sf_mid, "feed_messages").dropDuplicates(["seq"])
    expected = feeds.groupBy(F.date_trunc("minute", "received_at").alias("minute"), "market", "channel").agg(
        F.count("*").alias("messages"), F.count_if(F.coalesce(F.length("payload"), F.lit(0)) == 0).alias("blank"))
    cols = ["minute", "market", "channel", "messages", "blank"]
    assert_same(spark_rows(got, cols), spark_rows(expected, cols), cols, "feed volume")


def test_stream_quotes_equal_decoded(spark, sf_mid):
    from venuespread.operators import decode as D

    got = stream_jobs.stream_quotes(spark, sf_mid)
    expected = D.decode_quote(read_table(spark, sf_mid, "quote_log")).where("ok").drop("ok", "log_time")
    cols = got.columns
    assert_same(spark_rows(got, cols), spark_rows(expected, cols), cols, "stream quotes")


def test_scan_best_quotes_bounds_are_exclusive(spark, sf_mid):
    import datetime as dt

    rows = read_table(spark, sf_mid, "batch_winners")
    t = rows.where(F.col("product") == "BTC-USD").agg(F.min("quote_time")).first()[0]
    lo, hi = t, t + dt.timedelta(seconds=30)
    got = store_jobs.scan_best_quotes(spark, sf_mid, "BTC-USD", lo, hi)
    expected = rows.where((F.col("product") == "BTC-USD") & (F.col("quote_time") > F.lit(lo))
                          & (F.col("quote_time") < F.lit(hi)))
    cols = rows.columns
    assert_same(spark_rows(got, cols), spark_rows(expected, cols), cols, "scan bounds")
    assert got.where(F.col("quote_time") == F.lit(lo)).count() == 0
    assert store_jobs.scan_best_quotes(spark, sf_mid, "NO-SUCH").count() == 0
