"""The stored best-quote table: Parquet partitioned by quote_date, with a log of what is live.

Streams, compaction and backfills all write here, and every reader reads here.  A
write goes to a new folder under ``data``.  It becomes visible when one file is
added to ``log``, which names the folders it adds and those it replaces, so
readers see all of a write or nothing, and a date is never missing while it is
replaced.  A replacement hides exactly the folders that its writer had read:
winners that a stream appends meanwhile stay.  Readers choose again on read, so
split, late and repeated batch writes still give one winner per second.

Every few hundred writes the log goes on in a new epoch that starts with what is
live, so a read looks at the last two epochs however old the table is.  Replaced
rows stay on disk, for readers that started earlier.  One writer at a time may
replace dates of a table.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venuespread.schemas import BATCH_WINNERS, BEST_QUOTE_COLUMNS
from venuespread.sources.folders import names_in, values_in

PARTITION = "quote_date"
NO_DATE = "__HIVE_DEFAULT_PARTITION__"
EPOCH_WRITES = 300
LOG = "date string, written string, replaced boolean, query string, batch_id bigint"


class Folder(NamedTuple):
    """The rows of one date that one write stored."""
    date: str
    written: str


def with_quote_date(df: DataFrame) -> DataFrame:
    """Set quote_date to the UTC date of quote_time (the session zone is UTC)."""
    return df.withColumn(PARTITION, F.to_date("quote_time"))


def _epochs(spark: SparkSession, path: str) -> list[str]:
    """The folders of the log's last two epochs; an epoch exists once its first file does."""
    numbers = sorted(map(int, values_in(spark, os.path.join(path, "log"), "epoch")))
    folders = [os.path.join(path, "log", f"epoch={n}") for n in numbers[-3:]]
    return [f for f in folders if any(name.startswith("part-") for name in names_in(spark, f))][-2:]


def _state(spark: SparkSession, path: str) -> tuple[set[Folder], dict[str, int]]:
    """The live folders, and the last batch that each stream has stored."""
    epochs = _epochs(spark, path)
    entries = spark.read.schema(LOG).parquet(*epochs).collect() if epochs else []
    added = {Folder(e.date, e.written) for e in entries if e.written and not e.replaced}
    batches: dict[str, int] = {}
    for e in entries:
        if e.query is not None:
            batches[e.query] = max(e.batch_id, batches.get(e.query, e.batch_id))
    return added - {Folder(e.date, e.written) for e in entries if e.replaced}, batches


def _add_to_log(spark: SparkSession, path: str, entries: list[tuple]) -> None:
    """Add entries in one file, then start a new epoch if this one has grown long."""
    def add(epoch: str, rows: list[tuple]) -> None:
        spark.createDataFrame(rows, LOG).coalesce(1).write.mode("append").parquet(epoch)

    epoch = (_epochs(spark, path) or [os.path.join(path, "log", "epoch=1")])[-1]
    add(epoch, entries)
    if len(names_in(spark, epoch)) > EPOCH_WRITES:
        live, batches = _state(spark, path)
        following = os.path.join(path, "log", f"epoch={int(epoch.rsplit('=', 1)[1]) + 1}")
        add(following, [(*f, False, None, None) for f in live] + [(None, None, False, *b) for b in batches.items()])


def _write(rows: DataFrame, path: str) -> list[Folder]:
    """Write rows to a new folder that no reader sees yet."""
    written = f"written={uuid.uuid4().hex}x"
    folder = os.path.join(path, "data", written)
    with_quote_date(rows).write.partitionBy(PARTITION).parquet(folder)
    return [Folder(date, written) for date in values_in(rows.sparkSession, folder, PARTITION)]


def append_best_quotes(rows: DataFrame, path: str, query: str | None = None, batch_id: int | None = None) -> None:
    """Append rows to the table, partitioned by date; never overwrites, never de-duplicates.

    With the id of a streaming query and its batch, a batch that is run again
    after it was stored adds nothing.
    """
    spark = rows.sparkSession
    if query is not None and _state(spark, path)[1].get(query, -1) >= batch_id:
        return
    added = _write(rows, path)
    if added:
        _add_to_log(spark, path, [(*f, False, query, batch_id) for f in added])


def live_folders(spark: SparkSession, path: str) -> set[Folder]:
    """What a read would read now; pass it to :func:`replace_dates` to replace no more than that."""
    return _state(spark, path)[0]


def read_best_quotes(spark: SparkSession, path: str, schema=BATCH_WINNERS, folders: Collection[Folder] | None = None) -> DataFrame:
    """The table's live rows (or those of some folders) with a fixed schema and column order; empty before the first write."""
    folders = live_folders(spark, path) if folders is None else folders
    if not folders:
        return spark.createDataFrame([], schema)
    data = os.path.join(path, "data")
    paths = sorted(os.path.join(data, f.written, f"{PARTITION}={f.date}") for f in folders)
    return spark.read.schema(schema).option("basePath", data).parquet(*paths).select(*schema.fieldNames())


def replace_dates(rows: DataFrame, path: str, date_from=None, date_to=None, seen: Collection[Folder] | None = None) -> None:
    """Put rows in place of all rows of their dates, and of every stored date from date_from to date_to.

    A bound of None is open; without both, only the dates of rows are replaced.
    ``seen`` are the live folders from before rows were read (default: those of now).
    """
    spark = rows.sparkSession
    seen = live_folders(spark, path) if seen is None else seen
    added = _write(rows, path)
    dates, bounded = {f.date for f in added}, date_from is not None or date_to is not None

    def in_range(date: str) -> bool:
        return bounded and date != NO_DATE and (date_from is None or date >= str(date_from)) and (date_to is None or date <= str(date_to))

    replaced = [f for f in seen if f.date in dates or in_range(f.date)]
    if added or replaced:
        _add_to_log(spark, path, [(*f, False, None, None) for f in added] + [(*f, True, None, None) for f in replaced])


def preview_batch(stored: DataFrame, batch_id: int | None = None, n: int = 20) -> DataFrame:
    """The first n rows of one batch by seq then the other columns (default: the smallest batch)."""
    if batch_id is None:
        chosen = stored.join(stored.agg(F.min("batch_id").alias("batch_id")), "batch_id")
    else:
        chosen = stored.where(F.col("batch_id") == F.lit(batch_id))
    order = ["seq"] + [c for c in BEST_QUOTE_COLUMNS if c != "seq"]
    return chosen.select(*BEST_QUOTE_COLUMNS).orderBy(*order).limit(n)


# Reference SQL (DuckDB dialect): the first 20 rows of the smallest batch.
PREVIEW_BATCH_SQL = """
SELECT * FROM batch_winners WHERE batch_id = (SELECT min(batch_id) FROM batch_winners)
ORDER BY seq NULLS FIRST, id NULLS FIRST, market NULLS FIRST, product NULLS FIRST, quote_time NULLS FIRST,
  bid NULLS FIRST, ask NULLS FIRST, bid_levels NULLS FIRST, ask_levels NULLS FIRST, batch_id NULLS FIRST,
  quote_date NULLS FIRST
LIMIT 20
"""
