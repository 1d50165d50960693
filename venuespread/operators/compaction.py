"""Compaction and upsert of stored best quotes: one winner per (quote_time, product)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venuespread.operators.selection import choose_stored
from venuespread.schemas import BEST_QUOTES
from venuespread.sources import best_quote_store as store

COMPACT_COLUMNS = ["id", "seq", "market", "product", "quote_time", "bid", "ask",
                   "bid_levels", "ask_levels", "quote_date"]


def compact_best_quotes(stored: DataFrame) -> DataFrame:
    """One row per (quote_time, product): the winner chosen again, zero fills read as null.

    Merging more rows into the result and compacting again gives the same table
    as compacting everything at once, because the choice is an associative maximum.
    """
    fields = ["id", "seq", "market", "bid", "ask", "bid_levels", "ask_levels", "quote_date"]
    winners = choose_stored(stored, keys=["quote_time", "product"], fields=fields)
    return winners.select(*COMPACT_COLUMNS)


def upsert_compacted(spark: SparkSession, table_path: str, new_rows: DataFrame) -> None:
    """Merge new batch rows into a compacted table, replacing only the dates they touch.

    The touched dates are read, merged with the new rows and compacted; readers
    switch from the old rows to the new ones in one step.
    """
    new_rows = store.with_quote_date(new_rows)
    touched = {str(r[0] or store.NO_DATE) for r in new_rows.select("quote_date").distinct().collect()}
    seen = {f for f in store.live_folders(spark, table_path) if f.date in touched}
    current = store.read_best_quotes(spark, table_path, BEST_QUOTES, seen)
    store.replace_dates(choose_stored(current.unionByName(new_rows, allowMissingColumns=True)), table_path, seen=seen)


def compact_table(spark: SparkSession, table_path: str, date_from=None, date_to=None) -> None:
    """Leave one stored row per (quote_time, product) and one folder per date of a table that is in use.

    Batches that a stream stores meanwhile stay beside the compacted rows until the next compaction.
    """
    seen = {f for f in store.live_folders(spark, table_path) if (date_from is None or f.date >= str(date_from)) and (date_to is None or f.date <= str(date_to))}
    store.replace_dates(choose_stored(store.read_best_quotes(spark, table_path, BEST_QUOTES, seen)), table_path, seen=seen)


def _compact_sql() -> str:
    from venuespread.operators.selection import STORED_WINNERS_SQL

    return f"""
SELECT id, seq, market, product, quote_time, bid, ask, bid_levels, ask_levels, quote_date
FROM ({STORED_WINNERS_SQL}) w
"""


# Reference SQL (DuckDB dialect): one stored winner per second and product.
COMPACT_BEST_QUOTES_SQL = _compact_sql()
