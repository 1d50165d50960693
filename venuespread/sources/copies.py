"""Removal of repeated messages from tables whose rows carry large payloads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venuespread.config import work_dir

MOST_REPEATED = 1_000_000  # keys of repeated rows that are sent to every task


def one_row_each(rows: DataFrame, key: list[str], most_repeated: int = MOST_REPEATED) -> DataFrame:
    """rows without copies, where rows that agree in `key` are copies of one another.

    A first pass over the key columns alone finds the keys that occur more than
    once.  Only their rows are shuffled; a payload that landed once stays in the
    task that reads it.  With more than `most_repeated` such keys all rows are
    shuffled instead.  Null is a key value like any other.
    """
    work_dir(rows.sparkSession)
    names = [f"_key_{k}" for k in key]
    counted = rows.groupBy(*[F.col(k).alias(n) for k, n in zip(key, names)]).count()
    repeated = counted.where(F.col("count") > 1).select(*names).checkpoint()
    n = repeated.count()
    if n == 0:
        return rows
    if n > most_repeated:
        return rows.distinct()
    same = [F.col(k).eqNullSafe(F.col(name)) for k, name in zip(key, names)]
    single = rows.join(F.broadcast(repeated), same, "left_anti")
    return single.unionByName(rows.join(F.broadcast(repeated), same, "left_semi").distinct())
