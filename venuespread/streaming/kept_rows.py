"""What stream jobs keep between batches, so that a batch's work does not grow with the stream's age.

Rows of the landed data are kept by hour, and a batch reads only the hours that
its own rows lie in.  Facts about keys (such as sessions) are kept by ranges of
the key, in versions: a batch reads the newest earlier version of the ranges it
touches and writes them anew under its own batch id.  Both ways a batch that is
run again after a failure finds what it found the first time, and replaces what
it wrote.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from venuespread.functions import columns as C
from venuespread.sources.folders import values_in

KEYS_EACH = 1024


def hour_of(at) -> Column:
    """Whole hours since the epoch."""
    return F.floor(F.unix_seconds(C.col(at)) / 3600).cast("bigint")


def range_of(key) -> Column:
    """The range of neighbouring keys that a key belongs to."""
    return F.floor(C.col(key) / KEYS_EACH).cast("bigint")


def _overwrite(rows: DataFrame, path: str, *partitions: str) -> None:
    """Replace exactly the partitions that rows lie in."""
    # Rows of one partition are written together; Spark splits those that are large.
    (rows.hint("rebalance", *partitions).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partitions).parquet(path))


def distinct_values(rows: DataFrame, column: Column) -> list[int]:
    """The few hours or key ranges of a batch."""
    return sorted(r[0] for r in rows.select(column.alias("value")).distinct().collect() if r[0] is not None)


def rows_in_hours(spark: SparkSession, path: str, columns: str, hours: Iterable[int] | None = None) -> DataFrame:
    """Kept rows of some hours (default: all), with their hour and the batch_id that brought them."""
    there = set(map(int, values_in(spark, path, "hour")))
    folders = [os.path.join(path, f"hour={h}") for h in sorted(there if hours is None else there & set(hours))]
    schema = f"{columns}, hour bigint, batch_id bigint"
    return spark.read.schema(schema).option("basePath", path).parquet(*folders) if folders else spark.createDataFrame([], schema)


def add_unseen(rows: DataFrame, at: str, path: str, columns: str, keys: Sequence[str], batch_id: int) -> list[int]:
    """Keep the batch's rows whose keys no earlier batch brought, each once; returns the hours that rows lie in.

    Copies of a row are equal in all columns, and so lie in the same hour by ``at``.
    """
    spark, rows = rows.sparkSession, rows.withColumn("hour", hour_of(at))
    hours = distinct_values(rows, F.col("hour"))
    names = [c for c in rows_in_hours(spark, path, columns, []).columns if c != "batch_id"]
    rows = rows.select(*names).distinct()
    earlier = rows_in_hours(spark, path, columns, hours).where(F.col("batch_id") < batch_id)
    if values_in(spark, path, "hour"):
        rows = rows.join(earlier.select(*keys), list(keys), "left_anti")
    _overwrite(rows.withColumn("batch_id", F.lit(batch_id).cast("bigint")), path, "hour", "batch_id")
    return hours


def replace_hours(rows: DataFrame, at: str, path: str) -> None:
    """Put results in place of the earlier ones of their hours."""
    _overwrite(rows.withColumn("hour", hour_of(at)), path, "hour")


def results(spark: SparkSession, path: str, columns: str) -> DataFrame:
    """All results of :func:`replace_hours`; empty before the first."""
    schema = f"{columns}, hour bigint"
    found = spark.read.schema(schema).parquet(path) if values_in(spark, path, "hour") else spark.createDataFrame([], schema)
    return found.drop("hour")


def keep_hourly_results(rows: DataFrame, at: str, path: str, columns: str, keys: Sequence[str], batch_id: int,
                        derive: Callable[[DataFrame], DataFrame]) -> None:
    """Keep a batch's unseen rows, then derive the results (with a column ``at``) of the hours it touches anew."""
    kept = os.path.join(path, "rows")
    rows = rows.persist()
    hours = add_unseen(rows, at, kept, columns, keys, batch_id)
    rows.unpersist()
    if hours:
        replace_hours(derive(rows_in_hours(rows.sparkSession, kept, columns, hours).where(F.col("batch_id") <= batch_id)), at, os.path.join(path, "results"))


def hourly_results(spark: SparkSession, path: str, columns: str) -> DataFrame:
    """The results of :func:`keep_hourly_results`."""
    return results(spark, os.path.join(path, "results"), columns)


def facts(spark: SparkSession, path: str, columns: str, ranges: Iterable[int] | None = None, before: int | None = None) -> DataFrame:
    """Facts of some key ranges (default: all) as they stood before a batch (default: now)."""
    folders = []
    for r in values_in(spark, path, "keys") if ranges is None else ranges:
        folder = os.path.join(path, f"keys={r}")
        versions = [v for v in map(int, values_in(spark, folder, "batch_id")) if before is None or v < before]
        folders += [os.path.join(folder, f"batch_id={max(versions)}")] if versions else []
    return spark.read.schema(columns).parquet(*folders) if folders else spark.createDataFrame([], columns)


def keep_facts(rows: DataFrame, key: str, path: str, batch_id: int) -> None:
    """Write a new version of whole key ranges."""
    _overwrite(rows.withColumns({"keys": range_of(key), "batch_id": F.lit(batch_id).cast("bigint")}), path, "keys", "batch_id")
