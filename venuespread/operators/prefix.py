"""Running counts over a long ordered sequence without one task per sequence.

A per-session running count written as one window over the session would put
a whole session in one task.  Here the sequence is cut into fixed ranges of its
ordering key: a window inside each range gives local counts, a window over one
summary row per range gives each range's starting offset, and a join adds them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_RANGE = 1 << 16


def counts_before(df: DataFrame, part: str, order: str, flags: Sequence[str],
                  range_size: int = DEFAULT_RANGE) -> DataFrame:
    """Add ``<flag>_before``: rows of the same ``part`` with a smaller ``order`` where flag is true.

    ``order`` must be unique within ``part`` (de-duplicate first).
    """
    chunk = F.floor(F.col(order) / F.lit(range_size))
    staged = df.withColumn("_range", chunk)
    local_w = Window.partitionBy(part, "_range").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    for f in flags:
        staged = staged.withColumn(f"_{f}_local", F.coalesce(F.sum(F.col(f).cast("long")).over(local_w), F.lit(0)))
    totals = staged.groupBy(part, "_range").agg(*[F.sum(F.col(f).cast("long")).alias(f"_{f}_tot") for f in flags])
    outer_w = Window.partitionBy(part).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(part, "_range", *[
        F.coalesce(F.sum(f"_{f}_tot").over(outer_w), F.lit(0)).alias(f"_{f}_offset") for f in flags])
    joined = staged.join(offsets, [part, "_range"])
    for f in flags:
        joined = joined.withColumn(f"{f}_before", F.col(f"_{f}_local") + F.col(f"_{f}_offset"))
    return joined.drop("_range", *[f"_{f}_local" for f in flags], *[f"_{f}_offset" for f in flags])


def next_in_order(df: DataFrame, parts: Sequence[str], order: str, name: str,
                  range_size: int = DEFAULT_RANGE) -> DataFrame:
    """Add ``name``: the next larger ``order`` value among rows with the same ``parts`` (null for the last).

    Like :func:`counts_before`, a window runs only inside one range of the
    ordering key; a row that is last in its range takes the first value of the
    next range where its group appears, found with a window over one summary row
    per (group, range).  ``order`` must be unique within a group.
    """
    staged = df.withColumn("_range", F.floor(F.col(order) / F.lit(range_size)))
    local_w = Window.partitionBy(*parts, "_range").orderBy(order)
    staged = staged.withColumn("_local_next", F.lead(order).over(local_w))
    firsts = staged.groupBy(*parts, "_range").agg(F.min(order).alias("_first"))
    outer_w = Window.partitionBy(*parts).orderBy("_range")
    following = firsts.select(*parts, "_range", F.lead("_first").over(outer_w).alias("_next_range_first"))
    joined = staged.join(following, [*parts, "_range"])
    return joined.withColumn(name, F.coalesce("_local_next", "_next_range_first")).drop(
        "_range", "_local_next", "_next_range_first")
