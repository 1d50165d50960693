"""Connected components of a graph held in a table of links."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import saved


def connected_components(links: DataFrame) -> DataFrame:
    """For links (a, b), one row (node, root) per linked node; nodes of a component share one root.

    Every round points each node at the neighbour that comes first in a random
    order and contracts the graph along these pointers, which removes a fixed
    share of the nodes on average whatever the shape of the graph.
    """
    links = saved(links.where("a <> b").select("a", "b").distinct(), "links")
    roots = None
    for turn in count():
        if links.isEmpty():
            break

        def place(node: str, turn: int = turn):
            return F.struct(F.xxhash64(F.lit(turn), node).alias("order"), F.col(node).alias("node"))

        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        nearest = both.groupBy("a").agg(F.min(place("b")).alias("best"))
        steps = saved(nearest.select(F.col("a").alias("node"), F.least("best", place("a"))["node"].alias("root")), "steps")
        ends = links
        for side in ("a", "b"):
            ends = ends.join(steps.withColumnRenamed("node", side), side).drop(side).withColumnRenamed("root", side)
        links = saved(ends.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links")
        if roots is None:
            roots = steps
        else:
            moved = steps.select(F.col("node").alias("root"), F.col("root").alias("next"))
            roots = saved(roots.join(moved, "root", "left").select("node", F.coalesce("next", "root").alias("root")), "roots")
    return roots if roots is not None else links.select(F.col("a").alias("node"), F.col("b").alias("root"))
