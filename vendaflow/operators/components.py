"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vendaflow.session import materialize


def connected_components(links: DataFrame, keep: Callable[[DataFrame], DataFrame] = materialize) -> DataFrame:
    """``(id, root)`` for every id in ``links`` (columns ``a``, ``b``) that is
    not itself the smallest id reachable from it; ``root`` is that smallest id.

    Links are rewired towards smaller ids (large star and small star in turn)
    until every id hangs on its root.  Each step is a grouped minimum and a
    join, so no component has to fit into one task.  ``keep`` stores the links
    between steps and returns the stored table."""
    edges = keep(links.filter("a <> b")
                 .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    seen = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        nearest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = (both.join(nearest, "a").filter("b > a")
                 .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())
        smallest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(smallest, "a")
                 .select(F.explode(F.array(F.struct("a", F.col("m").alias("b")),
                                           F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
                 .select("e.*").filter("a <> b").distinct())
        edges = keep(small)
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("root"))
        seen = state
