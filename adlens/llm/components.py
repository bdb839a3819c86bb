"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Link each node's neighbours to the smallest of them, for larger or for smaller neighbours.

    The minimum is a grouped aggregate that is joined back.  It is checkpointed first: both sides
    are then shuffled for the join alone, which lets Spark divide the many edges of one popular node.
    """
    if larger:
        around = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        around = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = around.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root")).checkpoint()
    linked = around.join(least, "a")
    if larger:
        out = linked.filter("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
    else:
        out = linked.select(F.col("b").alias("a"), F.col("root").alias("b")).unionByName(least.select("a", F.col("root").alias("b")))
    return out.filter("a != b").distinct()


def component_roots(edges: DataFrame) -> DataFrame:
    """Each node of ``edges`` (a, b: long) that is not the smallest of its component, with that smallest node.

    Alternates the large-star and small-star steps until no link changes;
    each pair of steps is checkpointed, so plans stay short and a lost executor
    costs one pass.  Returns (node, root).  An empty graph gives no rows.
    """

    def state(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())

    links = edges.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while (now := state(links)) != before and now[0]:
        before = now
        links = _star(_star(links, larger=True), larger=False).checkpoint()
    return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
