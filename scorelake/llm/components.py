"""Connected components of a graph of links, by joins alone.

Alternating star steps: each node passes the smallest id it knows to its larger neighbours, then to its smaller ones and
itself, until every node points straight at the smallest id of its component. The number of steps grows with the
logarithm of the longest chain. No component is ever gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorelake.session import written



def _star(edges: DataFrame, large: bool) -> DataFrame:
    """``edges`` (a, b) with a > b. The large step relinks larger neighbours, the small one the smaller and the node."""
    near = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if large else edges
    least = near.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    linked = near.join(least, "a")
    out = linked.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")) if large else (
        linked.select(F.col("b").alias("a"), F.col("m").alias("b")).unionAll(least.select("a", F.col("m").alias("b"))))
    return out.where("a != b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Every id that a link (a, b) joins to a smaller one, with the smallest id it can reach: (id, component).

    Ids that are the smallest of their component, or have no link, are absent. Nulls and links to itself are ignored.
    """
    edges = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges = written(edges, "links")
    state = None
    while True:
        edges = written(_star(_star(edges, large=True), large=False), "links")
        now = edges.agg(F.count("*").alias("n"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("h")).first()
        if state == now:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
        state = now
