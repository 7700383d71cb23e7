"""Connected components of a graph that no single machine holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clipframe.llm.storage import saved


def _to_smallest(links: DataFrame) -> DataFrame:
    """Link each node's neighbours ``b`` to the smallest node among them and the node ``a`` itself."""
    smallest = links.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
    return links.join(smallest, "a")


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of the links ``a, b``: the smallest node of its component.

    Alternates two steps until nothing changes: every node links its larger neighbours to the smallest
    node it knows, then its smaller neighbours. The number of steps grows with the logarithm of the
    graph, links never multiply, and a node with very many neighbours is only ever aggregated."""
    stars = saved(links.select("a", "b").where("a != b").distinct(), "links")
    before = None
    while True:
        both = stars.union(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _to_smallest(both).where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        down = large.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
        small = _to_smallest(down)
        stars = saved(
            small.select(F.col("b").alias("a"), F.col("root").alias("b"))
            .union(small.select("a", F.col("root").alias("b")))
            .where("a != b")
            .distinct(),
            "links",
        )
        now = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("root")).union(stars.select("b", "b").distinct())
        before = now
