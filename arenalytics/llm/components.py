"""Connected components of links between numbered nodes.

Links are turned into stars in alternating steps: every node passes its larger
neighbours on to its smallest one, then every node joins its smaller neighbours
to the smallest of them. Each step is one grouping and one join, and rounds
grow with the logarithm of the longest chain. Every round continues from a
written table, so a lost executor repeats at most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..runtime import materialize


def _hang_on_smallest(links: DataFrame, only_larger: bool) -> DataFrame:
    """Link every neighbour of a node to the smallest of its neighbourhood."""
    smallest = links.groupBy("node").agg(F.min("other").alias("least"))
    smallest = smallest.select("node", F.least("node", "least").alias("least"))
    moved = links.join(smallest, "node")
    if only_larger:
        return moved.where("other > node").select(F.col("other").alias("node"), F.col("least").alias("other"))
    stay = smallest.select("node", F.col("least").alias("other"))
    return moved.select(F.col("other").alias("node"), F.col("least").alias("other")).union(stay)


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links`` (``a``, ``b``); a component is named by its smallest node.

    Repeated links, links in both directions and links of a node to itself are
    allowed; links with a null end are ignored.
    """
    down = F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other")
    stars = materialize(links.where("a is not null and b is not null").select(*down).distinct(), "links")
    nodes = stars
    mark = None
    while True:
        found = stars.where("node <> other").agg(
            F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)")).alias("sum")
        ).first()
        if (found["n"], found["sum"]) == mark or not found["n"]:
            break
        mark = (found["n"], found["sum"])
        both = stars.union(stars.select(F.col("other").alias("node"), F.col("node").alias("other")))
        larger = _hang_on_smallest(both, only_larger=True)
        smaller = _hang_on_smallest(larger.where("node <> other").distinct(), only_larger=False)
        stars = materialize(smaller.where("node <> other").distinct(), "stars")
    members = nodes.select("node").union(nodes.select(F.col("other").alias("node"))).distinct()
    return members.join(stars.where("node <> other"), "node", "left").select(
        "node", F.coalesce("other", "node").alias("component")
    )
