"""Connected components of a link table by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitlane.runtime import checkpoint_root


def _star(links: DataFrame, only_smaller: bool) -> DataFrame:
    """Link a node's neighbours to the smallest node of its neighbourhood.

    With ``only_smaller`` a node's smaller neighbours and itself move, else its larger ones.
    The smallest neighbour is a partial aggregate, so a node with very many links
    costs one partial row per task, never a gathered list.
    """
    if only_smaller:
        sides = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other"))
    else:
        sides = links.select(F.col("a").alias("node"), F.col("b").alias("other")).union(links.select("b", "a"))
    least = sides.groupBy("node").agg(F.least("node", F.min("other")).alias("root"))
    both = sides.join(least, "node")
    if only_smaller:
        moved = both.where("other != root").select(F.col("other").alias("a"), F.col("root").alias("b"))
        moved = moved.union(least.where("node != root").select("node", "root"))
    else:
        moved = both.where("other > node").select(F.col("other").alias("a"), F.col("root").alias("b"))
    return moved.distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of the links ``(a, b)``; the component is its smallest node.

    Self-links and repeated links do no harm; nulls are left out. Each round is stored with a
    reliable checkpoint, so an executor lost later costs no earlier round. The rounds, about
    the logarithm of the longest path, end when no link changes.
    """
    checkpoint_root(links.sparkSession)
    links = links.where("a != b").select("a", "b").distinct().checkpoint()
    before = None
    while True:
        links = _star(_star(links, only_smaller=False), only_smaller=True).checkpoint()
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select("b", "b")).distinct()
        before = now
