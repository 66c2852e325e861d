"""Connected components of a distributed graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwell.llm.common import stage


def _pull_to_least(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Link neighbours of each node to the least node around it.

    ``edges`` is (a, b), read as neighbours b of a.  With ``larger_only`` the neighbours above a are
    moved (edges in both directions given); otherwise all neighbours and a itself (a above b).
    """
    least = edges.groupBy("a").agg(F.min("b").alias("m")).select(
        F.col("a").alias("_a"), F.least("a", "m").alias("m"))
    joined = edges.join(least, F.col("a") == F.col("_a"))
    if larger_only:
        moved = joined.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        moved = joined.select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(
            least.select(F.col("_a").alias("a"), F.col("m").alias("b")))
    return moved.where(F.col("a") != F.col("b")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (``a``, ``b``); a component is its least node.

    Alternates large-star and small-star steps until every component is a star around its least
    node.  Each round is written to the shared folder, so lineage stays short, and no step gathers a
    node's neighbours.  Null nodes and loops are left out.
    """
    def both_ways(e: DataFrame) -> DataFrame:
        return e.unionByName(e.select(F.col("b").alias("a"), F.col("a").alias("b")))

    def fingerprint(e: DataFrame) -> tuple:
        return tuple(e.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    usable = edges.select("a", "b").where("a IS NOT NULL AND b IS NOT NULL AND a != b")
    current = stage(usable.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
                    "components")
    seen = fingerprint(current)
    while seen[0]:
        stars = _pull_to_least(both_ways(current), larger_only=True)
        current = stage(_pull_to_least(stars, larger_only=False), "components")
        now = fingerprint(current)
        if now == seen:
            break
        seen = now
    roots = current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
