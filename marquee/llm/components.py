"""Connected components of a link table by alternating large-star and small-star steps.

A large-star step links every larger neighbour of a node to the smallest node around it. A
small-star step does the same with the node itself and its smaller neighbours. Both keep the
components and never add links, and in turns they leave each component as one star around its
smallest node. Everything is a grouped minimum and a join, so no task holds a whole component.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.session import discard, durable


def _star(links: DataFrame) -> DataFrame:
    """For links (node, other): link every ``other`` to the smallest of ``node`` and its others."""
    centres = links.groupBy("node").agg(F.min("other").alias("smallest"))
    centres = centres.select("node", F.least("node", "smallest").alias("centre"))
    return links.join(centres, "node")


def large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    star = _star(both.select(F.col("a").alias("node"), F.col("b").alias("other"))).where("other > node")
    return star.select(F.col("other").alias("a"), F.col("centre").alias("b")).where("a <> b").distinct()


def small_star(links: DataFrame) -> DataFrame:
    """Expects every link to lead from its larger node ``a`` to its smaller node ``b``."""
    star = _star(links.select(F.col("a").alias("node"), F.col("b").alias("other")))
    moved = star.select(F.col("other").alias("a"), F.col("centre").alias("b"))
    centres = star.select(F.col("node").alias("a"), F.col("centre").alias("b"))
    return moved.unionByName(centres).where("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) of every node in ``links`` (a, b); a component is named by its smallest node.

    Links with a null end or from a node to itself are ignored; repeated links change nothing.
    """
    links = durable(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                         .distinct(), "links")
    before = None
    while True:
        links, old = durable(small_star(large_star(links)), "links"), links
        discard(old)
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == before:
            break
        before = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
