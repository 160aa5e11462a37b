"""Connected components of a link table, without collecting it anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecare.llm.storage import saved


def component_labels(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(src, dst)``; the label is the
    smallest node of the component.

    Alternates two steps until nothing changes: every node links its larger
    neighbours to its smallest neighbour, then its smaller neighbours and itself to
    the smallest. Each step keeps the components and shortens the paths, so the
    number of rounds grows with the logarithm of the longest path. A node with many
    neighbours is only aggregated and joined, never gathered in one row.
    """
    links = saved(links.where("src <> dst").select(
        F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v")).distinct())
    while True:
        both = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = (both.where("v > u").join(least, "u")
                 .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        down = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (large.join(down, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .union(down.select("u", F.col("m").alias("v"))).distinct())
        following = saved(small)
        changed = _mark(following) != _mark(links)
        links = following
        if not changed:
            break
    roots = links.select(F.col("v").alias("node")).distinct()
    return (links.select(F.col("u").alias("node"), F.col("v").alias("component"))
            .union(roots.select("node", F.col("node").alias("component"))))


def _mark(links: DataFrame) -> tuple:
    """Equal for equal link sets, whatever their order."""
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v")),
                           F.bit_xor(F.xxhash64("v", "u"))).first())
