"""Connected groups of linked rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridgeline.session import stored


def _lowest(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("other").alias("low"))


def connected_groups(links: DataFrame) -> DataFrame:
    """Nodes that ``links`` (``a``, ``b``) join directly or through others, as ``node`` and ``group``.

    A group is named by its smallest node.  Each round links every node to
    the smallest node known near it, first for the larger neighbours of a
    node and then for the smaller ones (Kiveris et al. 2014), so long chains
    shrink fast: the number of rounds grows with the logarithm of a chain's
    length.  Rounds are stored in the shared folder.  Nothing is collected;
    the node at the centre of a large group is a skewed join key, which
    adaptive execution splits.
    """
    edges = stored(links.where(F.col("a") != F.col("b"))
                   .select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other")).distinct(), "groups")
    while True:
        both = edges.unionByName(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
        # A node whose only neighbour is smaller hangs directly under its group's name.
        role = both.groupBy("node").agg(F.count(F.lit(1)).alias("links"), F.min("other").alias("low"))
        if role.where((F.col("low") < F.col("node")) & (F.col("links") > 1)).isEmpty():
            return edges.select("node", F.col("other").alias("group")).unionByName(
                edges.select(F.col("other").alias("node"), F.col("other").alias("group")).distinct())
        larger = both.where(F.col("other") > F.col("node")).join(_lowest(both), "node").select(
            F.col("other").alias("node"), F.least("node", "low").alias("other")).distinct()
        smaller = larger.join(_lowest(larger), "node").select(
            F.when(F.col("other") == F.col("low"), F.col("node")).otherwise(F.col("other")).alias("node"),
            F.col("low").alias("other"))
        edges = stored(smaller.distinct(), "groups")
