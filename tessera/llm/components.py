"""Connected components of a large, skewed graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Give each node of the links (a, b) the smallest node of its component.

    Returns node and component, one row per node that has a link.  Alternates
    the two star operations of Kiveris et al. (2014), which need a number of
    passes that is logarithmic in practice.  Each pass reduces neighbourhoods
    to their minimum before it shuffles, so a hub is never gathered.
    """
    edges = links.where("a <> b").select("a", "b")
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        # Every larger neighbour of a node is linked to the node's smallest neighbour.
        low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = large.where("a <> b").distinct()
        # Then a node's smaller neighbours are linked to the smallest of them.
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
        edges = materialize(small.where("a <> b").distinct(), "edges")
        # Done when every node has one link, to a node that has none of its own.
        ends = edges.select(F.explode(F.array(F.struct(F.col("a").alias("node"), F.lit(1).alias("out")), F.struct(F.col("b").alias("node"), F.lit(0).alias("out")))).alias("end"))
        degrees = ends.groupBy("end.node").agg(F.sum("end.out").alias("out"), F.min("end.out").alias("least"))
        if degrees.where("out > 1 or out = 1 and least = 0").isEmpty():
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
