"""Connected components of a graph of any size, as DataFrame steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import keep


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of an edge list with columns ``a, b``.

    The component is the smallest node reachable.  Two steps alternate until
    nothing changes: every node hands its smallest neighbour to its larger
    neighbours, then to its smaller ones.  Each step only joins edges with one
    minimum per node, so a node with very many neighbours is never gathered in
    one place, and the number of rounds grows with the logarithm of the size.
    Loops and repeated edges do no harm, edges with a null are ignored, and an
    empty edge list gives an empty result.
    """
    lower, upper = F.least("a", "b"), F.greatest("a", "b")
    edges = edges.where("a is not null and b is not null")
    loops = edges.where("a = b").select(F.col("a").alias("node"), F.col("a").alias("component"))
    links = keep(edges.where("a != b").select(upper.alias("a"), lower.alias("b")).distinct(), "components")
    state = None
    while True:
        change = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if change == state or not change[0]:
            break
        state = change
        # To larger neighbours: the smallest of a node and all its neighbours.
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = large.where("a != b").distinct()
        # To smaller neighbours; every edge now points from the larger node to the smaller.
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").where("b != least").select("b", "least")
        small = small.select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = keep(small.unionByName(least.select("a", F.col("least").alias("b"))).distinct(), "components")
    members = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component"))
    return members.unionByName(roots).unionByName(loops).groupBy("node").agg(F.min("component").alias("component"))
