"""Connected components of a graph given as pairs, found in few distributed rounds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.session import materialize


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every node's larger neighbours to the smallest node around it."""
    both = edges.union(edges.select("b", "a")).toDF("a", "b")
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them."""
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("m"))
    moved = down.join(least, "a").filter("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(least.select("a", "m")).distinct()


def connected_components(pairs: DataFrame, left: str, right: str) -> DataFrame:
    """Return (node, component) for every node of ``pairs``: the smallest node it is linked with, directly or not.

    Alternates the large-star and small-star steps of Kiveris et al. (2014) until every component is a
    star around its smallest node; the rounds grow with the logarithm of the longest chain. Each round is
    checkpointed. Pairs with a null are left out; a node paired with itself is its own component.
    """
    pairs = materialize(pairs.select(F.col(left).alias("a"), F.col(right).alias("b")).dropna().distinct())
    edges, nodes = pairs.filter("a != b"), pairs.filter("a = b")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        edges = materialize(_small_star(_large_star(edges)))
    stars = edges.union(edges.select("b", "b")).union(nodes).toDF("node", "component")
    return stars.groupBy("node").agg(F.min("component").alias("component"))
