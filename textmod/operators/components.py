"""Connected components of a graph held as a table of links.

Alternating large-star and small-star steps (Kiveris et al., 2014) turn every component into a
star around its smallest node in a number of rounds that grows with the logarithm of the graph's
size, not with the length of its longest path.  Each step is one minimum per node and one join, so
a node with very many links is combined map-side and never gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textmod.session import stored


def _with_minimum(links: DataFrame) -> DataFrame:
    """``links`` (u, v) with ``m``: the smallest of ``u`` and all the nodes ``v`` it links to."""
    minima = links.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return links.join(minima, "u")


def _large_star(links: DataFrame) -> DataFrame:
    both = links.select("u", "v").union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    return (_with_minimum(both).where("v > u")
            .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    starred = _with_minimum(links)
    return (starred.where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
            .union(starred.select("u", F.col("m").alias("v"))).distinct())


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """One row ``node, component`` per node that occurs in ``links`` with another node.

    ``component`` is the smallest node that can be reached.  ``links`` may repeat pairs, hold them
    in either order, link a node to itself (ignored) and hold nulls (ignored); an empty table gives
    an empty result.  Nodes may be of any type that Spark orders."""
    current = (links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
               .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("u") != F.col("v"))).distinct())
    current, before = stored(current, "links"), None
    while True:
        state = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        current = stored(_small_star(_large_star(current)), "links")
    return (current.select(F.col("u").alias("node"), F.col("v").alias("component"))
            .union(current.select(F.col("v").alias("node"), F.col("v").alias("component"))).distinct())
