"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.llm.storage import stored


def _to_smallest(edges: DataFrame) -> DataFrame:
    """Pair every neighbour of a node with the smallest node of that neighbourhood, the node itself included."""
    smallest = edges.groupBy("u").agg(F.min("v").alias("m")).select(F.col("u").alias("_u"), F.least("u", "m").alias("m"))
    return edges.join(smallest, F.col("u") == F.col("_u")).select("u", "v", "m")


def connected_components(links: DataFrame) -> DataFrame:
    """Give every node of ``links`` (two columns of ids) the smallest id it is connected to.

    Returns ``node`` and ``component``. Large-star and small-star steps
    alternate until every node points straight at its smallest one; the number
    of steps grows with the logarithm of the longest chain. A node with very
    many neighbours is summed up before the exchange, and its edges are joined
    as ordinary rows, which adaptive execution can divide. Rows with a NULL
    and links of a node to itself are ignored.
    """
    a, b = links.columns
    edges = stored(
        links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct(), "links"
    )
    seen = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _to_smallest(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        small = _to_smallest(large)
        edges = stored(small.select("u", F.col("m").alias("v")).union(small.where("v != m").select("v", "m")).distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == seen or not now[0]:
            break
        seen = now
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    )
