"""Connected components of a large graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillscope.storage import materialize


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """``node`` and ``component``, the smallest node it is linked to, for every node of ``edges``.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours, then its smaller ones, to the smallest neighbour it knows. The
    number of rounds grows with the logarithm of the longest chain. Each step's
    minimum is written before it is joined, so that Spark can split the edges of
    a node with very many neighbours over several tasks. Edges with a null end
    are ignored.
    """
    links = materialize(
        edges.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
        .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))).distinct())
    state = None
    while True:
        both = links.union(links.select(F.col("low"), F.col("high"))).toDF("node", "other")
        least = materialize(both.groupBy("node").agg(F.min(F.least("node", "other")).alias("least")))
        larger = both.where("other > node").join(least, "node").select(F.col("other").alias("node"), "least")
        larger = materialize(larger.where("node > least").distinct().toDF("node", "other"))
        least = materialize(larger.groupBy("node").agg(F.min("other").alias("least")))
        smaller = larger.join(least, "node").select(F.greatest("other", "least").alias("high"), F.col("least").alias("low"))
        links = materialize(smaller.where("high > low").union(least).distinct())
        now = tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first())
        if now == state:
            return links.toDF("node", "component")
        state = now
