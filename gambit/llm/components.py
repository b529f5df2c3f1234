"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gambit.llm.shared import staged


def _toward_minimum(links: DataFrame) -> DataFrame:
    """Every node's larger neighbours are linked to its smallest neighbour."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = staged(both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m")), "least")
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def _smaller_neighbours(links: DataFrame) -> DataFrame:
    """Every node and its smaller neighbours are linked to the smallest one."""
    least = staged(links.groupBy("a").agg(F.min("b").alias("m")), "least")
    moved = links.join(least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(least.select("a", F.col("m").alias("b"))).distinct()


def _summary(links: DataFrame) -> tuple:
    pairs = F.xxhash64("a", "b")
    return tuple(links.agg(F.count("a"), F.sum(pairs % F.lit(1 << 31)), F.bit_xor(pairs)).first())


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable from it) for
    every node of ``links`` (two integer columns, either direction, repeats
    and self-links allowed) except the smallest ones themselves.

    Each step is two aggregations with map-side combining and two joins. The
    aggregated side is written first: Spark then splits the other side of a node
    with very many links over several tasks. The number of steps grows with the logarithm of the longest
    chain. An empty table gives an empty result."""
    a, b = links.columns
    current = staged(
        links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct(), "links"
    )
    before = _summary(current)
    while before[0]:
        current = staged(_smaller_neighbours(_toward_minimum(current)), "links")
        after = _summary(current)
        if after == before:
            break
        before = after
    return current.select(F.col("a").alias("node"), F.col("b").alias("component"))
