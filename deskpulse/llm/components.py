"""Connected components by alternating large-star and small-star steps.

Each edge points from its higher node to its lower one. A large-star step moves
every edge to the smallest node that its lower end knows; a small-star step
links a node and its lower neighbours to the smallest of them. Repeated, they
turn each component into one star around its smallest node, in a number of
steps that grows with the logarithm of its size. Edges never outnumber those
given, a node's smallest neighbour is found by a pre-aggregated minimum, and
only a checksum reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskpulse.llm.storage import stored


def _lowest(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    known = _lowest(edges).withColumnRenamed("high", "low")
    return edges.join(known, "low", "left").select("high", F.coalesce("lowest", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    ends = F.explode(F.array("high", "low")).alias("high")
    return edges.join(_lowest(edges), "high").select(ends, F.col("lowest").alias("low")).filter("high <> low").distinct()


def _checksum(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low"))).first())


def star_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``(node, component)`` for each node that is linked to a smaller one;
    ``component`` is the smallest node that links lead to. Nodes not listed are
    the smallest of their component. Loops and repeated edges do no harm."""
    edges = edges.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).filter("high <> low").distinct()
    edges = stored(edges, "edges")
    before, now = None, _checksum(edges)
    while now != before:
        edges = stored(_small_star(_large_star(edges)), "edges")
        before, now = now, _checksum(edges)
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component"))
