"""Connected components of a graph too large for one machine.

Edges are rewritten round by round into stars around each component's
smallest node (alternating large-star and small-star steps), so the number
of rounds grows with the logarithm of the longest chain, not with its
length.  Every step is written to the shared checkpoint folder: a lost
executor costs a re-read, and each join sees plain scans whose hot keys
Spark's adaptive execution can split or broadcast by their measured size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize


def _star(edges: DataFrame, step: str) -> DataFrame:
    """One star step over ``(node, peer)`` rows, as distinct ``(hi, lo)``.

    Each node's peers are linked to the smallest of the node and its peers;
    rows whose peer already is that smallest node link the node itself."""
    least = materialize(
        edges.groupBy("node").agg(F.min("peer").alias("least")), f"components-{step}"
    )
    joined = edges.join(least, "node").withColumn("least", F.least("node", "least"))
    if step == "large":
        linked = joined.where("peer > node").select(F.col("peer").alias("hi"), F.col("least").alias("lo"))
    else:
        hi = F.when(F.col("peer") == F.col("least"), F.col("node")).otherwise(F.col("peer"))
        linked = joined.select(hi.alias("hi"), F.col("least").alias("lo"))
    return materialize(linked.where("hi <> lo").distinct(), f"components-{step}")


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("hi", "lo"))).first())


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """``(node, component)`` for every node that has an edge to another node.

    ``component`` is the smallest node reachable.  Edges may repeat, point
    either way, or join a node to itself; edges with a null end are ignored.
    Nodes without an edge to another node are not returned."""
    hi, lo = F.greatest(a, b), F.least(a, b)
    stars = materialize(
        edges.where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b)))
        .select(hi.alias("hi"), lo.alias("lo"))
        .distinct(),
        "components",
    )
    before = _state(stars)
    while before[0]:
        both = stars.selectExpr("hi node", "lo peer").union(stars.selectExpr("lo node", "hi peer"))
        large = _star(both, "large")
        stars = _star(large.selectExpr("hi node", "lo peer"), "small")
        after = _state(stars)
        if after == before:
            break
        before = after
    return stars.selectExpr("hi node", "lo component").union(
        stars.selectExpr("lo node", "lo component").distinct()
    )
