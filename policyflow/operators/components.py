"""Connected components of links or of shared groups, by alternating star steps.

Every step replaces a node's links by links to the smallest node it can see.
The large-star step hands that smallest node to the larger neighbours, the
small-star step to the smaller ones; repeated in turn they flatten a chain of n
links in a number of rounds that grows with the logarithm of n. The loop ends
when a round changes nothing, however long that takes.

The smallest neighbour of a node linked to very many others comes from a
partially aggregated minimum. The join that sends it back is not split: unless
the minima are small enough to broadcast, all links of such a node meet in one
task, which sorts and spills but takes its time. The links are checkpointed to the shared
folder after every round, which also lets a round restart when an executor is
lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from policyflow.session import checkpoint_root


def connected_components(memberships: DataFrame, node: str = "node", group: str = "group") -> DataFrame:
    """(node, component) for every node in `memberships`; nodes that share a group are connected, transitively.

    The component is the smallest node id in it. Null groups connect nothing; repeated rows change nothing.
    """
    pairs = memberships.select(F.col(node).alias("node"), F.col(group).alias("group")).distinct()
    first = pairs.where(F.col("group").isNotNull()).groupBy("group").agg(F.min("node").alias("first"))
    links = pairs.join(first, "group").select(F.col("node").alias("a"), F.col("first").alias("b"))
    found = linked_components(links, "a", "b")
    nodes = pairs.select("node").distinct()
    return nodes.join(found, "node", "left").select(
        F.col("node").alias(node), F.coalesce("component", "node").alias("component")
    )


def linked_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) for every node linked to a smaller one; the component is the smallest node it reaches.

    A node that is not listed is the smallest of its own component. Links count in both directions. Null ends and links of a node to itself are ignored, and an empty
    table gives an empty result.
    """
    checkpoint_root(links.sparkSession)
    edges = (
        links.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("component"))
        .distinct()
        .checkpoint()
    )
    state = _state(edges)
    while True:
        edges = _small_star(_large_star(edges)).checkpoint()
        previous, state = state, _state(edges)
        if state == previous:
            return edges


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("component", "node"))
    smallest = both.groupBy("node").agg(F.min("component").alias("least")).select("node", F.least("node", "least").alias("least"))
    return (
        both.join(smallest, "node")
        .where(F.col("component") > F.col("node"))
        .select(F.col("component").alias("node"), F.col("least").alias("component"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    smallest = edges.groupBy("node").agg(F.min("component").alias("least"))
    moved = (
        edges.join(smallest, "node")
        .where(F.col("component") != F.col("least"))
        .select(F.col("component").alias("node"), F.col("least").alias("component"))
    )
    return moved.union(smallest).distinct()


def _state(edges: DataFrame) -> tuple:
    """Row count and an order-free hash sum: equal for two rounds only when no link changed."""
    digest = F.sum(F.xxhash64("node", "component").cast("decimal(38,0)"))
    return tuple(edges.agg(F.count(F.lit(1)), digest).first())
