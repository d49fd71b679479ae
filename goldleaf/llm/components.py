"""Connected components of a graph given as a DataFrame of edges, by joins and aggregations only."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from goldleaf.llm.storage import cut

#: A node with more than this part of all edges is a hub, so there are at most a few thousand hubs.
HUB_SHARE = 1 / 1000


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (columns ``a``, ``b``) with the smallest node it can reach.

    Returns ``node`` and ``component``, one row per node; a node that has an edge only to itself
    is its own component, edges with a null end are ignored.  Two steps alternate until
    nothing changes: every node hands its larger neighbours to its smallest one, then its
    smaller ones.  Each step keeps at most one edge per old edge and needs only the minimum per
    node, so a hub with very many neighbours is aggregated before it is shuffled and no
    neighbour list is ever gathered; its edges are joined where they are, without being dealt by node.  The number of steps grows with the logarithm of the size
    of the components.
    """
    links = edges.where("a is not null and b is not null").select(F.col("a"), F.col("b"))
    links = cut(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    seen = None
    while True:
        state = links.agg(F.count("*"), *(F.sum(F.pmod(F.xxhash64(*ends), F.lit(1 << 28))) for ends in ("ab", "ba"))).first()
        if state == seen or not state[0]:
            break
        seen = state
        hub = state[0] * HUB_SHARE
        links = cut(_towards_smallest(_towards_smallest(links, hub, larger=True), hub, larger=False))
    return (links.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .union(links.select("b", "b")).groupBy("node").agg(F.min("component").alias("component")))


def _towards_smallest(links: DataFrame, hub: float, larger: bool) -> DataFrame:
    """Link each node's larger neighbours, or its smaller ones and itself, to the smallest of all of them."""
    if larger:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).where("a <> b")
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"), F.count("*").alias("n"))
        moved = _with_least(both.where("b > a"), least, hub)
    else:
        least = links.groupBy("a").agg(F.min("b").alias("least"), F.count("*").alias("n"))
        moved = _with_least(links, least, hub).union(least.select("a", "least"))
    alone = links.where("a = b")
    return moved.where("a <> b").union(alone).distinct()


def _with_least(links: DataFrame, least: DataFrame, hub: float) -> DataFrame:
    """Link the neighbour ``b`` of every edge to the ``least`` of its node ``a``; nodes with more than ``hub`` edges are broadcast."""
    hubs = F.broadcast(least.where(F.col("n") > hub))
    joined = links.join(hubs, "a").unionByName(links.join(hubs, "a", "left_anti").join(least, "a"))
    return joined.select(F.col("b").alias("a"), F.col("least").alias("b"))
