"""Connected components of an undirected graph held as an edge DataFrame.

Alternating large-star and small-star rounds (Kiveris et al., "Connected
Components in MapReduce and Beyond", 2014).  Each round rewires edges towards
smaller node ids:

* large-star: every node links each larger neighbour to the smallest id in its
  neighbourhood (itself included);
* small-star: every node links itself and its smaller neighbours to the
  smallest of them.

Components never change, and the number of rounds grows with the square of the
logarithm of the node count rather than with the component diameter.  The
graph has settled when every component is a star around its smallest node:
each node has at most one smaller neighbour, and that neighbour has none.

Rounds work on distinct edges only, so a node with many lines (a busy device or
caller) adds one edge per distinct partner.  Every round is materialised with
checkpoint(), so the lineage stays one round long and a lost executor only
recomputes the current round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logbeam.session import cut_lineage


def undirected_edges(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Each edge between different, non-null nodes once, as (hi, lo) with hi > lo."""
    e = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).where(
        F.col("a").isNotNull() & F.col("b").isNotNull() & (F.col("a") != F.col("b")))
    return e.select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")).distinct()


def _both_ways(e: DataFrame) -> DataFrame:
    return (e.select(F.col("hi").alias("u"), F.col("lo").alias("v"))
            .unionByName(e.select(F.col("lo").alias("u"), F.col("hi").alias("v"))))


def _oriented(a: str, b: str) -> list:
    return [F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")]


def large_star(e: DataFrame) -> DataFrame:
    """Link every larger neighbour v of u to m(u) = min(u, neighbours of u)."""
    adj = _both_ways(e)
    mins = adj.groupBy("u").agg(F.least(F.first("u"), F.min("v")).alias("m"))
    out = adj.where(F.col("v") > F.col("u")).join(mins, "u").select(*_oriented("v", "m"))
    return out.where(F.col("hi") != F.col("lo")).distinct()


def small_star(e: DataFrame) -> DataFrame:
    """Link u and each smaller neighbour of u to the smallest of them."""
    mins = e.groupBy("hi").agg(F.min("lo").alias("m"))
    spokes = e.join(mins, "hi").where(F.col("lo") != F.col("m")).select(*_oriented("lo", "m"))
    centre = mins.select(*_oriented("hi", "m"))
    return spokes.unionByName(centre).distinct()


def _is_star_forest(e: DataFrame) -> bool:
    per = e.groupBy("hi").agg(F.count(F.lit(1)).alias("k"), F.min("lo").alias("lo"))
    if per.where(F.col("k") > 1).limit(1).count():
        return False
    leaves = per.select(F.col("hi").alias("lo"))
    return per.join(leaves, "lo").limit(1).count() == 0


def join_component_stats(nodes: DataFrame, stats: DataFrame, size: str, share: int = 1000) -> DataFrame:
    """Join `stats`, one row per component with its number of nodes in `size`, to `nodes` by label.

    Fewer than `share` components can hold more than 1/`share` of all nodes each.
    Their rows are broadcast, so the nodes of a giant component stay where they
    are instead of meeting in one task; only the other nodes are shuffled.
    """
    stats = cut_lineage(stats)
    total = stats.agg(F.coalesce(F.sum(size), F.lit(0))).first()[0]
    is_large = F.col(size) * share > total
    large, others = F.broadcast(stats.where(is_large)), stats.where(~is_large)
    rest = nodes.join(large.select("label"), "label", "left_anti")
    return nodes.join(large, "label").unionByName(rest.join(others, "label"))


def connected_components(edges: DataFrame, nodes: DataFrame | None = None,
                         max_rounds: int = 200) -> DataFrame:
    """(node, label) for every node; label is the smallest node id in its component.

    `edges` has columns src, dst (either direction); `nodes` (column node) adds
    nodes without edges.  Raises if the graph has not settled after `max_rounds`.
    """
    e = cut_lineage(undirected_edges(edges))
    for _ in range(max_rounds):
        if _is_star_forest(e):
            break
        e = cut_lineage(small_star(large_star(e)))
    else:
        raise RuntimeError(f"connected components did not settle within {max_rounds} rounds")
    leaves = e.select(F.col("hi").alias("node"), F.col("lo").alias("label"))
    roots = e.select(F.col("lo").alias("node"), F.col("lo").alias("label"))
    labelled = leaves.unionByName(roots).distinct()
    if nodes is None:
        return labelled
    alone = nodes.select("node").distinct().join(labelled, "node", "left_anti")
    return labelled.unionByName(alone.select("node", F.col("node").alias("label")))
