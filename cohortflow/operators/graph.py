"""Connected components with the alternating large-star / small-star method.

Kiveris, Lattanzi, Mirrokni, Rastogi, Vassilvitskii, "Connected Components in MapReduce and
Beyond" (SoCC 2014). Each round is two aggregations and two joins over the edge list; the
number of rounds grows with the logarithm of the component size, not with its diameter as in
plain label propagation. Every round's edge list is checkpointed to the shared checkpoint
folder so the plan's lineage stays short and a lost executor recomputes one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from cohortflow.session import cut_lineage


def _canonical(edges: DataFrame, a: str, b: str) -> DataFrame:
    return edges.select(
        F.greatest(F.col(a), F.col(b)).alias("hi"), F.least(F.col(a), F.col(b)).alias("lo")
    ).filter(F.col("hi") != F.col("lo")).distinct()


def _large_star(e: DataFrame) -> DataFrame:
    # m(u) = min of u and all its neighbours; each larger neighbour v of u is linked to m(u).
    nb = e.select(F.col("hi").alias("node"), F.col("lo").alias("nb")).unionByName(
        e.select(F.col("lo").alias("node"), F.col("hi").alias("nb")))
    m = nb.groupBy("node").agg(F.least(F.min("nb"), F.col("node")).alias("m"))
    linked = e.join(m, e["lo"] == m["node"], "inner").select("hi", F.col("m").alias("lo"))
    return _canonical(linked, "hi", "lo")


def _small_star(e: DataFrame) -> DataFrame:
    # For u, N = smaller neighbours and u; every member of N is linked to min(N).
    m = e.groupBy("hi").agg(F.min("lo").alias("m"))
    j = e.join(m, "hi", "inner")
    out = j.select(F.col("lo").alias("a"), F.col("m").alias("b")).unionByName(
        m.select(F.col("hi").alias("a"), F.col("m").alias("b")))
    return _canonical(out, "a", "b")


def _state(e: DataFrame) -> Row:
    return e.agg(F.count("*"), F.bit_xor(F.xxhash64("hi", "lo")), F.sum(F.col("lo") % 1000003)).first()


def connected_components(nodes: DataFrame, edges: DataFrame, node: str = "node",
                         src: str = "src", dst: str = "dst") -> DataFrame:
    """Label every node with the smallest node id of its component: (node, component).

    Rounds go on until one changes no edge. Each component is then a star around its smallest
    node, so every other node has exactly one edge and gets exactly one label.
    """
    e = cut_lineage(_canonical(edges, src, dst))
    before, now = None, _state(e)
    while now != before and now[0]:
        e = cut_lineage(_small_star(_large_star(e)))
        before, now = now, _state(e)
    labels = e.select(F.col("hi").alias(node), F.col("lo").alias("component"))
    return (nodes.select(node).distinct()
            .join(labels, node, "left")
            .select(node, F.coalesce(F.col("component"), F.col(node)).alias("component")))
