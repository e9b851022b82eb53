"""Weakly connected components by alternating large-star and small-star rounds.

Minimum-label propagation needs one round per hop, which is hopeless on long
chains. The large-star / small-star contraction of Kiveris et al. (*Connected
Components in MapReduce and Beyond*, SoCC 2014) converges in O(log^2 n) rounds and
ends with every component as a star around its smallest node.

Each round is a handful of shuffles on the edge list. The neighbourhood minimum is a
grouped ``min`` (partially aggregated on every task) joined back to the edges,
rather than a window, so a node that collects a third of all edges is split by
adaptive skew handling instead of landing on one task. Every round's edges are
written to the shared checkpoint folder (replacing the previous round's copy), so
lineage stays one round deep and a lost executor recomputes at most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverbed.session import Rounds, checkpoint_root


def _canonical(pairs: DataFrame) -> DataFrame:
    """Undirected edges as (big, small) with big > small, deduplicated; loops dropped."""
    return (pairs.where(F.col("u") != F.col("v"))
            .select(F.greatest("u", "v").alias("big"), F.least("u", "v").alias("small"))
            .distinct())


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect every strictly larger neighbour of u to the minimum of u's closed neighbourhood."""
    both = (edges.select(F.col("big").alias("u"), F.col("small").alias("v"))
            .unionByName(edges.select(F.col("small").alias("u"), F.col("big").alias("v"))))
    mins = both.groupBy("u").agg(F.min("v").alias("m"))
    out = (both.where(F.col("v") > F.col("u")).join(mins, "u")
           .select(F.col("v").alias("u"), F.least("m", "u").alias("v")))
    return _canonical(out)


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect u and its smaller neighbours to the minimum of those neighbours."""
    mins = edges.groupBy("big").agg(F.min("small").alias("m"))
    joined = edges.join(mins, "big")
    out = (joined.select(F.col("small").alias("u"), F.col("m").alias("v"))
           .unionByName(joined.select(F.col("big").alias("u"), F.col("m").alias("v"))))
    return _canonical(out)


def _is_star_forest(edges: DataFrame) -> bool:
    """True when every larger end has exactly one smaller end and no smaller end is itself
    a larger end: each component is then a star around its minimum."""
    roles = (edges.select(F.col("big").alias("node"), F.lit(1).alias("as_big"), F.lit(0).alias("as_small"))
             .unionByName(edges.select(F.col("small").alias("node"), F.lit(0).alias("as_big"),
                                       F.lit(1).alias("as_small"))))
    bad = (roles.groupBy("node")
           .agg(F.sum("as_big").alias("n_big"), F.max("as_small").alias("is_small"))
           .where((F.col("n_big") > 1) | ((F.col("n_big") >= 1) & (F.col("is_small") == 1))))
    return bad.isEmpty()


def connected_components(vertices: DataFrame, links: DataFrame) -> DataFrame:
    """Weakly connected components: (nodeId, componentId = smallest id in the component).

    ``vertices`` has an ``id`` column; ``links`` has ``src`` and ``dst`` among those ids
    (direction, loops and repeats do not matter). Isolated vertices are components of
    one. Runs as many rounds as that takes.
    """
    checkpoint_root(vertices.sparkSession)
    rounds = Rounds(vertices.sparkSession, "components")
    edges = _canonical(links.select(F.col("src").alias("u"), F.col("dst").alias("v")))
    # A round leaves a star forest unchanged, so convergence is tested after each
    # round rather than before the first one.
    while True:
        edges = rounds.keep(_small_star(_large_star(edges)))
        if _is_star_forest(edges):
            break
    assigned = edges.select(F.col("big").alias("nodeId"), F.col("small").alias("componentId"))
    return (vertices.select(F.col("id").alias("nodeId")).distinct()
            .join(assigned, "nodeId", "left")
            .select("nodeId", F.coalesce("componentId", "nodeId").alias("componentId")))
