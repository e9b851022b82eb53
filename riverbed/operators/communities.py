"""Iterative graph algorithms: PageRank over client transfers and label propagation.

Both iterate joins and grouped aggregates over DataFrames. Ranks and labels are
written to the shared checkpoint folder every round (replacing the round before),
so the plan never grows with the number of iterations and a lost executor costs
one round at most.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverbed.session import Rounds, checkpoint_root, materialize


def pagerank(vertices: DataFrame, arcs: DataFrame, damping: float = 0.85, tol: float = 1e-6,
             max_iter: int = 2000, unroll: int = 10) -> DataFrame:
    """PageRank with uniform teleport and dangling mass spread evenly over all vertices.

    ``vertices`` has ``id``; ``arcs`` has ``a``, ``b``, ``w`` (weight) between vertices.
    The fixed point of r = (1 - d) / N + d * (P^T r + S / N), S being the rank held by
    vertices without out-arcs, is c * x where x solves x = 1 + d * P^T x and the scalar
    c makes the ranks sum to 1. The transition table is kept hash-partitioned and sorted
    by source in memory (spilling to disk), so an iteration merges the rank vector into it
    in place and shuffles only the partial sums per target. The vector is never broadcast:
    that would pass it through the driver in every iteration. Iterating x needs
    no global scalar per step, so ``unroll`` iterations run as one job (one shuffle
    each) and only their last change comes back to the driver. The transition table
    carries a zero-weight self row per vertex, so every vertex keeps a row and the
    previous iterate is referenced once. Each job's last iterate is written to the
    shared checkpoint folder (replacing the previous one), which keeps the plan
    ``unroll`` steps deep. Stops when no vertex moves by more than ``tol`` relative to
    itself; raises after ``max_iter`` iterations.
    """
    checkpoint_root(vertices.sparkSession)
    ids = vertices.select("id").distinct()
    out_w = arcs.groupBy("a").agg(F.sum("w").alias("w_out"))
    moves = arcs.join(out_w.hint("merge"), "a").select(
        "a", "b", (F.col("w") / F.col("w_out")).alias("p"), F.lit(False).alias("self"))
    selves = ids.select(F.col("id").alias("a"), F.col("id").alias("b"), F.lit(0.0).alias("p"),
                        F.lit(True).alias("self"))
    spark = vertices.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    transitions = (materialize(moves.unionByName(selves), "pagerank_transitions")
                   .repartition(parts, "a").sortWithinPartitions("a").persist(StorageLevel.MEMORY_AND_DISK))
    rounds = Rounds(spark, "pagerank")
    x = rounds.keep(selves.select(F.col("a").alias("id"), F.lit(1.0).alias("x")))
    done = 0
    while done < max_iter:
        step = x
        for _ in range(unroll):
            step = (transitions.join(step.select(F.col("id").alias("a"), "x").hint("merge"), "a")
                    .groupBy(F.col("b").alias("id"))
                    .agg((F.lit(1.0) + F.lit(damping) * F.sum(F.col("x") * F.col("p"))).alias("x"),
                         F.max(F.when(F.col("self"), F.col("x"))).alias("old")))
        step = rounds.keep(step)
        done += unroll
        change = step.agg(F.max(F.abs(F.col("x") - F.col("old")) / F.col("x"))).first()[0]
        x = step.select("id", "x")
        if change is None or change < tol:
            transitions.unpersist()
            total = x.agg(F.sum("x")).first()[0]
            if total is None:
                return x.select("id", F.lit(0.0).alias("rank"))
            return x.select("id", (F.col("x") / F.lit(total)).alias("rank"))
    transitions.unpersist()
    raise RuntimeError(f"PageRank did not converge in {max_iter} iterations")


def label_propagation(nodes: DataFrame, edges: DataFrame, rounds: int = 5) -> DataFrame:
    """Synchronous label propagation for exactly ``rounds`` rounds.

    Every node starts with its own id; each round it adopts the community most
    frequent among its neighbours (one vote per incident edge, a self-loop voting
    once for the node itself), ties to the smallest value. Votes are counted with a
    grouped count on (node, community) and the winner picked with a grouped max, both
    partially aggregated, so hub nodes do not concentrate on one task. Labels are merged
    in, as broadcasting them would pass them through the driver in every round.
    """
    checkpoint_root(nodes.sparkSession)
    votes_from = materialize(edges.select(F.col("src").alias("node"), F.col("dst").alias("nbr"))
                             .unionByName(edges.where(F.col("src") != F.col("dst"))
                                          .select(F.col("dst").alias("node"), F.col("src").alias("nbr"))),
                             "label_votes")
    stored = Rounds(nodes.sparkSession, "label_propagation")
    labels = stored.keep(nodes.select("id", F.col("id").alias("community")))
    for _ in range(rounds):
        tallies = (votes_from.join(labels.select(F.col("id").alias("nbr"), "community").hint("merge"), "nbr")
                   .groupBy("node", "community").agg(F.count("*").alias("votes")))
        best = (tallies.groupBy("node")
                .agg(F.max(F.struct("votes", (-F.col("community")).alias("neg"))).alias("top"))
                .select(F.col("node").alias("id"), (-F.col("top.neg")).alias("won")))
        labels = stored.keep(labels.join(best.hint("merge"), "id", "left")
                             .select("id", F.coalesce("won", "community").alias("community")))
    return labels
