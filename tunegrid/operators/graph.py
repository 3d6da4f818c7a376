"""Iterative graph algorithms on DataFrames of nodes and undirected edges.

Both algorithms run as a loop of joins and aggregates. Every step is written
with ``checkpoint()`` to the session's checkpoint folder: that cuts the
lineage, so a lost executor recomputes at most one step, and the plan the
optimizer sees stays the same size however many steps run (a persisted but
uncut loop slows down exponentially with the plan depth).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _both_ways(edges: DataFrame, a: str, b: str, weight: str | None = None) -> DataFrame:
    cols_ab = [F.col(a).alias("src"), F.col(b).alias("dst")]
    cols_ba = [F.col(b).alias("src"), F.col(a).alias("dst")]
    if weight is not None:
        cols_ab.append(F.col(weight).cast("double").alias("w"))
        cols_ba.append(F.col(weight).cast("double").alias("w"))
    return edges.select(*cols_ab).unionByName(edges.select(*cols_ba))


def connected_components(nodes: DataFrame, edges: DataFrame, node: str = "id",
                         a: str = "a", b: str = "b", hops_per_round: int = 3,
                         max_rounds: int = 10_000) -> DataFrame:
    """``(node, component)``: every node labelled with the smallest id in its component.

    Min-label propagation with pointer jumping. A round chains
    ``hops_per_round`` hops lazily (each node takes the smallest label among
    itself and its neighbours; each hop reads the previous labels once), then
    one jump (each node takes the label of its label, which roughly halves
    long chains), and is checkpointed: one job per round, and the plan never
    grows past one round. The loop stops after a round that moves no label.
    """
    ids = nodes.select(F.col(node).alias("v")).distinct()
    # Adjacency with a self-loop per node, so one join offers a node its own label too.
    adj = _both_ways(edges, a, b).unionByName(ids.select(F.col("v").alias("src"),
                                                         F.col("v").alias("dst")))
    adj = adj.distinct().checkpoint(eager=True)
    labels = ids.select("v", F.col("v").alias("label")).checkpoint(eager=True)

    def hop(current: DataFrame) -> DataFrame:
        return adj.join(current.withColumnRenamed("v", "dst"), "dst").groupBy("src").agg(
            F.min("label").alias("label")).withColumnRenamed("src", "v")

    for _ in range(max_rounds):
        moved = labels
        for _ in range(hops_per_round):
            moved = hop(moved)
        jumped = moved.alias("h").join(moved.alias("t"), F.col("h.label") == F.col("t.v"), "left") \
            .select(F.col("h.v").alias("v"),
                    F.least(F.col("h.label"), F.coalesce(F.col("t.label"), F.col("h.label")))
                    .alias("label"))
        jumped = jumped.join(labels.withColumnRenamed("label", "old"), "v").select(
            "v", "label", (F.col("label") != F.col("old")).alias("moved")).checkpoint(eager=True)
        changed = jumped.where("moved").limit(1).count()
        labels = jumped.drop("moved")
        if changed == 0:
            break
    else:
        raise RuntimeError(f"components still change after {max_rounds} rounds")
    return labels.select(F.col("v").alias(node), F.col("label").alias("component"))


def pagerank(edges: DataFrame, a: str = "a", b: str = "b", weight: str = "w",
             damping: float = 0.85, tol: float = 1e-10, check_every: int = 10,
             max_steps: int = 10_000) -> DataFrame:
    """``(node, score)``: weighted PageRank on an undirected graph given as edges.

    Each edge links both ways; a node passes its score to its neighbours in
    proportion to edge weight. Teleport is uniform, scores sum to 1, and the
    loop stops once no score changes by ``tol`` or more in one step. Nodes are
    the edge endpoints, so every node has an edge and none is dangling.

    Steps are chained lazily, ``check_every`` at a time: each step reads the
    previous scores once, so the plan grows by one join per step, and the last
    step of each group is compared with the one before it and checkpointed,
    which runs the whole group as one job and cuts the plan.
    """
    adj = _both_ways(edges, a, b, weight).groupBy("src", "dst").agg(F.sum("w").alias("w"))
    out_w = adj.groupBy("src").agg(F.sum("w").alias("out_w"))
    share = adj.join(out_w, "src").select("src", "dst", (F.col("w") / F.col("out_w")).alias("p"))
    share = share.checkpoint(eager=True)
    n = share.select("src").distinct().count()
    if n == 0:
        return share.select(F.col("src").alias("node"), F.lit(0.0).alias("score"))
    base = (1.0 - damping) / n
    scores = share.select(F.col("src").alias("node")).distinct().select(
        "node", F.lit(1.0 / n).alias("score")).checkpoint(eager=True)

    def step(current: DataFrame) -> DataFrame:
        passed = share.join(current.withColumnRenamed("node", "src"), "src").groupBy("dst").agg(
            F.sum(F.col("score") * F.col("p")).alias("inflow"))
        return passed.select(F.col("dst").alias("node"),
                             (F.lit(base) + F.lit(damping) * F.col("inflow")).alias("score"))

    for done in range(1, max_steps + 1):
        nxt = step(scores)
        if done % check_every:
            scores = nxt
            continue
        nxt = nxt.join(scores.withColumnRenamed("score", "old"), "node").select(
            "node", "score", F.abs(F.col("score") - F.col("old")).alias("delta"))
        nxt = nxt.checkpoint(eager=True)
        delta = nxt.agg(F.max("delta")).first()[0]
        scores = nxt.drop("delta")
        if delta < tol:
            break
    else:
        raise RuntimeError(f"scores still change by {tol} after {max_steps} steps")
    return scores
