"""Graph algorithms over an edge DataFrame, iterated as DataFrame jobs.

Edges are (src, dst[, weight]) rows. Each iteration is one join and one aggregate,
and the state is checkpointed to the reliable checkpoint folder every few
iterations, so lineage (and recovery after a lost executor) stays short.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.operators import lineage



def _star(links: DataFrame, large: bool) -> DataFrame:
    """One round of hooking: neighbours move to the smallest node that their node knows.

    ``links`` has every link once with a > b. The large star looks at a node's larger
    neighbours, the small star at its smaller ones. The smallest neighbour comes from a
    partial aggregate and a join, so a node with very many links is no single task's work.
    """
    if large:
        seen = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = seen.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        moved = seen.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        low = links.groupBy("a").agg(F.min("b").alias("low"))
        moved = links.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a > b").unionByName(
            low.select("a", F.col("low").alias("b")))
    return moved.distinct()


def smallest_reachable(links: DataFrame) -> DataFrame:
    """(node, component): the smallest node reachable, for every node of the links (a, b).

    Alternates large and small stars until a round changes nothing; each round is stored in
    the checkpoint folder. Links from a node to itself are ignored.
    """
    size = F.struct(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")))
    links = lineage.cut(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = links.agg(size).first()
    while True:
        links = lineage.cut(_star(_star(links, large=True), large=False))
        after = links.agg(size).first()
        if after == before:
            break
        before = after
    roots = links.select("b").distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        roots.select(F.col("b").alias("node"), F.col("b").alias("component")))


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(node, component, component_size): component is the smallest node id reachable.

    Edges count in both directions; a node without edges is a component of its own.
    """
    reached = smallest_reachable(edges.select(F.col("src").alias("a"), F.col("dst").alias("b")))
    labels = nodes.select("node").distinct().join(reached, "node", "left").select(
        "node", F.coalesce("component", "node").alias("component"))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component").select("node", "component", "component_size")


def pagerank(nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tol: float = 1e-10,
             checkpoint_every: int = 10) -> DataFrame:
    """(node, score): the stationary scores of a damped random walk on weighted edges.

    s(b) = (1 - d)/N + d (sum_a s(a) w(a,b)/W(a) + sum over sinks a of s(a)/N), with W(a)
    the out-weight of a; sinks (W = 0) spread their score evenly. Iterates until the L1
    change is below ``tol``. Each round is one join of the edges with the scores and one
    aggregate by destination; one small action per round returns both the change and
    the sink mass for the next round. The change shrinks by ``damping`` each round, so the
    loop ends for any network.
    """
    n = nodes.count()
    out_w = edges.groupBy("src").agg(F.sum("weight").alias("_w"))
    # Each node also "sends" its own score to itself with weight 0 and carry 1, so one
    # join of the scores per round yields the new inflow, the old score and the sink flag.
    moves = edges.join(out_w, "src").select(
        "src", "dst", (F.col("weight").cast("double") / F.col("_w")).alias("p"), F.lit(0.0).alias("carry"))
    selves = nodes.select(F.col("node").alias("src"), F.col("node").alias("dst"), F.lit(0.0).alias("p"),
                          F.lit(1.0).alias("carry"))
    moves = lineage.cut(moves.unionByName(selves))
    state = lineage.cut(nodes.join(out_w.withColumnRenamed("src", "node"), "node", "left").select(
        "node", F.col("_w").isNull().alias("sink"), F.lit(1.0 / n).alias("score")))
    sink_mass = state.agg(F.sum(F.when(F.col("sink"), F.col("score")))).first()[0] or 0.0
    for i in itertools.count():
        base = (1.0 - damping) / n + damping * sink_mass / n
        sent = moves.join(state.withColumnRenamed("node", "src"), "src")
        nxt = sent.groupBy(F.col("dst").alias("node")).agg(
            F.max(F.when(F.col("carry") > 0, F.col("sink"))).alias("sink"),
            (F.lit(base) + F.lit(damping) * F.sum(F.col("p") * F.col("score"))).alias("score"),
            F.sum(F.col("carry") * F.col("score")).alias("_old"))
        nxt = lineage.cut(nxt) if (i + 1) % checkpoint_every == 0 else nxt.cache()
        delta, sink_mass = nxt.agg(F.sum(F.abs(F.col("score") - F.col("_old"))),
                                   F.sum(F.when(F.col("sink"), F.col("score")))).first()
        sink_mass = sink_mass or 0.0
        state.unpersist()
        state = nxt.drop("_old")
        if delta < tol:
            break
    return state.select("node", "score")
