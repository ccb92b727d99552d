"""Iterative graph algorithms over an edge table, as repeated DataFrame joins and aggregations.

Nodes are airports and edges routes, so a graph has one row per distinct route however
many itineraries fly it. Each round is one distributed join plus aggregation; its result
is checkpointed to the shared folder so the lineage stays one round deep and a lost
executor never replays earlier rounds. Only a scalar (rows changed, largest change) comes
back to the driver per round.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.operators.joins import materialize


def _check_rounds(done: int, most: int) -> None:
    """Stop a run that has not converged, rather than return part of its result."""
    if done >= most:
        raise RuntimeError(f"no final result after {most} rounds")


def nodes_of(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Every node that appears as an edge's source or destination."""
    return edges.select(F.col(src).alias("node")).union(edges.select(F.col(dst).alias("node"))).distinct()


def shortest_hops(edges: DataFrame, max_rounds: int = 10_000) -> DataFrame:
    """(src, dst, hops) for every ordered pair joined by a directed path; hops counts edges.

    Breadth-first from all sources at once: each round extends the pairs first reached in
    the previous round by one edge and keeps the pairs not reached before.
    """
    e = materialize(edges.select("src", "dst").distinct())
    known = materialize(e.withColumn("hops", F.lit(1)))
    frontier = known
    hops = 1
    while True:
        _check_rounds(hops, max_rounds)
        hops += 1
        step = (
            frontier.alias("f")
            .join(e.alias("e"), F.col("f.dst") == F.col("e.src"))
            .select(F.col("f.src").alias("src"), F.col("e.dst").alias("dst"))
            .distinct()
            .join(known.select("src", "dst"), ["src", "dst"], "left_anti")
            .withColumn("hops", F.lit(hops))
        )
        frontier = materialize(step)
        if frontier.isEmpty():
            break
        known = materialize(known.unionByName(frontier))
    return known.where(F.col("src") != F.col("dst"))


def shortest_paths(edges: DataFrame, max_rounds: int = 10_000) -> DataFrame:
    """(src, dst, length) with the least total edge length over directed paths (lengths >= 0).

    Bellman-Ford from all sources at once: each round relaxes only the pairs whose length
    improved in the previous round, and stops when no pair improves.
    """
    e = materialize(edges.groupBy("src", "dst").agg(F.min("length").alias("length")))
    best = e
    improved = e
    for done in count():
        _check_rounds(done, max_rounds)
        cand = (
            improved.alias("p")
            .join(e.alias("e"), F.col("p.dst") == F.col("e.src"))
            .select(
                F.col("p.src").alias("src"),
                F.col("e.dst").alias("dst"),
                (F.col("p.length") + F.col("e.length")).alias("length"),
            )
            .groupBy("src", "dst")
            .agg(F.min("length").alias("length"))
        )
        better = cand.alias("c").join(best.alias("b"), ["src", "dst"], "left").where(
            F.col("b.length").isNull() | (F.col("c.length") < F.col("b.length"))
        ).select("src", "dst", F.col("c.length").alias("length"))
        improved = materialize(better)
        if improved.isEmpty():
            break
        kept = best.join(improved.select("src", "dst"), ["src", "dst"], "left_anti")
        best = materialize(kept.unionByName(improved))
    return best.where(F.col("src") != F.col("dst"))


def connected_components(edges: DataFrame, max_rounds: int = 10_000) -> DataFrame:
    """(node, component): the smallest node of each undirected connected component.

    Label propagation: every node repeatedly takes the smallest label among itself and
    its neighbours until no label changes.
    """
    both = materialize(
        edges.select("src", "dst").union(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()
    )
    labels = materialize(nodes_of(both).select("node", F.col("node").alias("component")))
    for done in count():
        _check_rounds(done, max_rounds)
        offered = (
            both.join(labels.withColumnRenamed("node", "src"), "src")
            .groupBy(F.col("dst").alias("node"))
            .agg(F.min("component").alias("offer"))
        )
        updated = labels.join(offered, "node", "left").select(
            "node", F.least("component", F.coalesce("offer", "component")).alias("component")
        )
        updated = materialize(updated)
        changed = updated.join(labels.withColumnRenamed("component", "old"), "node").where(
            F.col("component") != F.col("old")
        )
        labels = updated
        if changed.isEmpty():
            break
    return labels


def pagerank(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-10,
    max_rounds: int = 1_000,
) -> DataFrame:
    """(node, rank) of the weighted PageRank; ranks sum to 1.

    r(b) = (1 - d)/N + d * (sum_a r(a) w(a,b) / W(a) + D/N), with D the rank held by nodes
    without outgoing edges, spread evenly. Power iteration until the largest change of a
    round is at most ``tolerance``. Per round only two scalars reach the driver: D and the
    largest change.
    """
    e = edges.groupBy("src", "dst").agg(F.sum("weight").alias("weight"))
    out = e.groupBy("src").agg(F.sum("weight").alias("__out"))
    share = materialize(e.join(out, "src").select("src", "dst", (F.col("weight") / F.col("__out")).alias("share")))
    nodes = materialize(nodes_of(e))
    n = nodes.count()
    sinks = materialize(nodes.join(out.withColumnRenamed("src", "node"), "node", "left_anti"))
    ranks = materialize(nodes.select("node", F.lit(1.0 / n).alias("rank")))
    for done in count():
        _check_rounds(done, max_rounds)
        dangling = ranks.join(sinks, "node", "left_semi").agg(F.sum("rank")).first()[0] or 0.0
        spread = (
            ranks.withColumnRenamed("node", "src")
            .join(share, "src")
            .groupBy(F.col("dst").alias("node"))
            .agg(F.sum(F.col("rank") * F.col("share")).alias("__in"))
        )
        base = (1.0 - damping) / n + damping * dangling / n
        new = materialize(
            nodes.join(spread, "node", "left").select(
                "node", (F.lit(base) + F.lit(damping) * F.coalesce("__in", F.lit(0.0))).alias("rank")
            )
        )
        delta = new.join(ranks.withColumnRenamed("rank", "__old"), "node").agg(
            F.max(F.abs(F.col("rank") - F.col("__old")))
        ).first()[0]
        ranks = new
        if delta <= tolerance:
            break
    return ranks
