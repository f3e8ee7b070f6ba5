"""Multi-source shortest paths, where nodes that share a group are one hop apart."""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    shiftright,
    struct,
    substr,
    xxhash64,
    zeroifnull,
)

from arrears.operators.adjacency import Adjacency
from arrears.operators.frames import union_all
from arrears.operators.joins import lookup_join, salted_join
from arrears.operators.skew import HotKeys, find_hot_keys
from arrears.sources.scratch import materialize

# Contracting a vertex of at most this degree adds no more edges than it removes.
_LOW_DEGREE_THRESHOLD = 3


def nearest_origins(
    memberships: DataFrame, origins: DataFrame, plain_levels: int = 16
) -> DataFrame:
    """Return each reachable ``node`` with its nearest ``origin`` (lowest id on ties) and the distance in ``hops``.

    ``memberships`` must be materialized and hold distinct ``node``, ``group`` pairs. Breadth-first search (BFS) runs
    on the bipartite node-group graph, so the cost is linear rather than quadratic in group size. A search deeper
    than ``plain_levels`` indicates long chains. Later iterations also contract those chains, so each takes a
    logarithmic number of iterations regardless of graph size.
    """
    levels = [
        materialize(
            origins.select("node", lit(0).alias("hops"), col("node").alias("origin"))
        )
    ]
    if _expand_frontier(memberships, levels, plain_levels):
        with_hops = lookup_join(
            memberships, union_all(levels[:-1]), "node", spread_by="group", how="left"
        )
        levels.append(
            _contracting_search(
                with_hops.filter(col("hops").isNull()), levels[-1], len(levels) - 1
            )
        )
    return union_all(levels)


def _expand_frontier(
    memberships: DataFrame, levels: list[DataFrame], max_steps: int
) -> bool:
    """Append up to ``max_steps`` BFS levels to ``levels`` and return whether more may remain."""
    min_origin = F.min("origin").alias("origin")
    with Adjacency(memberships, ["node"], "group") as groups, Adjacency(
        memberships, ["group"], "node"
    ) as members:
        for _ in range(max_steps):
            reached_groups = groups.follow(levels[-1]).groupBy("group").agg(min_origin)
            candidates = members.follow(reached_groups).select(
                "node", lit(len(levels)).alias("hops"), "origin"
            )
            # The graph is undirected, so a revisited node can only come from the last two levels.
            best = (
                union_all([candidates, *levels[-2:]])
                .groupBy("node")
                .agg(F.min("hops").alias("hops"), min_origin)
            )
            next_level = materialize(best.filter(col("hops") == len(levels)))
            if next_level.count() == 0:
                return False
            levels.append(next_level)
    return True


def _vertex_id(kind: str) -> Column:
    """Build a vertex id, prefixed with the first letter of ``kind`` to distinguish nodes from groups."""
    return concat(lit(kind[0]), kind)


def _contracting_search(
    memberships: DataFrame, frontier: DataFrame, frontier_hops: int
) -> DataFrame:
    """Find the nodes beyond ``frontier`` by propagating each vertex's ``best`` label until convergence.

    An edge between a node and its group has length 1, so a hop has length 2.
    """
    endpoints = memberships.select(
        _vertex_id("node").alias("source"), _vertex_id("group").alias("target")
    )
    edges = materialize(
        endpoints.union(endpoints.select("target", "source")).withColumn(
            "length", lit(1)
        )
    )
    initial_label = struct(lit(0).alias("length"), "origin").alias("best")
    labels = frontier.select(_vertex_id("node").alias("source"), initial_label)
    hot_keys = find_hot_keys(edges, "source")
    next_label = struct(
        (col("best.length") + col("length")).alias("length"), "best.origin"
    ).alias("best")
    for seed in count():
        reached = salted_join(
            edges, labels, "source", left_hot=hot_keys.spread("target")
        )
        candidates = [
            reached.select(col("target").alias("source"), next_label),
            labels.withColumn("before", col("best")),
        ]
        min_labels = [F.min(name).alias(name) for name in ("best", "before")]
        labels = materialize(union_all(candidates).groupBy("source").agg(*min_labels))
        if labels.filter(~col("best").eqNullSafe(col("before"))).isEmpty():
            break
        edges = materialize(_bypassed(edges, hot_keys, seed))
    return labels.filter(
        col("source").startswith("n") & (col("best.length") > 0)
    ).select(
        substr("source", lit(2)).cast("bigint").alias("node"),
        (frontier_hops + shiftright("best.length", 1)).alias("hops"),
        "best.origin",
    )


def _bypassed(edges: DataFrame, hot_keys: HotKeys, seed: int) -> DataFrame:
    """Contract an independent set of low-degree vertices, replacing their outgoing edges with shortcuts.

    A contracted vertex keeps its incoming edges, so it still receives a label but no longer delays propagation.
    """
    low_degree = (
        edges.groupBy("target")
        .count()
        .filter(col("count") <= _LOW_DEGREE_THRESHOLD)
        .select("target")
    )
    incoming = materialize(
        salted_join(
            edges,
            low_degree,
            "target",
            left_hot=hot_keys.named("target").spread("source"),
        )
    )
    outranked = incoming.filter(
        xxhash64("source", lit(seed)) <= xxhash64("target", lit(seed))
    )
    low_degree_sources = incoming.select(col("target").alias("source")).distinct()
    blocked = salted_join(
        outranked, low_degree_sources, "source", left_hot=hot_keys.spread("target")
    ).select("target")
    selected = incoming.join(blocked, "target", "left_anti").select(
        "source", "target", "length"
    )
    joined = salted_join(
        edges,
        selected.toDF("start", "source", "lead"),
        "source",
        "left",
        left_hot=hot_keys.spread("target"),
    )
    length = (col("length") + zeroifnull("lead")).alias("length")
    shortcuts = joined.select(
        coalesce("start", "source").alias("source"), "target", length
    )
    return (
        shortcuts.filter("source != target")
        .groupBy("source", "target")
        .agg(F.min("length").alias("length"))
    )
