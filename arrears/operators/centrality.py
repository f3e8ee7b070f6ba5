"""PageRank on a co-membership graph, where nodes are adjacent if they share a group."""

import math
from collections.abc import Iterator
from contextlib import ExitStack
from itertools import islice

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    greatest,
    lit,
    sha2,
    sort_array,
    when,
)

from arrears.operators.adjacency import Adjacency
from arrears.operators.frames import union_all
from arrears.operators.joins import lookup_join, salted_join
from arrears.operators.pairs import with_partners
from arrears.operators.ranking import keep_first
from arrears.operators.skew import find_hot_keys
from arrears.settings import PAIR_BLOCK_SIZE
from arrears.sources.scratch import materialize

# Maximum iterations chained into one query plan before materializing the state and checking convergence.
_ITERATIONS_PER_CHECK = 8

# Aggregation levels: a node, a large group, or a membership class (nodes that belong to the same large groups).
_NODE, _GROUP, _CIRCLE = range(3)


def page_rank(
    memberships: DataFrame, damping: float = 0.85, tolerance: float = 0.01
) -> DataFrame:
    """Return each ``node`` with its ``degree`` and ``rank``. Ranks average 1, with relative error below ``tolerance``.

    ``memberships`` must be materialized and have distinct ``node``, ``group`` pairs, with at least two nodes per group.
    The graph is undirected, so the iteration's eigenvalues are real and Chebyshev acceleration applies (Golub and
    Varga, 1961). This takes less than a third as many iterations as plain power iteration.
    """
    convergence_rate = damping / (1 + math.sqrt(1 - damping**2))
    with ExitStack() as cache_stack:
        graph = _Neighbourhoods(memberships, cache_stack)
        degrees = graph.sum_over_neighbours(graph.nodes, lit(1)).withColumnRenamed(
            "inflow", "degree"
        )
        state = degrees.withColumns({"rank": lit(1.0), "earlier": lit(1.0)})
        weights, num_iterations = _chebyshev_weights(damping), _ITERATIONS_PER_CHECK
        while True:
            for weight in islice(weights, num_iterations):
                state = _step(graph, state, damping, weight)
            state = materialize(state)
            residual, max_degree = state.agg(F.max("residual"), F.max("degree")).first()
            error_bound = (
                residual * _error_amplification(max_degree, damping) * (1 + tolerance)
                if max_degree
                else 0
            )
            if error_bound <= tolerance:
                return state.select("node", "degree", col("earlier").alias("rank"))
            num_iterations = min(
                _ITERATIONS_PER_CHECK,
                math.ceil(math.log(tolerance / error_bound, convergence_rate)),
            )


def _step(
    graph: "_Neighbourhoods", state: DataFrame, damping: float, weight: float
) -> DataFrame:
    """Compute the next ``rank``, keeping the current rank as ``earlier`` along with its relative ``residual``."""
    rank = col("rank")
    previous_rank = col("earlier")
    unaccelerated_rank = 1 - damping + damping * col("inflow")
    return graph.sum_over_neighbours(
        state.drop("residual"), rank / col("degree")
    ).select(
        "node",
        "degree",
        (previous_rank + weight * (unaccelerated_rank - previous_rank)).alias("rank"),
        rank.alias("earlier"),
        (F.abs(unaccelerated_rank - rank) / greatest(rank, lit(1 - damping))).alias(
            "residual"
        ),
    )


def _chebyshev_weights(damping: float) -> Iterator[float]:
    yield 1.0
    weight = 2.0
    while True:
        weight = 1 / (1 - damping**2 * weight / 4)
        yield weight


def _error_amplification(max_degree: int, damping: float) -> float:
    """Return an upper bound on the ratio of a rank's relative error to the maximum relative residual.

    A residual propagates once per step of the walks that contribute to a rank. Walks of length k contribute at most
    the node's degree times ``damping**k``, so they add little beyond the length where that falls to the minimum rank.
    """
    cutoff_length = math.log((1 - damping) / max_degree) / math.log(damping)
    return math.ceil(cutoff_length) + 1 / (1 - damping)


class _Neighbourhoods:
    """Sums a value over each node's distinct neighbours without enumerating the pairs in large groups.

    Nodes in the same set of large groups have the same neighbours in them and form a membership class (``circle``).
    A class's sum is the total of its primary group (``home``, its largest), plus the totals of the classes that share
    only other groups with it. Each node then takes its class's sum minus its own value. Only neighbours that share no
    large group need an explicit edge.
    """

    def __init__(self, memberships: DataFrame, cache_stack: ExitStack):
        group_sizes = memberships.groupBy("group").agg(count("*").alias("size"))
        large_groups = materialize(
            group_sizes.filter(
                col("size") > PAIR_BLOCK_SIZE.of(memberships.sparkSession)
            )
        )
        self.nodes = memberships.select("node").distinct()

        def cache_adjacency(start: list[str], *edges: DataFrame) -> Adjacency:
            # Self-loops propagate each node's own columns, so an iteration reads the state only once.
            all_edges = materialize(
                union_all([_edges(self.nodes, "node", "node"), *edges])
            )
            return cache_stack.enter_context(
                Adjacency(all_edges, start, spread_by="target")
            )

        if large_groups.isEmpty():
            pairs = with_partners(memberships, memberships, "group", "node")
            self._outward = cache_adjacency(
                ["node"], _edges(pairs, "partner", "node").distinct()
            )
            self._homeward = []
            return
        sized_df = materialize(
            lookup_join(
                memberships, large_groups, "group", spread_by="node", how="left"
            )
        )
        large = sized_df.filter(col("size").isNotNull())
        small = sized_df.filter(col("size").isNull()).drop("size")
        classes = _membership_classes(large)
        # A class is represented by its minimum node, which has the same large groups as every other member.
        class_groups = materialize(
            large.join(
                classes.filter(col("node") == col("circle")), "node", "left_semi"
            )
        )
        largest_groups = keep_first(class_groups, ["node"], [desc("size"), "group"])
        primary_groups = materialize(
            largest_groups.select("node", col("group").alias("home"))
        )
        self._outward = cache_adjacency(
            ["node"],
            _edges(_neighbours_in_small_groups_only(small, classes), "partner", "node"),
            _edges(large, "node", "group", _NODE, _GROUP),
            _edges(classes, "node", "circle", _NODE, _CIRCLE),
        )
        class_edges = _edges(
            _class_pairs_outside_primary_group(
                class_groups.drop("size"), primary_groups
            ),
            "partner",
            "node",
            _CIRCLE,
            _CIRCLE,
        )
        self._homeward = [
            cache_adjacency(
                ["node", "kind"],
                _edges(primary_groups, "home", "node", _GROUP, _CIRCLE),
                class_edges,
            ),
            cache_adjacency(
                ["node", "kind"], _edges(classes, "circle", "node", _CIRCLE, _NODE)
            ),
        ]

    def sum_over_neighbours(self, state: DataFrame, value: Column) -> DataFrame:
        """Add ``inflow``, the sum of ``value`` over each node's neighbours, to ``state`` (one row per node)."""
        columns = state.drop("node").columns
        is_self_loop = (col("node") == col("target")) & (col("target_kind") == _NODE)
        inflow = coalesce(F.sum(when(~is_self_loop, value)), lit(0)).alias("inflow")
        state_aggs = [
            F.max(when(is_self_loop, col(column))).alias(column) for column in columns
        ]
        messages = self._outward.follow(state)
        if not self._homeward:
            return (
                messages.groupBy("target")
                .agg(inflow, *state_aggs)
                .withColumnRenamed("target", "node")
            )

        key_renames = {"target": "node", "target_kind": "kind"}
        sums = (
            messages.groupBy(*key_renames)
            .agg(inflow, *state_aggs)
            .withColumnsRenamed(key_renames)
        )
        passthrough_aggs = [
            F.max("kind").alias("came_from"),
            *[F.max(column).alias(column) for column in columns],
        ]
        for adjacency in self._homeward:
            sums = (
                adjacency.follow(sums)
                .groupBy(*key_renames)
                .agg(F.sum("inflow").alias("inflow"), *passthrough_aggs)
            )
            sums = sums.withColumnsRenamed(key_renames)
        self_contribution = when(col("came_from") == _CIRCLE, value).otherwise(0)
        return sums.withColumn("inflow", col("inflow") - self_contribution).drop(
            "kind", "came_from"
        )


def _edges(
    df: DataFrame, start: str, end: str, kind: int = _NODE, target_kind: int = _NODE
) -> DataFrame:
    endpoints = df.select(col(start).alias("node"), col(end).alias("target"))
    return endpoints.withColumns({"kind": lit(kind), "target_kind": lit(target_kind)})


def _membership_classes(large_memberships: DataFrame) -> DataFrame:
    """Return each ``node`` with its large ``groups`` and class ID ``circle``, the minimum node with those groups."""
    nodes = large_memberships.groupBy("node").agg(
        sort_array(collect_list("group")).alias("groups")
    )
    nodes = materialize(
        nodes.withColumn("digest", sha2(col("groups").cast("string"), 256))
    )
    class_ids = nodes.groupBy("digest").agg(F.min("node").alias("circle"))
    hot_keys = find_hot_keys(nodes, "digest").spread("node")
    return materialize(
        salted_join(nodes, class_ids, "digest", left_hot=hot_keys).drop("digest")
    )


def _neighbours_in_small_groups_only(
    members: DataFrame, classes: DataFrame
) -> DataFrame:
    pairs = with_partners(members, members, "group", "node").drop("group").distinct()
    hot_keys = find_hot_keys(members, "node")
    for end, other_end in (("node", "partner"), ("partner", "node")):
        groups = classes.select("node", "groups").toDF(end, f"{end}_groups")
        pairs = salted_join(
            pairs, groups, end, "left", left_hot=hot_keys.named(end).spread(other_end)
        )
    return pairs.filter(
        ~arrays_overlap("node_groups", "partner_groups").eqNullSafe(True)
    )


def _class_pairs_outside_primary_group(
    class_groups: DataFrame, primary_groups: DataFrame
) -> DataFrame:
    joined_df = lookup_join(class_groups, primary_groups, "node", spread_by="group")
    secondary_groups = materialize(joined_df.filter(col("group") != col("home")))
    pairs = (
        with_partners(secondary_groups, class_groups, "group", "node")
        .drop("group")
        .distinct()
    )
    members = class_groups.select("node", "group", lit(True)).toDF(
        "partner", "home", "at_home"
    )
    hot_keys = find_hot_keys(class_groups, "node").named("partner").spread("node")
    return salted_join(
        pairs, members, ["partner", "home"], "left", left_hot=hot_keys
    ).filter(col("at_home").isNull())
