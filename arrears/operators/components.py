"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    min_by,
    shiftrightunsigned,
    when,
    xxhash64,
)

from arrears.operators.frames import as_single_group
from arrears.operators.joins import salted_join
from arrears.operators.skew import HotKeys, find_hot_keys
from arrears.settings import TASK_EDGES
from arrears.sources.scratch import materialize


def spanning_edges(
    memberships: DataFrame, group_col: str, member_col: str
) -> DataFrame:
    """Return edges ``a``, ``b`` from each member to its group's minimum member.

    These give the same connectivity as all pairs within each group. ``memberships`` must be materialized.
    """
    hot_keys = find_hot_keys(memberships, group_col).spread(member_col)
    memberships = memberships.select(group_col, member_col).distinct()
    min_members = memberships.groupBy(group_col).agg(
        F.min(member_col).alias("b"), count("*").alias("members")
    )
    joined_df = salted_join(
        memberships, min_members.where(col("members") > 1), group_col, left_hot=hot_keys
    )
    return joined_df.select(col(member_col).alias("a"), "b").where(col("a") != col("b"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected edges ``a``, ``b`` with its ``component``, a representative node's ID.

    Each iteration merges every node into a neighbour or itself, which is expected to remove a constant fraction of
    the nodes regardless of topology. The iteration count therefore grows with the logarithm of the graph's size, not
    with its diameter. Once the contracted graph is small enough, it is labelled in a single task.
    """
    max_task_edges = TASK_EDGES.of(edges.sparkSession)
    edges, merge_history = materialize(edges), []
    while not merge_history or edges.count() > max_task_edges:
        merges, hot_keys = _choose_merges(edges, seed=len(merge_history))
        edges = materialize(_contract_edges(edges, merges, hot_keys))
        merge_history.append((merges, hot_keys))

    labels = _label_small_graph(edges)
    for merges, hot_keys in reversed(merge_history):
        parent_labels = labels.withColumnRenamed("node", "into")
        joined_df = salted_join(
            merges,
            parent_labels,
            "into",
            "left",
            left_hot=hot_keys.named("into").spread("node"),
        )
        labels = joined_df.select(
            "node", coalesce("component", "into").alias("component")
        )
    return labels


def with_component_summary(
    nodes: DataFrame, id_col: str, edges: DataFrame, aggs: Sequence[Column]
) -> DataFrame:
    """Add the per-component aggregates ``aggs`` to each row of ``nodes``. An isolated node is its own component."""
    labels = connected_components(edges).withColumnRenamed("node", id_col)
    labelled_df = materialize(
        nodes.join(labels, id_col, "left").withColumn(
            "component", coalesce("component", id_col)
        )
    )
    hot_keys = find_hot_keys(labelled_df, "component").spread(id_col)
    summaries = labelled_df.groupBy("component").agg(*aggs)
    return salted_join(labelled_df, summaries, "component", left_hot=hot_keys).drop(
        "component"
    )


def _choose_merges(edges: DataFrame, seed: int) -> tuple[DataFrame, HotKeys]:
    """Return each ``node`` with its merge target ``into``, along with the hot keys (high-degree nodes).

    The target is the first of the node and its neighbours in a pseudorandom order that puts hot keys first.
    """
    directed_edges = (
        edges.select("a", "b").union(edges.select("b", "a")).toDF("node", "neighbour")
    )
    hot_keys = find_hot_keys(directed_edges, "node")

    def priority(column: str) -> Column:
        node_hash = shiftrightunsigned(xxhash64(column, lit(seed)), 1)
        return when(hot_keys.named(column).matches(), -node_hash).otherwise(node_hash)

    candidate = when(
        priority("neighbour") < priority("node"), col("neighbour")
    ).otherwise(col("node"))
    merge_target = min_by(candidate, least(priority("neighbour"), priority("node")))
    return (
        materialize(directed_edges.groupBy("node").agg(merge_target.alias("into"))),
        hot_keys,
    )


def _contract_edges(
    edges: DataFrame, merges: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    for end, other_end in (("a", "b"), ("b", "a")):
        edges = salted_join(
            edges,
            merges.toDF(end, f"new_{end}"),
            end,
            left_hot=hot_keys.named(end).spread(other_end),
        )
    endpoints = [
        least("new_a", "new_b").alias("a"),
        greatest("new_a", "new_b").alias("b"),
    ]
    return edges.where(col("new_a") != col("new_b")).select(*endpoints).distinct()


def _label_small_graph(edges: DataFrame) -> DataFrame:
    """Run union-find in one task, linking roots to their minimum adjacent root and compressing paths until stable."""

    def label_components(edges_pdf: pd.DataFrame) -> pd.DataFrame:
        nodes, endpoint_indices = np.unique(
            edges_pdf[["a", "b"]].to_numpy(), return_inverse=True
        )
        a, b = endpoint_indices.reshape(-1, 2).T
        root = np.arange(len(nodes))
        while (root[a] != root[b]).any():
            np.minimum.at(
                root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
            )
            while (root != root[root]).any():
                root = root[root]
        return pd.DataFrame({"node": nodes, "component": nodes[root]})

    return as_single_group(edges).applyInPandas(
        label_components, "node bigint, component bigint"
    )
