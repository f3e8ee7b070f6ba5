"""Cached edge lists for iterative graph traversal."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from arrears.operators.skew import find_hot_keys
from arrears.settings import SHUFFLE_PARTITIONS


class Adjacency:
    """A cache of materialized edges, partitioned and sorted by source so each iteration shuffles only the nodes.

    Edges of high-degree nodes are salted by ``spread_by``. A lost cache partition is recomputed from the materialized
    edges. Use this class as a context manager, and materialize any results you need before exiting.
    """

    def __init__(self, edges: DataFrame, start: Sequence[str], spread_by: str):
        self._hubs = find_hot_keys(edges, start[0]).spread(spread_by)
        self._keys = [*start, "_hub_slice"] if self._hubs else list(start)
        if self._hubs:
            edges = edges.withColumn("_hub_slice", self._hubs.own_slice())
        partitioned_edges = edges.repartition(
            SHUFFLE_PARTITIONS.of(edges.sparkSession), *self._keys
        )
        self._edges = partitioned_edges.sortWithinPartitions(*self._keys)

    def __enter__(self) -> "Adjacency":
        self._edges.persist().count()
        return self

    def __exit__(self, *exc_info) -> None:
        self._edges.unpersist()

    def follow(self, nodes: DataFrame) -> DataFrame:
        """Return the outgoing edges of ``nodes``, each joined with its source node's columns."""
        if self._hubs:
            nodes = nodes.withColumn("_hub_slice", self._hubs.every_slice())
        return self._edges.join(nodes.hint("merge"), self._keys).drop("_hub_slice")
