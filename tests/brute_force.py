"""Brute-force reference implementations of the graph and text algorithms."""

import unicodedata
from collections import defaultdict
from collections.abc import Iterable
from os.path import commonprefix

import numpy as np


def edit_distance(left: str, right: str) -> int:
    """Return the Levenshtein distance, capped at 2."""
    prefix_length = len(commonprefix([left, right]))
    left = left[prefix_length:]
    right = right[prefix_length:]
    if left == right:
        return 0
    return 1 if left[1:] in (right, right[1:]) or left == right[1:] else 2


def normalise_name(name: str) -> str:
    letters = [
        letter
        for letter in unicodedata.normalize("NFD", name)
        if unicodedata.category(letter)[0] != "M"
    ]
    return " ".join("".join(letters).lower().split())


def group_by_key(pairs: Iterable[tuple]) -> dict:
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def build_adjacency(memberships: Iterable[tuple[int, int]]) -> dict[int, set[int]]:
    """Build adjacency sets from (group, node) pairs, connecting nodes that share a group."""
    adjacency = defaultdict(set)
    for members in group_by_key(memberships).values():
        for node in members:
            adjacency[node] |= set(members) - {node}
    return adjacency


def find_nearest_origins(
    graph: dict[int, set[int]], origins: Iterable[int]
) -> dict[int, tuple[int, int]]:
    """Map each reachable node to (hop count, nearest origin), breaking ties by the smallest origin."""
    nearest = {origin: (0, origin) for origin in origins}
    queue = list(nearest)
    for node in queue:
        hops, origin = nearest[node]
        for neighbour in graph[node]:
            if neighbour not in nearest or (hops + 1, origin) < nearest[neighbour]:
                nearest[neighbour] = (hops + 1, origin)
                queue.append(neighbour)
    return nearest


def find_components(graph: dict[int, set[int]]) -> dict[int, int]:
    """Map each node to the smallest node ID in its connected component."""
    components = {}
    for node in sorted(graph):
        if node not in components:
            components |= dict.fromkeys(find_nearest_origins(graph, [node]), node)
    return components


def page_rank(graph: dict[int, set[int]]) -> dict[int, float]:
    index = {node: i for i, node in enumerate(node for node in graph if graph[node])}
    coefficients = np.eye(len(index))
    for node, i in index.items():
        coefficients[[index[neighbour] for neighbour in graph[node]], i] = -0.85 / len(
            graph[node]
        )
    return dict(zip(index, np.linalg.solve(coefficients, np.full(len(index), 0.15))))
