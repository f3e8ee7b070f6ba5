import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

from arrears.jobs import debtors as jobs
from arrears.operators import centrality, reach
from arrears.operators.components import connected_components
from arrears.operators.reach import nearest_origins
from tests import brute_force
from tests.comparison import fetch
from tests.frames import make_df, collect_row_set, collect_rows


def build_codebtor_graph(input_dir: str) -> dict[int, set[int]]:
    return brute_force.build_adjacency(
        fetch(input_dir, "SELECT numcda, idpessoa FROM liability")
    )


def test_codebtor_groups_match_brute_force(spark, awkward_dir):
    group_by_person = brute_force.find_components(build_codebtor_graph(awkward_dir))
    sizes = Counter(group_by_person.values())
    sql = "SELECT min(idpessoa), balance FROM liability WHERE balance NOT NULL GROUP BY numcda, balance"
    balance_rows = fetch(awkward_dir, sql)
    balances = brute_force.group_by_key(
        (group_by_person[person], balance) for person, balance in balance_rows
    )
    totals = {group: sum(amounts) for group, amounts in balances.items()}
    expected = {
        (person, group, sizes[group], totals.get(group))
        for person, group in group_by_person.items()
    }
    assert collect_row_set(jobs.codebtor_groups(spark, awkward_dir)) == expected


def test_codebtor_reach_matches_brute_force(spark, awkward_dir):
    sql = "SELECT idpessoa FROM liability GROUP BY ALL ORDER BY count(*) DESC, idpessoa LIMIT 10"
    origins = fetch(awkward_dir, sql)
    expected = brute_force.find_nearest_origins(
        build_codebtor_graph(awkward_dir), [origin for (origin,) in origins]
    )
    assert collect_row_set(jobs.codebtor_reach(spark, awkward_dir)) == {
        (node, *nearest) for node, nearest in expected.items()
    }


def test_page_rank_is_within_one_percent_of_exact_solution(spark, data_dir):
    graph = build_codebtor_graph(data_dir)
    expected = brute_force.page_rank(graph)
    result = collect_row_set(jobs.codebtor_influence(spark, data_dir))
    assert sorted((node, degree) for node, degree, _ in result) == sorted(
        (node, len(graph[node])) for node in expected
    )
    assert {node: rank for node, _, rank in result} == pytest.approx(expected, rel=0.01)


def test_chain_and_star_graphs_contract_to_one_component_each(spark, as_if_large):
    chain = random.Random(0).sample(range(1, 400), 399)
    edges = [
        *zip(chain, chain[1:]),
        *[(2**63 - 1, -leaf) for leaf in range(400)],
        (500, 500),
    ]
    labels = collect_rows(
        connected_components(make_df(spark, "a bigint, b bigint", edges)),
        "component",
        "node",
    )
    components = sorted(
        sorted(nodes) for nodes in brute_force.group_by_key(labels).values()
    )
    assert components == [[*range(-399, 1), 2**63 - 1], sorted(chain), [500]]


@pytest.mark.parametrize("length", [7, 3001])
def test_chain_nodes_resolve_to_nearest_origin_in_bounded_rounds(
    spark, configure, calls_of, length
):
    configure({"spark.arrears.taskEdges": "30"})
    rounds = calls_of(reach, "_bypassed")
    memberships = [
        (edge + offset, edge) for edge in range(length - 1) for offset in (0, 1)
    ] + [(-1, -1), (-2, -1)]
    origins_df = make_df(spark, "node bigint", [(0,), (length - 1,)])
    nearest_df = nearest_origins(
        make_df(spark, "node bigint, group bigint", memberships),
        origins_df,
        plain_levels=3,
    )
    assert collect_row_set(nearest_df) == {
        (node, *min((node, 0), (length - 1 - node, length - 1)))
        for node in range(length)
    }
    assert len(rounds) <= 24


def test_branch_contraction_matches_brute_force(spark, as_if_large):
    branches = [[0, *range(start, start + 12)] for start in range(100, 900, 100)]
    memberships = [
        (node, edge[1])
        for branch in branches
        for edge in pairwise(branch)
        for node in edge
    ]
    memberships += [(node, -1) for node in (104, *range(1000, 1040))]
    origins_df = make_df(spark, "node bigint", [(0,)])
    nearest_df = nearest_origins(
        make_df(spark, "node bigint, group bigint", memberships),
        origins_df,
        plain_levels=3,
    )
    expected = brute_force.find_nearest_origins(
        brute_force.build_adjacency((group, node) for node, group in memberships), [0]
    )
    assert collect_row_set(nearest_df) == {
        (node, *nearest) for node, nearest in expected.items()
    }


def test_page_rank_is_accurate_without_pairing_nodes_with_identical_memberships(
    spark, calls_of
):
    pair_dfs = calls_of(centrality, "with_partners")
    clique = range(3000)
    memberships = [
        *((node, group) for node in clique for group in (1, 2)),
        (0, 3),
        (-1, 3),
    ]
    ranks = collect_row_set(
        centrality.page_rank(make_df(spark, "node bigint, group bigint", memberships))
    )
    # PageRank equations for the leaf, its neighbour, and each remaining clique node.
    coefficients = [
        [1, -0.85 / 3000, 0],
        [-0.85, 1, -0.85],
        [0, -0.85 / 3000, 1 - 0.85 * 2998 / 2999],
    ]
    leaf_rank, neighbour_rank, clique_rank = (
        pytest.approx(rank, rel=0.01)
        for rank in np.linalg.solve(coefficients, [0.15] * 3)
    )
    assert sorted(ranks) == [
        (-1, 1, leaf_rank),
        (0, 3000, neighbour_rank),
        *((node, 2999, clique_rank) for node in clique[1:]),
    ]
    assert sum(df.count() for df in pair_dfs) == 2
