"""Test graph jobs against brute-force reference implementations."""

import itertools
import random
import unicodedata
from collections import Counter, defaultdict

import pytest

from playmart.operators.components import with_components
from playmart.operators.teams import TeamNetwork
from playmart.plans.companies import company_influence, developer_name_clusters
from playmart.storage.tables import create_small_df
from tests.comparison import assert_rows_equal, collect_rows, fetch_sql_rows


def find_connected_components(nodes, edges):
    component_by_node = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in component_by_node[a]:
            merged = component_by_node[a] | component_by_node[b]
            component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node


def is_one_edit_apart(a, b):
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_connected_components_of_long_chain_star_and_isolated_nodes(large):
    chain = random.Random(1).sample(range(1500), 1500)
    edges = [
        *itertools.pairwise(chain),
        *((2000, leaf) for leaf in range(2001, 2800)),
        (3000, 3000),
        (3001, 3002),
        (3002, 3001),
    ]
    nodes = {node for edge in edges for node in edge} | {4000}
    nodes_by_component = defaultdict(set)
    graph_dfs = create_small_df(large, zip(nodes), "node int"), create_small_df(
        large, [*edges, (4000, None)], "a int, b int"
    )
    for row in with_components(graph_dfs[0], "node", graph_dfs[1]).collect():
        nodes_by_component[row.component].add(row.node)
    assert set(map(frozenset, nodes_by_component.values())) == set(
        find_connected_components(nodes, edges).values()
    )


@pytest.mark.parametrize(
    ("session", "data"),
    [("large", "odd_dir"), ("spark", "sample_dir"), ("spark", "empty_dir")],
)
def test_developer_name_clusters_match_brute_force(request, session, data):
    data_dir = request.getfixturevalue(data)
    query = "SELECT developer_name, count(*) FROM {games} WHERE developer_name <> 'Unknown' GROUP BY 1"
    counts = dict(fetch_sql_rows(data_dir, query, games="games"))
    normalized = {
        name: "".join(
            c for c in name.lower() if c.isalpha() or unicodedata.category(c) == "Nd"
        )
        for name in counts
    }

    def is_match(a, b):
        return a == b != "" or (min(len(a), len(b)) >= 8 and is_one_edit_apart(a, b))

    clusters = find_connected_components(
        counts,
        [
            (a, b)
            for a, b in itertools.combinations(counts, 2)
            if is_match(normalized[a], normalized[b])
        ],
    )
    expected = [
        (
            name,
            counts[name],
            min(cluster, key=lambda member: (-counts[member], member)),
            len(cluster),
        )
        for name, cluster in clusters.items()
    ]
    assert_rows_equal(
        developer_name_clusters(request.getfixturevalue(session), data_dir), expected
    )


@pytest.mark.parametrize(
    ("session", "data", "iterations"),
    [("large", "odd_dir", 3), ("spark", "sample_dir", 20), ("spark", "empty_dir", 1)],
)
def test_company_influence_matches_reference_pagerank(
    request, session, data, iterations
):
    data_dir = request.getfixturevalue(data)
    adjacency = defaultdict(Counter)
    for (companies,) in fetch_sql_rows(
        data_dir, "SELECT developers || publishers FROM {games}", games="games"
    ):
        for a, b in itertools.permutations(set(companies) - {"Unknown"}, 2):
            adjacency[a][b] += 1
    scores = {name: 1 / len(adjacency) for name in adjacency}
    for _ in range(iterations):
        score_per_weight = {
            name: scores[name] / adjacency[name].total() for name in adjacency
        }
        scores = {
            name: 0.15 / len(adjacency)
            + 0.85
            * sum(
                score_per_weight[partner] * weight
                for partner, weight in partners.items()
            )
            for name, partners in adjacency.items()
        }
    result_df = company_influence(
        request.getfixturevalue(session), data_dir, iterations
    )
    assert_rows_equal(
        result_df, [(name, len(adjacency[name]), scores[name]) for name in adjacency]
    )


def test_partner_counts_avoid_pair_explosion_for_large_team(spark):
    teams_df = create_small_df(
        spark,
        [(list(range(100_000)), 1), ([0, 1, -1], 1)],
        "members array<int>, weight bigint",
    )
    counts_df = TeamNetwork(teams_df).partner_counts().groupBy("partner_count").count()
    assert sorted(collect_rows(counts_df)) == [(2, 1), (99_999, 99_998), (100_000, 2)]


def test_partner_counts_avoid_pair_explosion_for_overlapping_large_teams(large):
    rows = [(list(range(100_000)), 1), (list(range(10_000, 105_000)), 1)]
    counts_df = TeamNetwork(
        create_small_df(large, rows, "members array<int>, weight bigint")
    ).partner_counts()
    expected = [(94_999, 5_000), (99_999, 10_000), (104_999, 90_000)]
    assert sorted(collect_rows(counts_df.groupBy("partner_count").count())) == expected
