"""Test connected components and personalized PageRank against pure-Python reference implementations."""

import random
from collections import defaultdict

import pytest

from remitlake.operators.graph import connected_components, personalized_pagerank


def build_adjacency_sets(edges: set[tuple[str, str]]) -> dict[str, set[str]]:
    adjacency = defaultdict(set)
    for source, target in edges:
        adjacency[source].add(target)
        adjacency[target].add(source)
    return adjacency


def test_connected_components_match_bfs_on_chain_star_and_random_edges(spark):
    rng = random.Random(2)
    edges = {(f"chain{n:04}", f"chain{n + 1:04}") for n in range(1_500)} | {
        (f"leaf{n}", "hub") for n in range(500)
    }
    edges |= {(f"s{rng.randrange(300)}", f"m{rng.randrange(300)}") for _ in range(280)}

    adjacency = build_adjacency_sets(edges)
    expected = set()
    unvisited = set(adjacency)
    while unvisited:
        component, frontier = set(), {unvisited.pop()}
        while frontier:
            component |= frontier
            frontier = {
                neighbour for account in frontier for neighbour in adjacency[account]
            } - component
        unvisited -= component
        expected.add(frozenset(component))

    actual = defaultdict(list)
    components_df = connected_components(
        spark.createDataFrame(edges, "source string, target string")
    )
    for account, component in components_df.collect():
        actual[component].append(account)
    assert sorted(map(sorted, actual.values())) == sorted(map(sorted, expected))


@pytest.mark.parametrize(
    "seeds", [["s0", "s1", "s2"], []], ids=["with seeds", "without seeds"]
)
def test_personalized_pagerank_matches_power_iteration(spark, seeds):
    rng = random.Random(4)
    edges = {(f"s{n % 40}", f"m{rng.randrange(30)}") for n in range(90)} | {
        ("far", "away")
    }
    adjacency = build_adjacency_sets(edges)
    scores = personalization = {
        account: (account in seeds) / max(1, len(seeds)) for account in adjacency
    }
    for _ in range(7):
        scores = {
            account: 0.2 * personalization[account]
            + 0.8
            * sum(
                scores[neighbour] / len(adjacency[neighbour])
                for neighbour in neighbours
            )
            for account, neighbours in adjacency.items()
        }

    input_dfs = (
        spark.createDataFrame(edges, "source string, target string"),
        spark.createDataFrame(zip(seeds), "account string"),
    )
    actual = personalized_pagerank(*input_dfs, rounds=7, damping=0.8).collect()
    assert {row.account: row.score for row in actual} == pytest.approx(
        scores, abs=1e-15
    )
    assert {row.account: row.links for row in actual} == {
        account: len(neighbours) for account, neighbours in adjacency.items()
    }
