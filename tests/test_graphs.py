"""Test graph operators and fuzzy matching against brute force, with thresholds low enough to cover every code path."""

import random
from collections import defaultdict
from itertools import combinations, product
from unittest.mock import Mock

import pytest

from pipewell.operators import reachability
from pipewell.operators.components import connected_components
from pipewell.operators.near_spellings import find_near_spellings
from tests.rows import create_df, collect_sorted

EDGE_SCHEMA = "source string, target string"


def compute_bfs_hops(edges: list[tuple], starts: list) -> dict:
    successors = defaultdict(set)
    for source, target in edges:
        successors[source].add(target)
    hops, frontier, depth = {}, set(starts), 0
    while frontier:
        hops |= dict.fromkeys(frontier, depth)
        frontier, depth = {
            target for node in frontier for target in successors[node]
        } - hops.keys(), depth + 1
    return hops


def make_mixed_topology_edges() -> list[tuple[str, str]]:
    """Build an edge list with a long chain, a cycle, a hub, a self-loop, parallel edges and random edges."""
    rng = random.Random(3)
    chain = [f"c{n}" for n in rng.sample(range(300), 300)]
    edges = [
        *zip(chain, chain[1:]),
        *((f"r{n}", f"r{(n + 1) % 7}") for n in range(7)),
        ("self", "self"),
        ("r0", "r1"),
    ]
    edges += [(f"h{n}", "hub") for n in range(150)]
    return edges + [
        (f"x{rng.randrange(80)}", f"x{rng.randrange(80)}") for _ in range(90)
    ]


@pytest.mark.parametrize("edges_per_shard", [40, 10_000])
def test_connected_components_match_bfs(spark, edges_per_shard):
    edges = make_mixed_topology_edges()
    undirected_edges = edges + [(b, a) for a, b in edges]
    expected = {}
    for node in sorted({node for edge in edges for node in edge}):
        if node not in expected:
            expected |= dict.fromkeys(compute_bfs_hops(undirected_edges, [node]), node)
    actual = connected_components(create_df(spark, EDGE_SCHEMA, edges), edges_per_shard)
    assert collect_sorted(actual, "node", "component") == sorted(expected.items())


def run_shortest_hops(
    spark, edges: list[tuple], starts: list, remainder_edges: int
) -> list[tuple]:
    input_dfs = create_df(spark, EDGE_SCHEMA, edges), create_df(
        spark, "node string", zip(starts)
    )
    return collect_sorted(
        reachability.compute_shortest_hops(*input_dfs, remainder_edges), "node", "hops"
    )


@pytest.mark.parametrize("remainder_edges", [0, 150, 10_000])
def test_shortest_hops_match_bfs_on_mixed_topology(spark, remainder_edges):
    edges = make_mixed_topology_edges()
    starts = [edges[0][0], edges[200][0], "r3", "h1", "x1", "x2", "x3", "self", "alone"]
    assert run_shortest_hops(spark, edges, starts, remainder_edges) == sorted(
        compute_bfs_hops(edges, starts).items()
    )


@pytest.mark.parametrize("starts", [[], ["alone"]])
def test_unreachable_edges_are_never_collected(spark, monkeypatch, starts):
    monkeypatch.delattr(reachability, "_searched")
    assert run_shortest_hops(spark, make_mixed_topology_edges(), starts, 10) == [
        (start, 0) for start in starts
    ]


def test_long_branched_chain_contracts_in_few_iterations(spark, monkeypatch):
    edges = [(str(n), str(n + 1)) for n in range(1_000)]
    for n, side in product(range(1_000), "ab"):
        edges += [
            (f"inlet{n}{side}", str(n)),
            (str(n), f"offtake{n}{side}"),
            (f"offtake{n}{side}", f"farm{n}{side}"),
        ]
    contraction_spy = Mock(wraps=reachability._contracted)
    monkeypatch.setattr(reachability, "_contracted", contraction_spy)
    assert run_shortest_hops(spark, edges, ["0"], remainder_edges=0) == sorted(
        compute_bfs_hops(edges, ["0"]).items()
    )
    assert contraction_spy.call_count <= 20


@pytest.mark.parametrize("remainder_edges", [0, 100])
def test_shortest_hops_match_bfs_on_dense_graph(spark, remainder_edges):
    edges = [
        (f"{layer}-{a}", f"{layer + 1}-{b}")
        for layer in range(4)
        for a, b in product(range(4), repeat=2)
    ]
    assert run_shortest_hops(spark, edges, ["0-0"], remainder_edges) == sorted(
        compute_bfs_hops(edges, ["0-0"]).items()
    )


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, start=1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b):
            row.append(
                min(prev_row[j] + (char_a != char_b), prev_row[j + 1] + 1, row[j] + 1)
            )
    return row[-1]


@pytest.mark.parametrize("anchors_per_bucket", [2, 32])
def test_near_spellings_match_brute_force(spark, anchors_per_bucket):
    rng = random.Random(8)
    texts = {
        "".join(letters) for size in (1, 2, 3) for letters in product("a𝒜", repeat=size)
    }
    for _ in range(25):
        text = "".join(rng.choices("abé𝒜", k=rng.randint(2, 9))) + rng.choice(
            ["", "energylimited", "z" * 70]
        )
        for _ in range(5):
            texts.add(text)
            edit_index = rng.randint(0, len(text))
            text = (
                text[:edit_index]
                + rng.choice(["", "a", "𝒜"])
                + text[edit_index + rng.randint(0, 1) :]
            )
    texts.discard("")
    candidate_pairs = [
        (a, b) for a, b in combinations(sorted(texts), 2) if abs(len(a) - len(b)) < 3
    ]
    expected = [
        (a, b, distance)
        for a, b in candidate_pairs
        if (distance := edit_distance(a, b)) < 3
    ]
    actual = find_near_spellings(
        create_df(spark, "name string", zip(texts)), "name", anchors_per_bucket
    )
    assert collect_sorted(actual, "text_a", "text_b", "edit_distance") == expected
