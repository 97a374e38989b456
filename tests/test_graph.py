"""Test graph algorithms against Python references, covering hubs, long paths and many components."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import combinations, pairwise, permutations
from random import Random

import numpy as np

from tallychain.graph import communities
from tallychain.graph.communities import louvain_communities
from tallychain.graph.components import connected_components
from tallychain.graph.forest import find_ancestors, find_roots
from tallychain.graph.pagerank import pagerank
from tallychain.graph.strong import strongly_connected_components
from tallychain.graph.trails import earliest_arrivals
from tallychain.graph.triangles import count_directed_triangles
from tallychain.storage import scratch
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    collect_sorted_rows,
    make_parquet_df,
)

EDGE_SCHEMA = "src long, dst long"


def random_edges(seed: int, num_vertices: int, max_edges: int) -> set[tuple[int, int]]:
    """Generate random directed edges, about a third of which are incident to vertex 0."""
    rng = Random(seed)
    endpoints = [
        0 if rng.random() < 0.2 else rng.randrange(num_vertices)
        for _ in range(2 * max_edges)
    ]
    return {
        (src, dst)
        for src, dst in zip(endpoints[::2], endpoints[1::2], strict=True)
        if src != dst
    }


def compute_reachability(edges) -> dict[int, set[int]]:
    successors = defaultdict(set)
    reachable = defaultdict(set)
    for src, dst in edges:
        successors[src].add(dst)
    for start in list(successors):
        frontier = {start}
        while (
            frontier := set().union(*(successors[vertex] for vertex in frontier))
            - reachable[start]
        ):
            reachable[start] |= frontier
    return reachable


def as_groups(membership_df) -> set[frozenset]:
    groups = defaultdict(set)
    for vertex, group_id in membership_df.collect():
        groups[group_id].add(vertex)
    return set(map(frozenset, groups.values()))


def test_connected_components(spark):
    edges = random_edges(1, 150, 90) | set(pairwise(range(1_000, 1_400))) | {(7, 7)}
    reachable = compute_reachability(
        {edge for pair in edges if pair != (7, 7) for edge in (pair, pair[::-1])}
    )
    components_df = connected_components(make_parquet_df(spark, edges, EDGE_SCHEMA))
    assert_same_rows(
        components_df.collect(),
        [(vertex, min(component)) for vertex, component in reachable.items()],
    )


def test_strongly_connected_components(spark):
    long_cycle = {*pairwise(range(100, 140)), (139, 100), (3, 100)}
    chained_two_cycles = {
        edge
        for n in range(200, 216, 2)
        for edge in ((n, n + 1), (n + 1, n), (n, n + 2))
    }
    edges = random_edges(2, 60, 75) | long_cycle | chained_two_cycles
    reachable = compute_reachability(edges)
    expected = {
        frozenset(u for u in list(reachable[v]) if v in reachable[u])
        for v in list(reachable)
    }
    assert as_groups(
        strongly_connected_components(make_parquet_df(spark, edges, EDGE_SCHEMA))
    ) == expected - {frozenset()}


def test_counts_directed_triangles(cluster):
    edges = random_edges(3, 25, 220)
    expected = Counter(
        a for a, b, c in permutations(range(25), 3) if {(a, b), (b, c), (c, a)} <= edges
    )
    assert_same_rows(
        count_directed_triangles(
            make_parquet_df(cluster, edges, EDGE_SCHEMA)
        ).collect(),
        expected.items(),
    )


def test_pagerank_matches_power_iteration(cluster):
    edges = [
        (src, dst, 1 + src * dst % 7)
        for src, dst in random_edges(4, 20, 120)
        if src < 15
    ]
    weights = np.zeros((20, 20))
    for src, dst, weight in edges:
        weights[src, dst] = weight
    weights[weights.sum(axis=1) == 0] = 1
    scores = np.full(20, 1 / 20)
    for _ in range(4):
        scores = 0.15 / 20 + 0.85 * scores @ (
            weights / weights.sum(axis=1, keepdims=True)
        )
    ranks_df = pagerank(
        make_parquet_df(cluster, edges, f"{EDGE_SCHEMA}, weight long"), iterations=4
    )
    assert_same_rows(ranks_df.collect(), enumerate(scores.tolist()))


def test_finds_roots_and_ancestors_in_deep_forest(spark):
    path = [(node, node - 1 if node else None) for node in range(300)]
    forest_df = make_parquet_df(
        spark, [*path, (500, None), (501, 500), (502, 70)], "node long, parent long"
    )
    expected_roots = [(node, 0, node) for node in range(300)] + [
        (500, 500, 0),
        (501, 500, 1),
        (502, 0, 71),
    ]
    assert collect_sorted_rows(find_roots(forest_df)) == expected_roots
    ancestors_df = find_ancestors(
        forest_df, make_parquet_df(spark, [(502,), (20,), (500,)], "node long")
    )
    assert collect_sorted_rows(ancestors_df) == [
        (node,) for node in (*range(71), 500, 502)
    ]


def test_earliest_arrivals_respect_time_order_and_max_hops(spark):
    edges = [("s", "a", 9), ("s", "b", 1), ("b", "a", 2), ("a", "c", 2), ("c", "d", 5)]
    edges += [("a", "too early", 1), ("b", "s", 3)]
    arrivals_df = earliest_arrivals(
        make_parquet_df(spark, edges, "src string, dst string, time long"),
        make_parquet_df(spark, [("s",)], "vertex string"),
        max_hops=3,
    )
    assert collect_sorted_rows(arrivals_df) == [("a", 1, 2), ("b", 1, 1), ("c", 3, 2)]


def test_louvain_recovers_cliques_connected_by_hub(spark):
    cliques = [frozenset(range(start, start + 8)) for start in range(10, 60, 10)]
    edges = [pair for clique in cliques for pair in combinations(clique, 2)]
    edges += [(0, vertex) for clique in cliques for vertex in clique]
    groups = as_groups(louvain_communities(make_parquet_df(spark, edges, EDGE_SCHEMA)))
    assert {group - {0} for group in groups} - {frozenset()} == set(cliques)


def test_louvain_does_not_broadcast_graph_data(spark, monkeypatch):
    cliques = [frozenset(range(4)), frozenset(range(4, 9))]
    edges = [(3, 4), *(pair for clique in cliques for pair in combinations(clique, 2))]
    plans, original_write = [], scratch._write

    def record_plan_and_write(df, path):
        plans.append(get_physical_plan(df))
        return original_write(df, path)

    monkeypatch.setattr(scratch, "_write", record_plan_and_write)
    communities_df = louvain_communities(make_parquet_df(spark, edges, EDGE_SCHEMA))
    assert (
        as_groups(communities_df) == set(cliques)
        and communities_df.sparkSession is spark
    )
    assert sum("BroadcastExchange" in plan for plan in plans) == 0 < len(plans)


def test_salting_hub_edges_does_not_change_louvain_assignments(spark, monkeypatch):
    edges = {edge for pair in random_edges(5, 30, 70) for edge in (pair, pair[::-1])}
    edges_df = make_parquet_df(
        spark, [(*edge, 1.0) for edge in edges], f"{EDGE_SCHEMA}, weight double"
    )
    degrees = Counter(src for src, _ in edges)
    singleton_communities = [
        (src, float(degree), src) for src, degree in degrees.items()
    ]
    initial_df = make_parquet_df(
        spark, singleton_communities, "src long, degree double, home long"
    )

    def run_two_sweeps() -> list[tuple]:
        with communities._sweep_context(
            edges_df, initial_df.drop("home"), float(len(edges))
        ) as sweep:
            return collect_sorted_rows(
                sweep(scratch.materialize(sweep(initial_df, True)), False)
            )

    unsalted_rows = run_two_sweeps()
    assert len(unsalted_rows) == len(degrees) and any(
        src != community for src, _, community, *_ in unsalted_rows
    )
    hubs_df = make_parquet_df(
        spark, [(src, 2) for src, _ in degrees.most_common(4)], "src long, _lanes long"
    )
    monkeypatch.setattr(communities, "hot_keys", lambda df, keys: hubs_df)
    assert run_two_sweeps() == unsalted_rows
