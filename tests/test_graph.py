"""Check the graph algorithms against pure Python reference implementations."""

import random
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from halfstar.operators import graph
from tests.support import (
    make_ratings_df,
    collect_sorted_rows,
    parametrize_runs,
    to_sorted_tuples,
    usable,
)


def compute_k_core(rows, min_degree):
    edges = {(user, item) for _, user, item, *_ in rows}
    while True:
        user_degrees, item_degrees = Counter(user for user, _ in edges), Counter(
            item for _, item in edges
        )
        remaining_edges = {
            (user, item)
            for user, item in edges
            if min(user_degrees[user], item_degrees[item]) >= min_degree
        }
        if remaining_edges == edges:
            return sorted(row for row in rows if row[1:3] in edges)
        edges = remaining_edges


def label_connected_components(rows):
    neighbors = defaultdict(set)
    for _, user, item, *_ in rows:
        neighbors["user", user].add(("item", item))
        neighbors["item", item].add(("user", user))
    labeled_nodes = []
    while neighbors:
        component, frontier = set(), {next(iter(neighbors))}
        while frontier:
            component |= frontier
            frontier = set().union(*map(neighbors.pop, frontier)) - component
        user_ids = [node_id for kind, node_id in component if kind == "user"]
        labeled_nodes += [
            (*node, min(user_ids), len(user_ids), len(component) - len(user_ids))
            for node in component
        ]
    return sorted(labeled_nodes)


def edges_to_ratings(edges):
    return [(key, user, item, 3.0, 0) for key, (user, item) in enumerate(edges)]


@parametrize_runs("dense_core", "sample", "awkward")
def test_k_core(run):
    rows = list(usable(run.folder).itertuples(index=False, name=None))
    assert to_sorted_tuples(run.result) == compute_k_core(rows, 5)


@parametrize_runs("rating_components", "sample", "awkward")
def test_connected_components(run):
    assert to_sorted_tuples(run.result) == label_connected_components(
        usable(run.folder).itertuples(index=False, name=None)
    )


def test_k_core_pruning_cascades_and_ignores_duplicate_edges(spark):
    cycle_edges = [(0, 0), (0, 1), (1, 0), (1, 1)]
    path_edges = [(user, item) for user in range(2, 5) for item in (user - 1, user)]
    core = graph.k_core_ratings(
        make_ratings_df(spark, edges_to_ratings(cycle_edges + path_edges + path_edges)),
        min_links=2,
    )
    assert collect_sorted_rows(core, "user_id", "item_id") == cycle_edges


def test_k_core_of_star_graph_is_empty(spark):
    star_ratings = edges_to_ratings((user, 0) for user in range(9))
    assert graph.k_core_ratings(make_ratings_df(spark, star_ratings)).isEmpty()


@pytest.mark.parametrize("links_per_task", [0, 500])
def test_components_converge_in_few_iterations_on_long_paths(
    spark, monkeypatch, links_per_task
):
    calls = []
    original_contraction = graph._contraction
    monkeypatch.setattr(graph, "LINKS_PER_TASK", links_per_task)
    monkeypatch.setattr(
        graph,
        "_contraction",
        lambda *args: calls.append(1) or original_contraction(*args),
    )
    node_ids = random.Random(2).sample(range(10**6), 2001)
    edges = [
        (node_ids[i], node_ids[i + offset])
        for i in range(2000)
        for offset in (0, 1)
        if i != 700
    ]
    rows = edges_to_ratings(edges)
    assert collect_sorted_rows(
        graph.components(make_ratings_df(spark, rows))
    ) == label_connected_components(rows)
    assert 0 < len(calls) <= 12


def test_later_k_core_iterations_scan_only_remaining_edges(spark, monkeypatch):
    cycle_edges = [(0, 0), (0, 1), (1, 0), (1, 1)]
    leaf_edges = [(user, 0) for user in range(100, 600)]
    rows = edges_to_ratings(
        cycle_edges
        + leaf_edges
        + [(user, item) for user in range(2, 6) for item in (user - 1, user)]
    )
    scan_sizes, original_lookup = [], graph.lookup

    def lookup_spy(edges, nodes, *args):
        if len(nodes.columns) == 1:
            scan_sizes.append(
                sum(pq.read_metadata(file).num_rows for file in edges.inputFiles())
            )
        return original_lookup(edges, nodes, *args)

    monkeypatch.setattr(graph, "lookup", lookup_spy)
    assert collect_sorted_rows(
        graph.k_core_ratings(make_ratings_df(spark, rows), min_links=2)
    ) == compute_k_core(rows, 2)
    assert (
        scan_sizes[0] == len(rows) and max(scan_sizes[1:]) <= 12 and len(scan_sizes) > 8
    )
