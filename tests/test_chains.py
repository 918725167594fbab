"""Tests for root finding and connected components, compared with plain Python reference implementations."""

import random
import re

from feedgate.operators.chains import find_roots, connected_components
from tests.support import to_multiset, make_df


def trace_to_root(parents, start):
    node = start
    for hops in range(len(parents)):
        if parents[node] not in parents:
            return start, node, hops, "origin" if parents[node] is None else "dangling"
        node = parents[node]
    return start, None, None, "cycle"


def test_find_roots_matches_reference_traversal(spark, either_join):
    rng = random.Random(0)
    parents = {
        node: None if rng.random() < 0.1 else rng.randrange(-20, 200)
        for node in range(200)
    }
    long_chain = {1000: None} | {node: node - 1 for node in range(1001, 1070)}
    cycle_with_tail = {2000: 2002} | {node: node - 1 for node in range(2001, 2010)}
    parents |= long_chain | cycle_with_tail | dict.fromkeys(range(3000, 3150), 1069)
    roots_df = find_roots(make_df(spark, parents.items(), "id INT, parent INT"))
    assert to_multiset(
        roots_df.select("id", "last", "hops", "chain_end")
    ) == to_multiset(trace_to_root(parents, node) for node in parents)


def test_connected_components_labels_nodes_with_min_id(spark, either_join):
    rng = random.Random(0)
    path = rng.sample(range(1000, 1040), 40)
    edges = [(rng.randrange(200), rng.randrange(200)) for _ in range(120)] * 2
    edges += [
        *zip(path, path[1:]),
        (500, 500),
        *((2100, leaf) for leaf in range(2000, 2100)),
    ]

    labels = {node: node for edge in edges for node in edge}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    expected = [(node, label) for node, label in labels.items() if node != label]
    assert to_multiset(
        connected_components(make_df(spark, edges, "a INT, b INT"))
    ) == to_multiset(expected)


def test_size_estimates_do_not_compound_across_iterations(spark, capsys):
    find_roots(
        spark.range(10).selectExpr("id", "nullif(id - 1, -1) AS parent")
    ).explain("cost")
    assert set(re.findall(r"sizeInBytes=[0-9.]+(.*?B)", capsys.readouterr().out)) <= {
        " B",
        " KiB",
    }


def test_empty_graph_has_no_components(spark):
    assert connected_components(make_df(spark, [], "a INT, b INT")).isEmpty()
