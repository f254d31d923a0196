"""Tests that graph operators match sequential reference implementations."""

import random

from lawloom.operators.graph import connected_components, resolve_roots
from tests.support import collect_sorted_values


def test_resolve_roots_handles_long_chains_cycles_and_dangling_parents(spark):
    parents = {n: n - 1 for n in range(1, 300)} | {0: None}
    parents |= {n: n + 1 for n in range(300, 340)}
    parents |= {400: 401, 401: 402, 402: 400, 403: 400, 404: 403, 405: 405}
    parents |= dict.fromkeys(range(500, 800), 7)

    def find_root(node):
        for depth in range(len(parents)):
            if parents[node] not in parents:
                return node, parents[node], depth
            node = parents[node]
        return None, None, None

    roots_df = resolve_roots(
        spark.createDataFrame(list(parents.items()), "node long, parent long"),
        "node",
        "parent",
    )
    assert collect_sorted_values(roots_df, "node", "root", "root_parent", "depth") == [
        (n, *find_root(n)) for n in sorted(parents)
    ]


def test_resolve_roots_does_not_cross_scopes(spark):
    nodes_df = spark.createDataFrame(
        [("x", 1, 2), ("x", 2, 3), ("y", 3, 1)], "scope string, node long, parent long"
    )
    roots_df = resolve_roots(nodes_df, "node", "parent", ["scope"])
    assert collect_sorted_values(roots_df, "scope", "node", "root_parent") == [
        ("x", 1, 3),
        ("x", 2, 3),
        ("y", 3, 1),
    ]


def test_connected_components_of_path_star_and_random_graphs(spark):
    rng = random.Random(2)
    path = rng.sample(range(200), 200)
    edges = list(zip(path, path[1:], strict=False)) + [
        (n, n + 1) for n in range(200, 260)
    ]
    edges += [(350, n) for n in range(300, 400)] + [(450, 450)]
    edges += [(rng.randrange(500, 700), rng.randrange(500, 700)) for _ in range(120)]

    members = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = members[src] | members[dst]
        members.update(dict.fromkeys(merged, merged))

    components_df = connected_components(
        spark.createDataFrame(edges, "a long, b long"), "a", "b"
    )
    assert collect_sorted_values(components_df, "node", "component") == [
        (node, min(members[node])) for node in sorted(members)
    ]
