"""Connected components against a brute-force union-find."""

from __future__ import annotations

import random

from trilha.operators.graph import connected_components


def _union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: min(g) for g in groups.values() for n in g}


def test_components_match_union_find(spark):
    rng = random.Random(3)
    nodes = [f"n{i:03d}" for i in range(120)]
    # a long path (many rounds for naive propagation), random edges, isolated nodes
    edges = [(nodes[i], nodes[i + 1]) for i in range(0, 40)]
    edges += [(rng.choice(nodes[40:100]), rng.choice(nodes[40:100])) for _ in range(45)]
    edges += [(nodes[60], nodes[60])]
    node_df = spark.createDataFrame([(n, n) for n in nodes], "key string, display string")
    edge_df = spark.createDataFrame(edges, "src string, dst string")
    got = {r.key: r.component for r in connected_components(node_df, edge_df).collect()}
    assert got == _union_find(nodes, edges)


def test_city_components_match_union_find_on_accepted_legs(spark, data_dir):
    from trilha.plans.children import city_connectivity_components
    from trilha.plans.silver import build_silver_trecho

    folder = f"{data_dir}/odd"
    legs = build_silver_trecho(spark, folder).toPandas()

    def node(c, u):
        # a comparable key per (city, state); the state may be missing
        return None if c is None else (c, "\x00" if u is None else "\x01" + u)

    nodes, edges = set(), []
    for r in legs.itertuples():
        a, b = node(r.origem_cidade, r.origem_uf), node(r.destino_cidade, r.destino_uf)
        nodes.update(x for x in (a, b) if x is not None)
        if a is not None and b is not None:
            edges.append((a, b))
    label = {n: f"{n[0]}/{n[1][1:]}" for n in nodes}
    comp = _union_find(sorted(nodes), edges)
    # union-find keys by node; name each component by its smallest display string
    groups = {}
    for n, root in comp.items():
        groups.setdefault(root, []).append(n)
    expected = {}
    for members in groups.values():
        name = min(label[m] for m in members)
        for m in members:
            expected[m] = (name, len(members))
    got = {node(r.cidade, r.uf): (r.component, r.size) for r in city_connectivity_components(spark, folder).collect()}
    assert got == expected
