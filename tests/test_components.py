"""Connected components against union-find on chains, stars and random graphs."""

import random

import pytest

from skuflow.operators.components import connected_components


def union_find(edges):
    parent = {}

    def root(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    return {x: root(x) for x in list(parent)}


def chain(order):
    return list(zip(order, order[1:]))


rng = random.Random(5)
shuffled = rng.sample(range(200), 200)
zigzag = [x for pair in zip(range(100), range(199, 99, -1)) for x in pair]
GRAPHS = {
    "ascending chain": chain(range(200)),
    "random chain": chain(shuffled),
    "zigzag chain": chain(zigzag),
    "star with the greatest node in the middle": [(500, i) for i in range(60)],
    "random graph": [(rng.randrange(300), rng.randrange(300)) for _ in range(200)],
    "loops and repeats": [(1, 1), (2, 3), (3, 2), (2, 3)],
}


@pytest.mark.parametrize("name", GRAPHS)
def test_components_match_union_find(spark, name):
    edges = GRAPHS[name]
    df = spark.createDataFrame([*edges, (None, 7)], "src long, dst long")
    found = {r.node: r.component for r in connected_components(df).collect()}
    assert found == union_find(edges)


def test_no_edges(spark):
    assert connected_components(spark.createDataFrame([], "src long, dst long")).count() == 0
