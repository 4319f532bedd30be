"""Connected components against a union-find over the same edges."""

import math
import random

import pytest

from shelfwise.operators.graph import connected_components


def smallest_reachable(nodes, edges):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            root[n] = root[root[n]]
            n = root[n]
        return n

    for a, b in edges:
        if a is not None and b is not None:
            a, b = sorted((find(a), find(b)))
            root[b] = a
    return {n: find(n) for n in nodes}


def run(spark, nodes, edges):
    rounds = []
    out = connected_components(
        spark, spark.createDataFrame([(n,) for n in nodes], "node long"),
        spark.createDataFrame(edges, "src long, dst long"), rounds.append)
    return {r.node: r.component for r in out.collect()}, len(rounds)


def test_long_chain_with_shuffled_ids_is_one_component(spark):
    ids = list(range(400))
    random.Random(5).shuffle(ids)
    found, rounds = run(spark, ids, list(zip(ids, ids[1:])))
    assert set(found.values()) == {0}
    assert rounds <= math.ceil(math.log2(400))


@pytest.mark.parametrize("seed", [1, 2])
def test_random_graphs(spark, seed):
    rnd = random.Random(seed)
    nodes = rnd.sample(range(1000), 120)
    edges = [(rnd.choice(nodes), rnd.choice(nodes)) for _ in range(90)] + [(nodes[0], None)]
    assert run(spark, nodes, edges)[0] == smallest_reachable(nodes, edges)


def test_no_edges(spark):
    assert run(spark, [3, 1], [])[0] == {3: 3, 1: 1}
