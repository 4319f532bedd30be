"""Exact search by inner product against brute force, and the search of slices in several waves and chunks."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfwise.llm import exact_search, neighbours, vector_slices

SCHEMA = "vec_id long, embedding array<float>, score string, rank string"


def products_by_hand(rows, picked, k):
    ids = [i for i, _ in rows]
    v = np.floor(1024 * np.array([x for _, x in rows], np.float32).astype(np.float64)).astype(np.int64)
    found = {}
    for i, q in enumerate(ids):
        if picked(q):
            scores = v @ v[i]
            best = sorted((-int(scores[j]), ids[j]) for j in range(len(ids)) if j != i)[:k]
            found[q] = [(n, -s) for s, n in best]
    return found


def as_lists(rows):
    found = {}
    for r in sorted(rows, key=lambda r: (r.query_id, r["rank"])):
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    return found


@pytest.mark.parametrize("width, spread", [(1, 1.0), (13, 0.1), (32, 5000.0)])
def test_largest_products_equal_brute_force(spark, width, spread):
    rnd = np.random.default_rng(width)
    rows = [(i, (spread * rnd.standard_normal(width)).astype(np.float32).tolist()) for i in range(300)]
    rows += [(1000 + i, rows[7][1]) for i in range(25)]  # ties
    rows += [(2000, [0.0] * width)]
    odd = [(3000, None), (3010, [float("nan")] * width), (3020, [None] * width), (3030, [1.0] * (width + 1)),
           (3040, [float("inf")] * width), (3050, [3e30] * width), (None, rows[0][1]), rows[0], rows[7]]
    table = spark.createDataFrame([(*r, "a", "b") for r in rows + odd], SCHEMA)
    found = exact_search.largest_products(spark, table, F.col("vec_id") % 10 == 0, k=10).collect()
    assert as_lists(found) == products_by_hand(rows, lambda i: i % 10 == 0, 10)


def test_few_rows_and_empty_tables(spark):
    table = spark.createDataFrame([(1, [1.0], "", ""), (2, [-1.0], "", "")], SCHEMA)
    found = exact_search.largest_products(spark, table, F.lit(True), k=10)
    assert as_lists(found.collect()) == {1: [(2, -1024 ** 2)], 2: [(1, -1024 ** 2)]}
    assert exact_search.largest_products(spark, table.limit(0), F.lit(True)).count() == 0
    assert exact_search.largest_products(spark, table, F.lit(False)).count() == 0


def test_waves_and_chunks_lose_nothing(spark):
    rnd = np.random.default_rng(1)
    rows = [(i, rnd.integers(-50, 50, 12).tolist()) for i in range(1500)]
    table = spark.createDataFrame(rows, "id long, v array<long>")
    slices = vector_slices.deal_slices(spark, table, "<i8", slice_rows=50)
    assert slices.count() > 4 * spark.sparkContext.defaultParallelism
    found = vector_slices.best_matches(spark, slices, table.filter("id % 20 = 0"), "<i8", 5,
                                       exact_search.branch_and_bound(5, 4), query_rows=30).collect()
    v = np.array([x for _, x in rows])
    assert len(found) == 5 * 75
    for q in range(0, 1500, 20):
        best = sorted((-int(s), j) for j, s in enumerate(v @ v[q]) if j != q)[:5]
        assert sorted((-r.score, r.node) for r in found if r.query == q) == best


def test_forest_reaches_every_row_and_keeps_leaves_small():
    rnd = np.random.default_rng(3)
    units = rnd.standard_normal((500, 6))
    units[100:300] = units[0]  # equal rows can't be told apart by any plane
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    forest = neighbours.Forest(units, trees=3, leaf_rows=16, rng=rnd)
    leaves = list(forest.near(units[0]))
    assert max(map(len, leaves)) <= 16
    assert sorted(np.concatenate(leaves).tolist()) == sorted(list(range(500)) * 3)
