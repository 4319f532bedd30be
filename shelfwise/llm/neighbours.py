"""Nearest neighbours by cosine, through forests of random-projection trees."""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from itertools import count

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.llm.vector_slices import best_matches, deal_slices, is_finite, usual_length
from shelfwise.session import written


class Forest:
    """Trees of hyperplanes over the rows of one slice, searched through one queue."""

    def __init__(self, units: np.ndarray, trees: int, leaf_rows: int, rng: np.random.Generator):
        self.planes: list[np.ndarray] = []
        self.cuts: list[float] = []
        self.sides: list[tuple[int, int]] = []  # of each node; leaves are numbered from -1 downwards
        self.leaves: list[np.ndarray] = []
        self.roots = [self._grow(units, np.arange(len(units)), leaf_rows, rng) for _ in range(trees)]

    def _grow(self, units: np.ndarray, rows: np.ndarray, leaf_rows: int, rng: np.random.Generator) -> int:
        """Split halfway between two random rows' directions, so that a leaf never exceeds ``leaf_rows``."""
        if len(rows) <= leaf_rows:
            self.leaves.append(rows)
            return -len(self.leaves)
        a, b = units[rng.choice(rows, 2, replace=False)]
        plane = a - b if not np.array_equal(a, b) else rng.standard_normal(units.shape[1])
        plane = plane / np.linalg.norm(plane)
        side, half = units[rows] @ plane, len(rows) // 2
        order = np.argpartition(side, half)
        node = len(self.planes)
        self.planes.append(plane)
        self.cuts.append(float(side[order[half]]))
        self.sides.append((0, 0))
        self.sides[node] = (self._grow(units, rows[order[:half]], leaf_rows, rng),
                            self._grow(units, rows[order[half:]], leaf_rows, rng))
        return node

    def near(self, unit: np.ndarray) -> Iterator[np.ndarray]:
        """The rows of each leaf, nearest leaves first, whichever tree they belong to.

        All trees share one queue. Its key is the widest margin by which the way
        to a node leaves the point's side; only nodes on the way are looked at.
        """
        number = count()
        queue = [(0.0, next(number), root) for root in self.roots]
        while queue:
            far, _, node = heapq.heappop(queue)
            while node >= 0:
                margin = float(self.planes[node] @ unit) - self.cuts[node]
                left, right = self.sides[node]
                node, other = (right, left) if margin > 0 else (left, right)
                heapq.heappush(queue, (max(far, abs(margin)), next(number), other))
            yield self.leaves[-node - 1]


def _cosines(rows: np.ndarray, norms: np.ndarray, point: np.ndarray) -> np.ndarray:
    return np.einsum("ij,j->i", rows, point) / (norms * np.linalg.norm(point))


def leaves_needed(forest: Forest, rows: np.ndarray, norms: np.ndarray, points: np.ndarray,
                  k: int, recall: float) -> int:
    """How many leaves a search must visit to find the share ``recall`` of the true ``k`` nearest rows."""
    seen_after = []
    for point in points:
        missing = set(np.argsort(-_cosines(rows, norms, point), kind="stable")[:k].tolist())
        for n, leaf in enumerate(forest.near(point / np.linalg.norm(point)), 1):
            found = missing.intersection(leaf.tolist())
            seen_after += [n] * len(found)
            missing -= found
            if not missing:
                break
    return int(np.sort(seen_after)[int(np.ceil(recall * len(seen_after))) - 1]) if seen_after else 1


def through_forest(k: int, trees: int, leaf_rows: int, recall: float, tried: int, seed: int):
    """A search that reranks the rows of the nearest leaves by their exact cosine."""
    def search(ids, columns, own, points, least):
        rows = np.ascontiguousarray(columns.T)
        norms = np.linalg.norm(rows, axis=1)
        rng = np.random.default_rng(seed)
        forest = Forest(rows / norms[:, None], trees, leaf_rows, rng)
        some = rng.choice(len(points), min(tried, len(points)), replace=False)
        visited = leaves_needed(forest, rows, norms, points[some], k, recall)
        for i, point in enumerate(points):
            leaves = [leaf for leaf, _ in zip(forest.near(point / np.linalg.norm(point)), range(visited))]
            at = np.unique(np.concatenate(leaves))
            scores = _cosines(rows[at], norms[at], point)
            best = np.lexsort((ids[at], -scores))[:k]
            best = best[scores[best] >= least[i]]
            if len(best):
                yield i, at[best], scores[best]
    return search


def nearest_neighbours(spark: SparkSession, vectors: DataFrame, is_query: Column, k: int = 5,
                       trees: int = 8, leaf_rows: int = 32, recall: float = 0.96, tried: int = 60,
                       slice_rows: int = 100_000, seed: int = 7,
                       key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(query_id, rank, key, score): the ``k`` nearest rows found for each row that ``is_query`` picks.

    Nearness is the cosine in double precision, ties go to the smaller key, a
    row is never its own neighbour. The table is dealt into slices of at most
    about ``slice_rows`` rows, each with a forest of its own over all its rows.
    Vectors that are NULL, zero or hold NULL or non-finite components take no
    part, nor do those whose length isn't the most frequent one. Rows with a
    NULL key take no part.

    How many leaves a search must visit depends on the vectors and on their
    number. So in each slice ``tried`` of the queries are first compared with
    all rows, and every search visits as many leaves as hold the share
    ``recall`` of the neighbours found that way.

    Equal vectors are searched and indexed once. Only the ``k + 1`` smallest
    keys of equal vectors can be among the results, so a vector that a third
    of all rows share is no larger than any other.
    """
    given = vectors.select(F.col(key).alias("id"), F.col(vector).alias("v"), is_query.alias("asks")
                           ).filter("id IS NOT NULL AND v IS NOT NULL")
    usable = is_finite(F.col("v"), usual_length(given, "v")) & F.exists("v", lambda x: x != 0)
    valid = written(spark, given.filter(usable), "vectors")
    same = Window.partitionBy("v").orderBy("id")
    distinct = written(spark, valid.select("id", "v").withColumn("n", F.row_number().over(same))
                       .filter(F.col("n") <= k + 1)
                       .groupBy("v").agg(F.sort_array(F.collect_list("id")).alias("ids")), "distinct")
    nodes = distinct.select(F.col("ids")[0].cast("long").alias("id"), "v")
    asked = written(spark, nodes.join(valid.filter("asks").select("v").distinct(), "v").select("id", "v"), "asked")
    near = best_matches(spark, deal_slices(spark, nodes, "<f8", slice_rows), asked, "<f8", k + 1,
                        through_forest(k + 1, trees, leaf_rows, recall, tried, seed))
    ids = distinct.select(F.col("ids")[0].alias("node"), "ids", "v")
    asking = (valid.filter("asks").select(F.col("id").alias("query_id"), "v")
              .join(ids.select(F.col("node").alias("query"), "v"), "v").select("query_id", "query"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (near.join(ids.select("node", "ids"), "node")
            .select("query", "score", F.explode("ids").alias("id"))
            .join(asking, "query").filter(F.col("id") != F.col("query_id"))
            .withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(key), "score"))
