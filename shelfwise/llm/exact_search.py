"""Exact top-k search by inner product, with branch and bound over blocks of dimensions."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.llm.vector_slices import best_matches, deal_slices, is_finite, usual_length
from shelfwise.session import written


def _mass_left(columns: np.ndarray, starts: list[int]) -> np.ndarray:
    """For each block of dimensions, the length of what a vector has from that block on."""
    squares = np.add.reduceat(np.square(columns, dtype=np.float64), starts, axis=0)
    return np.sqrt(np.cumsum(squares[::-1], axis=0)[::-1])


def branch_and_bound(k: int, block: int):
    """A search for the ``k`` rows of largest inner product with each query.

    Products are summed ``block`` dimensions at a time. What the dimensions
    still to come can add lies within the product of the lengths that the query
    and the row have left. Rows that can't reach the ``k`` best any more are
    dropped after each block, and the others move together.
    """
    def search(ids, columns, own, points, least):
        starts = list(range(0, len(columns), block))
        left = _mass_left(columns, starts)
        points_left = _mass_left(points.T, starts)
        # Sums below 2**53 are exact as floats, which are faster.
        exact = left[0].max() * points_left[0].max() < 2 ** 53
        columns, points = (x.astype(np.float64) if exact else x for x in (columns, points))
        for i, point in enumerate(points):
            rows = np.flatnonzero(ids != own[i])
            sums = np.zeros(len(rows), columns.dtype)
            for b, at in enumerate(starts):
                sums += point[at:at + block] @ columns[at:at + block, rows]
                if b + 1 == len(starts):
                    break
                slack = points_left[b + 1, i] * left[b + 1, rows] * (1 + 1e-9) + 1
                needed = least[i]
                if len(rows) > k:
                    needed = max(needed, np.partition(sums - slack, -k)[-k])
                near = sums + slack >= needed
                rows, sums = rows[near], sums[near]
            near = np.flatnonzero(sums >= least[i])
            near = near[np.lexsort((ids[rows[near]], -sums[near]))[:k]]
            if len(near):
                yield i, rows[near], sums[near].astype(np.int64)
    return search


def largest_products(spark: SparkSession, vectors: DataFrame, is_query: Column, k: int = 10,
                     scale: int = 1024, block: int = 8, slice_rows: int = 250_000,
                     key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(query_id, rank, key, score): the ``k`` rows of largest inner product for each row that ``is_query`` picks.

    Components count as whole numbers, ``floor(scale * x)``, so scores are
    exact. Ties go to the smaller key, and a row never matches itself. With
    fewer than ``k`` other rows all are returned.

    Vectors that are NULL or hold NULL or non-finite components take no part,
    nor do rows with a NULL key, vectors whose length isn't the most frequent
    one, and those so long (2**31 and more, scaled) that a score might not fit
    into 64 bits. If a key stands in several rows, its smallest vector counts.
    An empty table gives an empty result.
    """
    given = vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).alias("v"),
                           is_query.alias("asks")).filter("id IS NOT NULL AND v IS NOT NULL")
    whole = F.transform("v", lambda x: F.floor(x.cast("double") * scale))
    length = F.aggregate("v", F.lit(0.0), lambda total, x: total + F.pow(x.cast("double") * scale, F.lit(2)))
    fit = (given.filter(is_finite(F.col("v"), usual_length(given, "v"))).filter(length < 2.0 ** 61)
           .select("id", "asks", whole.alias("v"))
           .groupBy("id").agg(F.min("v").alias("v"), F.max("asks").alias("asks")))
    rows = written(spark, fit, "vectors")
    found = best_matches(spark, deal_slices(spark, rows.select("id", "v"), "<i8", slice_rows),
                         rows.filter("asks").select("id", "v"), "<i8", k, branch_and_bound(k, block))
    order = Window.partitionBy("query").orderBy(F.desc("score"), "node")
    return found.select(F.col("query").alias("query_id"), F.row_number().over(order).alias("rank"),
                        F.col("node").alias(key), "score")
