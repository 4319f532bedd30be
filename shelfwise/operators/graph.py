"""Connected components of an edge table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.session import written


def connected_components(spark: SparkSession, nodes: DataFrame, edges: DataFrame,
                         on_round: Callable[[int], None] | None = None) -> DataFrame:
    """(node, component): the smallest node id of each node's component.

    ``nodes`` has a column node, ``edges`` has src and dst in any direction;
    repeated edges, loops and edges with a NULL end change nothing.

    In each round every component that still has an edge hooks onto its
    smallest neighbour. Following these choices always ends in a pair that
    picked each other, and its smaller member is the smallest id of the merged
    tree, so it becomes the root. Pointer jumping flattens the trees, the edges
    are rewritten between roots, and the loop ends when none is left. Every
    round at least halves the components that have an edge, whatever the
    diameter. Both directions of an edge come from one reading of ``edges``, since
    a one-way edge could close a longer cycle. ``on_round`` is called with the number of each round.

    Each step is written to the shared checkpoint folder, so a lost executor
    costs one step. Only emptiness is ever brought to the driver.
    """
    there = F.struct(F.col("src").alias("src"), F.col("dst").alias("dst"))
    back = F.struct(F.col("dst").alias("src"), F.col("src").alias("dst"))
    live = written(spark, edges.filter(F.col("src") != F.col("dst"))
                   .select(F.explode(F.array(there, back)).alias("e")).select("e.*").distinct(), "edges")
    labels = None
    number = 0
    while not live.isEmpty():
        number += 1
        if on_round:
            on_round(number)
        roots = _hook(spark, live)
        if labels is None:
            labels = roots.select(F.col("src").alias("node"), F.col("up").alias("label"))
        else:
            labels = (labels.join(roots, labels["label"] == roots["src"], "left")
                      .select("node", F.coalesce("up", "label").alias("label")))
        labels = written(spark, labels, "labels")
        of_src = roots.select("src", F.col("up").alias("_a"))
        of_dst = roots.select(F.col("src").alias("dst"), F.col("up").alias("_b"))
        live = written(spark, live.join(of_src, "src").join(of_dst, "dst")
                       .filter(F.col("_a") != F.col("_b"))
                       .select(F.col("_a").alias("src"), F.col("_b").alias("dst")).distinct(),
                       "edges")
    if labels is None:
        return nodes.select("node", F.col("node").alias("component"))
    return (nodes.select("node").join(labels, "node", "left")
            .select("node", F.coalesce("label", "node").alias("component")))


def _hook(spark: SparkSession, live: DataFrame) -> DataFrame:
    """(src, up): the root of the tree that each live component joins."""
    pick = live.groupBy("src").agg(F.min("dst").alias("up"))
    other = pick.select(F.col("src").alias("_src"), F.col("up").alias("_up"))
    top = (F.col("_up") == F.col("src")) & (F.col("src") < F.col("up"))
    trees = written(spark, pick.join(other, F.col("up") == F.col("_src"))
                    .select("src", F.when(top, F.col("src")).otherwise(F.col("up")).alias("up")),
                    "trees")
    while True:
        above = trees.select(F.col("src").alias("_src"), F.col("up").alias("_up"))
        jumped = written(spark, trees.join(above, F.col("up") == F.col("_src"))
                         .select("src", F.col("_up").alias("up"),
                                 (F.col("_up") != F.col("up")).alias("moved")), "trees")
        trees = jumped.select("src", "up")
        if jumped.filter("moved").isEmpty():
            return trees
