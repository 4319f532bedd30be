"""Search of stated query vectors in a table of vectors, slice by slice."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.session import written

# Given a slice's ids, its vectors, query ids, query vectors and the least useful score of each query:
# (place of the query, place of the row, score) of the best rows for each query.
Search = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray],
                  Iterator[tuple[int, np.ndarray, np.ndarray]]]


def usual_length(vectors: DataFrame, vector: str) -> int:
    """The most frequent number of components, the smaller one if two are as frequent."""
    row = (vectors.filter(F.col(vector).isNotNull()).groupBy(F.size(vector).alias("n")).count()
           .orderBy(F.desc("count"), "n").select("n").head())
    return row.n if row else 0


def is_finite(vector: Column, size: int) -> Column:
    """Whether a vector has ``size`` components, none of them NULL, NaN or infinite."""
    return (F.size(vector) == size) & F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))


def matrix(column: pa.Array | pa.ChunkedArray, kind: str) -> np.ndarray:
    """A column of lists of one length as rows of a matrix."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(kind)


def deal_slices(spark: SparkSession, rows: DataFrame, kind: str, slice_rows: int) -> DataFrame:
    """(slice, ids, columns): ``rows`` (id, v) dealt by id into slices of about ``slice_rows`` rows.

    ``columns`` holds a slice in vertical layout: all first components, then
    all second ones. Small tables are dealt into as many slices as the cluster
    has cores.
    """
    count = max(spark.sparkContext.defaultParallelism, -(-rows.count() // slice_rows))

    def pack(table: pa.Table) -> pa.Table:
        table = table.sort_by("id")
        return pa.table({
            "slice": table.column("slice").slice(0, 1),
            "ids": pa.array([table.column("id").to_numpy().astype("<i8").tobytes()], pa.binary()),
            "columns": pa.array([matrix(table.column("v"), kind).T.tobytes()], pa.binary())})

    dealt = rows.withColumn("slice", F.pmod(F.xxhash64("id"), F.lit(count)).cast("int"))
    return written(spark, dealt.groupBy("slice").applyInArrow(
        pack, "slice int, ids binary, columns binary"), "slices")


def _waves(count: int, first: int) -> Iterator[tuple[int, int]]:
    start = 0
    while start < count:
        end = max(first, 2 * start)
        yield start, end
        start = end


def best_matches(spark: SparkSession, slices: DataFrame, queries: DataFrame, kind: str, k: int,
                 search: Search, query_rows: int = 20_000) -> DataFrame:
    """(query, node, score): the ``k`` best rows of all slices for each of ``queries`` (id, v).

    Ties go to the smaller id. At most about ``query_rows`` queries are sent to
    the executors at once. They are searched in waves that double the share of
    the table seen. Each wave knows how good the ``k`` best rows so far are and
    returns only rows that match them, so that what a query returns hardly
    grows with the number of slices.
    """
    count = (slices.agg(F.max("slice")).head()[0] or 0) + 1
    best = Window.partitionBy("query").orderBy(F.desc("score"), "node")
    score = "long" if kind == "<i8" else "double"
    schema = f"query long, node long, score {score}"
    results = spark.createDataFrame([], schema)
    chunks = -(-queries.count() // query_rows)
    for chunk in range(chunks):
        asked = queries.filter(F.pmod(F.xxhash64("id"), F.lit(chunks)) == chunk).toArrow()
        if not asked.num_rows:
            continue
        own, points = asked.column("id").to_numpy(), matrix(asked.column("v"), kind)
        least = np.full(len(own), -np.inf)
        found = None
        for start, end in _waves(count, spark.sparkContext.defaultParallelism):
            sent = spark.sparkContext.broadcast((own, points, least))
            wave = (slices.filter(F.col("slice").between(start, end - 1)).repartition(min(end, count) - start)
                    .mapInArrow(_searching(sent, kind, search), schema))
            wave = wave if found is None else wave.unionByName(found)
            found = written(spark, wave.withColumn("n", F.row_number().over(best)).filter(F.col("n") <= k)
                            .drop("n"), "matches")
            if end < count:
                last = found.groupBy("query").agg(F.count("*").alias("n"), F.min("score").alias("least"))
                known = {r.query: r.least for r in last.filter(F.col("n") == k).collect()}
                least = np.array([known.get(i, -np.inf) for i in own.tolist()], np.float64)
        results = found if chunk == 0 else results.unionByName(found)
    return results


def _searching(sent, kind: str, search: Search):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, points, least = sent.value
        for row in (r for batch in batches for r in batch.to_pylist()):
            ids = np.frombuffer(row["ids"], "<i8")
            columns = np.frombuffer(row["columns"], kind).reshape(-1, len(ids))
            query, node, score = [], [], []
            for i, at, scores in search(ids, columns, own, points, least):
                query.append(np.full(len(at), own[i]))
                node.append(ids[at])
                score.append(scores)
            if query:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(x)) for x in (query, node, score)], ["query", "node", "score"])
    return run
