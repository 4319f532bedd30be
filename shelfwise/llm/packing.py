"""Packing of tokenised documents into sequences of one fixed length."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from shelfwise.llm.encoding import piece_encoder, ship
from shelfwise.llm.frames import raw_texts, returning_memory
from shelfwise.session import written


def document_pieces(spark: SparkSession, docs: DataFrame, vocabulary: str, end_id: int = 1,
                    capacity: int = 4096, text: str = "text", key: str = "doc_id") -> DataFrame:
    """(key, piece, start, length, ids): each document's ids, cut where they exceed ``capacity``.

    ``ids`` holds little-endian unsigned 32-bit ids and ends with ``end_id``.
    Only documents longer than ``capacity`` have more than one piece. A NULL
    text counts as empty: one piece with the end id alone.
    """
    definition = ship(spark, vocabulary)
    end = np.array([end_id], dtype="<u4").tobytes()

    @returning_memory
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("_key")
            for part, encoded in piece_encoder(definition.value).parts(raw_texts(batch, "_text")):
                rows, number, ids = [], [], []
                for i, whole in enumerate(encoded, part.start):
                    whole += end
                    for n, at in enumerate(range(0, len(whole), 4 * capacity)):
                        rows.append(i)
                        number.append(n)
                        ids.append(whole[at:at + 4 * capacity])
                number = np.array(number, dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [keys.take(pa.array(rows, pa.int32())), pa.array(number),
                     pa.array(number.astype(np.int64) * capacity),
                     pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary())],
                    ["_key", "piece", "start", "length", "ids"])

    kind = docs.schema[key].dataType.simpleString()
    return (docs.select(F.col(key).alias("_key"), F.col(text).alias("_text"))
            .mapInArrow(cut, f"_key {kind}, piece int, start long, length long, ids binary")
            .withColumnRenamed("_key", key))


class OpenBins:
    """Best fit over a fixed number of open bins.

    Bit f of ``free`` is set while an open bin has f places left, so the
    tightest bin that takes an item is the lowest set bit from its length on.
    When all bins are open and none fits, the fullest closes.
    """

    def __init__(self, capacity: int, most: int, first: int):
        self.capacity, self.most, self.next = capacity, most, first
        self.free, self.count = 0, 0
        self.bins: dict[int, list[int]] = defaultdict(list)

    def _take(self, places: int) -> int:
        number = self.bins[places].pop()
        self.count -= 1
        if not self.bins[places]:
            self.free ^= 1 << places
        return number

    def put(self, length: int) -> tuple[int, int]:
        """(bin, offset) of an item."""
        fitting = self.free >> length
        if fitting:
            places = length + (fitting & -fitting).bit_length() - 1
            number = self._take(places)
        else:
            if self.count == self.most:
                self._take((self.free & -self.free).bit_length() - 1)
            number, places = self.next, self.capacity
            self.next += 1
        left = places - length
        if left:
            self.bins[left].append(number)
            self.free |= 1 << left
            self.count += 1
        return number, self.capacity - places

    def still_open(self) -> list[tuple[int, int]]:
        """(bin, places used) of the bins that are open now."""
        return [(b, self.capacity - places) for places, bins in self.bins.items() for b in bins]


def _pack_partitions(items: DataFrame, capacity: int, open_bins: int) -> DataFrame:
    """Items with _bin and _offset, and a row with _open for each bin left open by its task."""
    fields = items.schema.fields
    extra = [StructField("_bin", LongType()), StructField("_offset", LongType()),
             StructField("_open", BooleanType())]
    schema = StructType(fields + extra)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins = OpenBins(capacity, open_bins, TaskContext.get().partitionId() << 40)
        types = None
        for batch in batches:
            types = batch.schema
            placed = [bins.put(n) for n in batch.column("length").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([b for b, _ in placed], pa.int64()),
                 pa.array([o for _, o in placed], pa.int64()),
                 pa.array([False] * len(placed), pa.bool_())], schema.names)
        if types is not None and (left := bins.still_open()):
            used = pa.array([n for _, n in left], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [used if f.name == "length" else pa.nulls(len(left), f.type) for f in types]
                + [pa.array([b for b, _ in left], pa.int64()), pa.array([0] * len(left), pa.int64()),
                   pa.array([True] * len(left), pa.bool_())], schema.names)

    return items.mapInArrow(run, schema)


def best_fit_pack(spark: SparkSession, items: DataFrame, capacity: int = 4096,
                  open_bins: int = 256, joined_tasks: int = 64) -> DataFrame:
    """``items`` with sequence_id and offset: few sequences of at most ``capacity`` places.

    ``items`` has a column length from 1 to ``capacity``; its other columns are
    carried along. Each task packs its rows as they come and holds
    ``open_bins`` bins at most. The bins that tasks leave open are then packed
    into each other in the same way, ``joined_tasks`` tasks at a time, so the
    number of tasks hardly costs any sequences. Places in a sequence have no
    gaps. An empty table gives an empty table.
    """
    placed = written(spark, _pack_partitions(items, capacity, open_bins), "packed")
    left = (placed.filter("_open")
            .select("length", F.col("_bin").alias("_part"),
                    F.shiftright("_bin", 40).alias("_task")))
    group = F.floor(F.col("_task") / joined_tasks)
    merged = written(spark, _pack_partitions(
        left.repartition(group).sortWithinPartitions(F.desc("length"), "_part"),
        capacity, open_bins).filter(~F.col("_open"))
        .select("_part", (-1 - F.col("_bin")).alias("_whole"), F.col("_offset").alias("_base")),
        "merged")
    return (placed.filter(~F.col("_open"))
            .join(merged, F.col("_bin") == F.col("_part"), "left")
            .select(*items.columns, F.coalesce("_whole", "_bin").alias("sequence_id"),
                    (F.col("_offset") + F.coalesce("_base", F.lit(0))).alias("offset")))
