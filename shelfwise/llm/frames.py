"""Arrow helpers that the document operators share."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from functools import wraps

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType


def give_back_memory() -> None:
    """Return freed memory to the system.

    A worker process waits for its next task after the last one, and what the
    allocators keep meanwhile is missing for the executor's other work.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only the GNU library has it
    if trim:
        trim(0)


def returning_memory(run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]
                     ) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """``run`` for mapInArrow, giving back its memory at the end of each task."""
    @wraps(run)
    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from run(batches)
        give_back_memory()
    return whole


def add_columns(df: DataFrame, compute: Callable[[pa.RecordBatch], dict[str, pa.Array]],
                fields: list[StructField]) -> DataFrame:
    """``df`` with ``fields`` computed from each Arrow batch, no shuffle.

    A column of ``df`` that has the name of a new one is replaced by it.
    """
    new = {f.name.lower() for f in fields}
    kept = [f.name for f in df.schema.fields if f.name.lower() not in new]
    names = [f.name for f in fields]

    @returning_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                made = compute(batch)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(n) for n in kept] + [made[n] for n in names], kept + names)

    schema = StructType([df.schema[n] for n in kept] + fields)
    return df.mapInArrow(run, schema)


def numbered(df: DataFrame, *names: str) -> tuple[DataFrame, list[str]]:
    """``df`` with its columns renamed by place, and the new names of ``names``.

    No column that an operator adds can then have the name of a given one.
    """
    places = [f"given_{i}" for i in range(len(df.columns))]
    lower = [c.lower() for c in df.columns]
    return df.toDF(*places), [places[lower.index(n.lower())] for n in names]


def slices_by_bytes(sizes: list[int], most: int) -> Iterator[slice]:
    """Runs of neighbouring rows of at most ``most`` bytes, one row at least."""
    start = total = 0
    for i, size in enumerate(sizes):
        if i > start and total + size > most:
            yield slice(start, i)
            start, total = i, 0
        total += size
    if start < len(sizes):
        yield slice(start, len(sizes))


def texts(batch: pa.RecordBatch, name: str) -> list[str]:
    """The texts of a column; NULL counts as empty."""
    return [t or "" for t in batch.column(name).to_pylist()]


def raw_texts(batch: pa.RecordBatch, name: str) -> list[bytes]:
    """The UTF-8 bytes of a column's texts; NULL counts as empty."""
    return [t or b"" for t in batch.column(name).cast(pa.binary()).to_pylist()]
