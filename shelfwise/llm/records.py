"""Token ids of documents in files of length-delimited binary records."""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.llm.encoding import piece_encoder, ship
from shelfwise.llm.frames import raw_texts, slices_by_bytes
from shelfwise.session import written

# A record: payload length and its masked checksum, the payload, its masked checksum.
LENGTH, CHECK = "<Q", "<I"
# A payload: whether it has a key, bytes per token id, the key; then the ids.
HEAD = "<?Bq"


def masked(data: bytes) -> bytes:
    """CRC-32, rotated and shifted so that checksums of data holding checksums stay strong."""
    crc = zlib.crc32(data)
    return struct.pack(CHECK, ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF)


def shared_folder(folder: str) -> tuple[FileSystem, str]:
    """The file system and path of a folder; Hadoop's names for S3 count as s3."""
    scheme, colon, rest = folder.partition("://")
    return FileSystem.from_uri(f"s3://{rest}" if colon and scheme in ("s3a", "s3n") else folder)


def framed(payload: bytes) -> bytes:
    size = struct.pack(LENGTH, len(payload))
    return size + masked(size) + payload + masked(payload)


def unframed(record: bytes) -> bytes:
    """The payload of a record; raises if a length or checksum doesn't fit."""
    size, payload = record[:8], record[12:-4]
    if (record[8:12] != masked(size) or struct.unpack(LENGTH, size)[0] != len(payload)
            or record[-4:] != masked(payload)):
        raise ValueError("damaged record")
    return payload


def write_records(spark: SparkSession, docs: DataFrame, vocabulary: str, folder: str, end_id: int,
                  text: str = "text", key: str = "doc_id") -> DataFrame:
    """Encode each text and write files in ascending key order; one row per file.

    Each task takes a range of keys, so the files in order of their column
    shard hold all documents in order: NULL keys first, equal keys by text.
    Beside each file lies an index of its records' byte offsets, for reads in
    any order. Ids take two bytes where the vocabulary allows it. File names
    are new in each attempt and only finished tasks report theirs, so a task
    that runs again leaves nothing doubled. ``folder`` must be on a file system
    that all executors share.
    """
    definition = ship(spark, vocabulary)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(definition.value)
        most = max(end_id, encoder.tokenizer.get_vocab_size(with_added_tokens=True))
        kind = np.dtype("<u2" if most < 1 << 16 else "<u4")
        files, path = shared_folder(folder)
        name = f"{path}/ids-{TaskContext.get().partitionId():05d}-{uuid4().hex}.rec"
        offsets, tokens, out = [0], 0, None
        for batch in batches:
            keys = batch.column("_key").to_pylist()
            for part, encoded in encoder.parts(raw_texts(batch, "_text")):
                for doc, ids in zip(keys[part], encoded):
                    ids = np.append(np.frombuffer(ids, "<u4"), end_id).astype(kind)
                    record = framed(struct.pack(HEAD, doc is not None, kind.itemsize, doc or 0) + ids.tobytes())
                    if out is None:
                        files.create_dir(path, recursive=True)
                        out = files.open_output_stream(name)
                    out.write(record)
                    offsets.append(offsets[-1] + len(record))
                    tokens += len(ids)
        if out is not None:
            out.close()
            with files.open_output_stream(f"{name}.index") as index:
                index.write(np.array(offsets, "<i8").tobytes())
            yield pa.RecordBatch.from_pydict(
                {"shard": pa.array([TaskContext.get().partitionId()], pa.int32()),
                 "file": [name.rpartition("/")[2]], "records": [len(offsets) - 1], "tokens": [tokens]})

    ordered = (docs.select(F.col(key).cast("long").alias("_key"), F.col(text).alias("_text"))
               .repartitionByRange("_key").sortWithinPartitions("_key", "_text"))
    return written(spark, ordered.mapInArrow(
        write, "shard int, file string, records long, tokens long"), "manifest")


def read_records(files: DataFrame, folder: str, key: str = "doc_id") -> DataFrame:
    """(key, start, ids) of each record in the files that ``write_records`` reports.

    start counts the ids of all records before it, in all files; ids are
    little-endian unsigned 32-bit. Every length and checksum is checked.
    """
    order = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    listed = files.withColumn("before", F.coalesce(F.sum("tokens").over(order), F.lit(0)))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = shared_folder(folder)
        for row in (r for batch in batches for r in batch.to_pylist()):
            with system.open_input_stream(f"{path}/{row['file']}.index") as index:
                offsets = np.frombuffer(index.read(), "<i8")
            start = row["before"]
            with system.open_input_stream(f"{path}/{row['file']}") as source:
                for part in slices_by_bytes(np.diff(offsets).tolist(), 4_000_000):
                    keys, starts, found = [], [], []
                    for size in np.diff(offsets[part.start:part.stop + 1]).tolist():
                        payload = unframed(source.read(size))
                        known, width, doc = struct.unpack_from(HEAD, payload)
                        ids = np.frombuffer(payload, f"<u{width}", offset=struct.calcsize(HEAD))
                        keys.append(doc if known else None)
                        starts.append(start)
                        found.append(ids.astype("<u4").tobytes())
                        start += len(ids)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(keys, pa.int64()), pa.array(starts, pa.int64()),
                         pa.array(found, pa.binary())], [key, "start", "ids"])

    return (listed.repartition(max(1, files.count()))
            .mapInArrow(read, f"{key} long, start long, ids binary"))
