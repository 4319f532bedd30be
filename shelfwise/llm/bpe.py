"""Byte-level BPE by ranks: encoding with a segment tree, and decoding."""

from __future__ import annotations

import base64
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BinaryType, StructField

from shelfwise.llm.encoding import ship
from shelfwise.llm.frames import add_columns, slices_by_bytes, texts

# Splits text into contractions, words, numbers, signs and white space before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def merge(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of a piece: the leftmost pair of lowest rank is merged until no pair has a rank.

    Leaf i of a segment tree holds rank * size + i of the pair that starts at
    byte i, so its root is always the next merge. A merge changes three
    leaves: the pair itself, the pair it swallows and the pair before it.
    """
    if piece in ranks:
        return [ranks[piece]]
    n = len(piece)
    size = 1 << (n - 1).bit_length()
    none = len(ranks) * size * 2
    get = ranks.get
    tree = [none] * (2 * size)
    for i in range(n - 1):
        rank = get(piece[i:i + 2])
        if rank is not None:
            tree[size + i] = rank * size + i
    for i in range(size - 1, 0, -1):
        left, right = tree[2 * i], tree[2 * i + 1]
        tree[i] = left if left < right else right
    ends = list(range(1, n + 1))  # of the symbol that starts here
    before = list(range(-1, n))

    def put(i: int, value: int) -> None:
        i += size
        tree[i] = value
        while i > 1:
            other = tree[i ^ 1]
            if other < value:
                value = other
            i >>= 1
            if tree[i] == value:
                return
            tree[i] = value

    while (low := tree[1]) < none:
        i = low % size
        middle = ends[i]
        end = ends[i] = ends[middle]
        put(middle, none)
        if end < n:
            before[end] = i
            rank = get(piece[i:ends[end]])
            put(i, none if rank is None else rank * size + i)
        else:
            put(i, none)
        if (j := before[i]) >= 0:
            rank = get(piece[j:end])
            put(j, none if rank is None else rank * size + j)
    out, i = [], 0
    while i < n:
        out.append(ranks[piece[i:ends[i]]])
        i = ends[i]
    return out


class RankCodec:
    """Encodes and decodes by a rank file; remembers the ids of frequent pieces."""

    def __init__(self, file: bytes, split: str, remembered: int = 400_000,
                 batch_chars: int = 2_000_000):
        rows = (line.split() for line in file.splitlines() if line.strip())
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in rows}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.split = regex.compile(split)
        self.known: dict[str, bytes] = {}
        self.remembered, self.batch_chars = remembered, batch_chars

    def encode(self, whole: list[str]) -> list[bytes]:
        """Little-endian unsigned 32-bit ids of each text."""
        out: list[bytes] = []
        for part in slices_by_bytes([len(t) for t in whole], self.batch_chars):
            pieces = [self.split.findall(t) for t in whole[part]]
            found = {p: np.array(merge(p.encode(), self.ranks), dtype="<u4").tobytes()
                     for p in set().union(*pieces) - self.known.keys()}
            table = self.known
            if len(table) + len(found) <= self.remembered:
                table.update(found)
            else:
                table = table | found
            out += [b"".join(map(table.__getitem__, p)) for p in pieces]
        return out

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))


@lru_cache(maxsize=2)
def codec(file: bytes, split: str) -> RankCodec:
    """One codec per rank file and worker process, kept between tasks."""
    return RankCodec(file, split)


def encode_texts(spark: SparkSession, docs: DataFrame, ranks: str, text: str = "text",
                 split: str = SPLIT) -> DataFrame:
    """``docs`` with ids (binary, little-endian unsigned 32-bit) of each whole text.

    A NULL or empty text has no ids. A column named ids is replaced.
    """
    file = ship(spark, ranks)
    return add_columns(
        docs, lambda batch: {"ids": pa.array(
            codec(file.value, split).encode(texts(batch, text)), pa.binary())},
        [StructField("ids", BinaryType())])


def decode_ids(spark: SparkSession, encoded: DataFrame, ranks: str, split: str = SPLIT) -> DataFrame:
    """``encoded`` with decoded, the bytes that its column ids stands for; NULL ids give none."""
    file = ship(spark, ranks)
    return add_columns(
        encoded, lambda batch: {"decoded": pa.array(
            [codec(file.value, split).decode(i or b"") for i in batch.column("ids").to_pylist()],
            pa.binary())},
        [StructField("decoded", BinaryType())])
