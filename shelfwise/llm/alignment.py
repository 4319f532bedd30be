"""Alignment of two tokenizers: which tokens of one cover the same bytes as which of the other."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate
from typing import NamedTuple
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.encoding import ship
from shelfwise.llm.frames import raw_texts, returning_memory, slices_by_bytes
from shelfwise.session import written

MARK = "▁"  # stands for a space in the pieces of a sentencepiece model
# Rows of several MB each: the writer would hold a hundred of them before it first looks at their size, and a
# reader takes all rows of a row group at once.
FEW_ROWS = {"parquet.block.row.count.limit": "4"}
SHIFT = 32  # a pair of ids as one number: the first above, the second below this bit


def byte_level_alphabet() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary.

    Visible characters of Latin-1 stand for themselves, the other bytes in
    order for the characters from U+0100 on.
    """
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(0x100 + i): b for i, b in enumerate(others)}


def align(first: list[int], first_ends: list[int], second: list[int], second_ends: list[int]
          ) -> list[tuple[list[int], list[int]]]:
    """The ids of both sides, cut wherever tokens of both end at the same byte."""
    at_first = {end: i for i, end in enumerate(first_ends, 1)}
    at_second = {end: i for i, end in enumerate(second_ends, 1)}
    groups, i, j = [], 0, 0
    for end in sorted(at_first.keys() & at_second.keys()):
        groups.append((first[i:at_first[end]], second[j:at_second[end]]))
        i, j = at_first[end], at_second[end]
    return groups


def links(first: list[int], second: list[int], sizes_first: list[int], sizes_second: list[int]
          ) -> list[tuple[int, int]]:
    """All pairs of tokens within a group whose bytes overlap."""
    if len(first) == 1 or len(second) == 1:
        return [(a, b) for a in first for b in second]
    found, i, j = [], 0, 0
    end_first, end_second = sizes_first[first[0]], sizes_second[second[0]]
    while True:
        found.append((first[i], second[j]))
        ahead = end_first - end_second
        if ahead <= 0:
            i += 1
        if ahead >= 0:
            j += 1
        if i == len(first) or j == len(second):
            return found
        if ahead <= 0:
            end_first += sizes_first[first[i]]
        if ahead >= 0:
            end_second += sizes_second[second[j]]


class Aligned(NamedTuple):
    """What one piece of text adds to its document."""

    n_first: int
    n_second: int
    n_groups: int
    groups: bytes
    pairs: bytes  # 64-bit numbers


class PieceAligner:
    """Aligns texts piece by piece and remembers frequent pieces.

    A piece starts at a space between two visible characters. No token of
    either vocabulary goes on over such a space, which is checked on the
    sentencepiece model; without that, texts stay whole.
    """

    def __init__(self, definition: bytes, model: bytes, remembered: int = 200_000, batch: int = 10_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.first = Tokenizer.from_str(definition.decode())
        self.first.encode_special_tokens = True
        self.second = SentencePieceProcessor(model_proto=model)
        alphabet = byte_level_alphabet()
        tokens = self.first.get_vocab(with_added_tokens=True)
        self.first_bytes = [b""] * (max(tokens.values()) + 1)
        for token, i in tokens.items():
            self.first_bytes[i] = bytes(map(alphabet.get, token)) if alphabet.keys() >= set(token) else b""
        pieces = [self.second.id_to_piece(i) for i in range(self.second.get_piece_size())]
        self.second_bytes = [bytes([int(p[3:-1], 16)]) if self.second.is_byte(i) else p.replace(MARK, " ").encode()
                             for i, p in enumerate(pieces)]
        self.splits = not any(MARK in p.lstrip(MARK) for p in pieces)
        self.first_sizes = [len(b) for b in self.first_bytes]
        self.second_sizes = [len(b) for b in self.second_bytes]
        self.known: dict[str, Aligned | None] = {}
        self.remembered, self.batch = remembered, batch

    def _align(self, piece: str, first: list[int], second: list[int]) -> Aligned | None:
        """None if the tokens of either side don't spell the piece."""
        whole = piece.encode()
        if (b"".join(map(self.first_bytes.__getitem__, first)) != whole
                or b"".join(map(self.second_bytes.__getitem__, second)) != whole):
            return None
        groups = align(first, list(accumulate(map(self.first_sizes.__getitem__, first))),
                       second, list(accumulate(map(self.second_sizes.__getitem__, second))))
        pairs = [a << SHIFT | b for g in groups for a, b in links(*g, self.first_sizes, self.second_sizes)]
        said = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups)
        return Aligned(len(first), len(second), len(groups), said.encode(), np.array(pairs, "<i8").tobytes())

    def pieces(self, pieces: list[str]) -> list[Aligned | None]:
        """Each distinct piece aligned; it starts with the space that the second model adds by itself."""
        unseen = [p for p in pieces if p not in self.known]
        new = {}
        for at in range(0, len(unseen), self.batch):  # the library's results take far more memory than the ids
            part = unseen[at:at + self.batch]
            first = self.first.encode_batch_fast(part, add_special_tokens=False)
            second = self.second.encode([p[1:] for p in part], num_threads=1)
            new.update((p, self._align(p, a.ids, b)) for p, a, b in zip(part, first, second))
        found = [self.known[p] if p in self.known else new[p] for p in pieces]
        for piece in unseen[:max(0, self.remembered - len(self.known))]:
            self.known[piece] = new[piece]
        return found

    def cut(self, texts: list[bytes]) -> tuple[pa.DictionaryArray, np.ndarray]:
        """All texts as pieces, a space before each text, and where each text's pieces begin."""
        data = np.frombuffer(b"".join(b" " + t for t in texts), np.uint8)
        bounds = np.cumsum([0, *(len(t) + 1 for t in texts)])
        cuts = np.zeros(len(data) + 1, bool)
        if self.splits:
            before, at, after = data[:-2], data[1:-1], data[2:]
            # White space beyond ASCII starts with one of four bytes.
            cuts[1:-2] = ((at == ord(" ")) & (before > ord(" ")) & (after > ord(" "))
                          & ~np.isin(after, np.array([0xC2, 0xE1, 0xE2, 0xE3], np.uint8)))
        cuts[np.maximum(bounds - 1, 0)] = False  # what follows is another text
        cuts[bounds] = True
        starts = np.flatnonzero(cuts)
        pieces = pa.StringArray.from_buffers(
            len(starts) - 1, pa.py_buffer(starts.astype(np.int32)), pa.py_buffer(data))
        return pieces.dictionary_encode(), np.searchsorted(starts, bounds)


@lru_cache(maxsize=1)
def piece_aligner(definition: bytes, model: bytes) -> PieceAligner:
    """One aligner per pair of vocabularies and worker process, kept between tasks."""
    return PieceAligner(definition, model)


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of ``values`` between each two neighbouring ``bounds``."""
    return np.diff(np.concatenate([[0], np.cumsum(values)])[bounds])


BLOCK = ("block string, keys array<{}>, n_first array<long>, n_second array<long>, n_groups array<long>,"
         " groups_sha256 array<string>, piece_bounds binary, pieces binary, link_bounds binary, links binary,"
         " pairs array<long>, counts array<long>")


def _block(aligner: PieceAligner, keys: pa.Array, texts: list[bytes]) -> dict:
    """One row for a few neighbouring documents: their figures, and their pieces' links as places in ``pairs``."""
    cut, bounds = aligner.cut(texts)
    found = aligner.pieces(cut.dictionary.to_pylist())
    pieces = cut.indices.to_numpy()
    empty = np.array([not t for t in texts])
    lost = np.array([a is None for a in found])[pieces]
    empty |= _sums(lost, bounds) > 0
    kept = np.repeat(~empty, np.diff(bounds))
    pieces, bounds = pieces[kept], np.concatenate([[0], np.cumsum(np.diff(bounds) * ~empty)])
    nothing = Aligned(0, 0, 0, b"", b"")
    found = [a or nothing for a in found]
    said = pc.binary_join(pa.ListArray.from_arrays(
        bounds.astype(np.int32), pa.array([a.groups for a in found], pa.binary()).take(pa.array(pieces))), b";")
    linked = np.frombuffer(b"".join(a.pairs for a in found), "<i8")
    link_bounds = np.cumsum([0, *(len(a.pairs) // 8 for a in found)])
    pairs, places = np.unique(linked, return_inverse=True)
    times = np.repeat(np.bincount(pieces, minlength=len(found)), np.diff(link_bounds))
    counts = np.bincount(places, weights=times, minlength=len(pairs)).astype(np.int64)
    figures = np.array([a[:3] for a in found], np.int64).reshape(-1, 3)
    return {
        "block": uuid4().hex, "keys": keys,
        **{name: _sums(figures[:, i][pieces], bounds) for i, name in enumerate(("n_first", "n_second", "n_groups"))},
        "groups_sha256": ["" if e else hashlib.sha256(s.as_buffer()).hexdigest() for e, s in zip(empty, said)],
        "piece_bounds": bounds.astype("<i8").tobytes(), "pieces": pieces.astype("<i4").tobytes(),
        "link_bounds": link_bounds.astype("<i8").tobytes(), "links": places.astype("<i4").tobytes(),
        "pairs": pairs, "counts": counts}


def align_tokenizers(spark: SparkSession, docs: DataFrame, vocabulary: str, model: str,
                     block_bytes: int = 8_000_000, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Per document, how the tokens of two tokenizers cover each other, weighed by the whole corpus.

    ``vocabulary`` is a byte-level tokenizer file, ``model`` a sentencepiece
    model that puts a space before each text; both encode the text with that
    space. Returned are (key, n_first, n_second, n_groups, n_links, n_best,
    count_sum, groups_sha256):

    * groups: both token sequences cut where tokens of both end at the same byte;
    * links: pairs of tokens whose bytes overlap;
    * count_sum: over all links, how many links of the corpus join the same two ids;
    * n_best: links than which none of the same second id is more frequent.

    A text that is NULL or empty, or that its tokens don't spell, has zeros and
    an empty digest, and its tokens don't count for others. Keys may be NULL or
    repeat; each row is treated by itself.

    Documents are aligned in blocks of about ``block_bytes``. What is shuffled
    for the counts is one row per block and pair of ids, however often it
    occurs, and each block gets back the counts of its own pairs.
    """
    files = ship(spark, vocabulary), ship(spark, model)
    kind = docs.schema[key].dataType.simpleString()

    @returning_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = piece_aligner(files[0].value, files[1].value)
        for batch in batches:
            texts = raw_texts(batch, "_text")
            for part in slices_by_bytes([len(t) for t in texts], block_bytes):
                row = _block(aligner, batch.column("_key")[part], texts[part])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([v], None if isinstance(v, str | bytes) else pa.list_(pa.array(v).type))
                     for v in row.values()], list(row))

    blocks = written(spark, docs.select(F.col(key).alias("_key"), F.col(text).alias("_text"))
                     .mapInArrow(run, BLOCK.format(kind)), "aligned", **FEW_ROWS)
    each = blocks.select(F.col("block").alias("within"),
                         F.posexplode(F.arrays_zip("pairs", "counts")).alias("place", "found"))
    totals = written(spark, each.groupBy(F.col("found.pairs").alias("pair")).agg(F.sum("found.counts").alias("total")),
                     "pairs")
    second = F.col("pair").bitwiseAND(F.lit((1 << SHIFT) - 1)).alias("second")
    highest = totals.groupBy(second).agg(F.max("total").alias("highest"))
    scored = totals.withColumn("second", second).join(highest, "second").select(
        "pair", "total", (F.col("total") == F.col("highest")).alias("best"))
    known = each.select("within", "place", F.col("found.pairs").alias("pair")).join(scored, "pair").drop("pair")

    def weigh(block: pa.Table, counts: pa.Table) -> pa.Table:
        row = block.drop_columns(["pairs", "counts"]).to_pylist()[0]
        order = np.argsort(counts.column("place").to_numpy())
        values = np.stack([np.ones(len(order), np.int64), counts.column("best").to_numpy()[order],
                           counts.column("total").to_numpy()[order]], axis=1)
        linked = values[np.frombuffer(row["links"], "<i4")]
        ends = np.frombuffer(row["link_bounds"], "<i8")
        pieces, bounds = np.frombuffer(row["pieces"], "<i4"), np.frombuffer(row["piece_bounds"], "<i8")
        sums = [_sums(_sums(linked[:, i], ends)[pieces], bounds) for i in range(3)]
        return pa.table({"_key": block.column("keys").combine_chunks().flatten(),
                         **{n: row[n] for n in ("n_first", "n_second", "n_groups")},
                         **dict(zip(("n_links", "n_best", "count_sum"), sums)),
                         "groups_sha256": row["groups_sha256"]})

    return (blocks.groupBy("block").cogroup(known.groupBy("within")).applyInArrow(
        weigh, f"_key {kind}, n_first long, n_second long, n_groups long, n_links long, n_best long,"
               " count_sum long, groups_sha256 string").withColumnRenamed("_key", key))
