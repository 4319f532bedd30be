"""Removal of word sequences that an earlier document already has, by FM-indexes."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField

from shelfwise.llm.frames import add_columns, raw_texts

BASE = 0x9E3779B97F4A7C15  # odd, so that a power of it can be divided out again
UNDO = pow(BASE, -1, 1 << 64)


def word_hashes(text: bytes) -> np.ndarray:
    words = text.split()
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


@lru_cache(maxsize=2)
def _powers(base: int, size: int) -> np.ndarray:
    powers = np.full(size, base, np.uint64)
    powers[0] = 1
    return np.cumprod(powers)


def digests(hashes: np.ndarray, start: np.ndarray, words: np.ndarray) -> np.ndarray:
    """What the runs of words read, as one hash each, wherever they stand."""
    size = 1 << max(16, len(hashes).bit_length())
    total = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * _powers(BASE, size)[:len(hashes)], out=total[1:])
    return ((total[start + words] - total[start]) * _powers(UNDO, size)[start]
            + words.astype(np.uint64)).view(np.int64)


def segments(hashes: np.ndarray, window: int, gram: int = 4) -> tuple[np.ndarray, ...]:
    """(anchor, start, words) of the segments that hold all windows of a document.

    A window's anchor is the smallest hash of its runs of ``gram`` words, so
    equal windows have equal anchors in every document. Neighbouring windows
    with the same anchor form one segment.
    """
    n = len(hashes)
    if n < window:
        return (np.empty(0, np.int64),) * 3
    grams = hashes[:n - gram + 1]
    for i in range(1, gram):
        grams = grams * np.uint64(BASE) + hashes[i:n - gram + 1 + i]
    grams = (grams ^ grams >> np.uint64(31)) * np.uint64(BASE)
    width, low = 1, grams
    while width < window - gram + 1:
        step = min(width, window - gram + 1 - width)
        low = np.minimum(low[:-step], low[step:])
        width += step
    start = np.flatnonzero(np.r_[True, low[1:] != low[:-1]])
    return low[start].view(np.int64), start, np.r_[start[1:], len(low)] - start + window - 1


class WaveletMatrix:
    """Ranks of symbols in a sequence, from packed bits and one count for every 64."""

    def __init__(self, symbols: np.ndarray, alphabet: int):
        self.levels = []
        for level in reversed(range(max(1, (alphabet - 1).bit_length()))):
            bit = (symbols >> level & 1).astype(bool)
            packed = np.packbits(np.r_[bit, np.zeros(-len(bit) % 64 + 64, bool)],
                                 bitorder="little").view(np.uint64)
            counts = np.r_[0, np.cumsum(np.bitwise_count(packed), dtype=np.int64)]
            self.levels.append((level, packed, counts, len(bit) - int(bit.sum())))
            symbols = np.r_[symbols[~bit], symbols[bit]]
        self.first = self.walk(np.arange(alphabet), np.zeros(alphabet, np.int64))

    def walk(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        for level, packed, counts, zeros in self.levels:
            block = at >> 6
            below = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
            ones = counts[block] + np.bitwise_count(packed[block] & below)
            at = np.where(symbol >> level & 1, zeros + ones, at - ones)
        return at

    def rank(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before each place."""
        return self.walk(symbol, at) - self.first[symbol]


class FMIndex:
    """Index of all runs of ``window`` symbols in a text; symbol 0 separates segments.

    Suffixes are sorted by their first ``window`` symbols, which is all that
    backward search for patterns of that length depends on.
    """

    def __init__(self, symbols: np.ndarray, owners: np.ndarray, window: int):
        self.symbols, self.window = symbols, window
        alphabet = int(symbols.max()) + 1
        order_of, length = symbols.astype(np.uint64), 1
        while length < window:
            step = min(length, window - length)
            later = np.r_[order_of[step:], np.zeros(step, np.uint64)]
            order_of = np.unique(order_of << np.uint64(32) | later, return_inverse=True)[1].astype(np.uint64)
            length += step
        rows = np.argsort(order_of, kind="stable")
        self.before = np.r_[0, np.cumsum(np.bincount(symbols, minlength=alphabet))]
        self.bwt = WaveletMatrix(symbols[rows - 1], alphabet)
        new = np.flatnonzero(np.r_[True, np.diff(order_of[rows]) != 0])
        self.group = np.repeat(np.arange(len(new)), np.diff(np.r_[new, len(rows)]))
        self.first_owner = np.minimum.reduceat(owners[rows], new)

    def _bound(self, starts: np.ndarray, at: int) -> np.ndarray:
        places = np.full(len(starts), at)
        for i in reversed(range(self.window)):
            symbol = self.symbols[starts + i]
            places = self.before[symbol] + self.bwt.rank(symbol, places)
        return places

    def search(self, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The suffixes (from, to) that begin with the window at each of the text's places."""
        return self._bound(starts, 0), self._bound(starts, len(self.symbols))

    def first_owners(self, starts: np.ndarray, batch: int = 1 << 16) -> np.ndarray:
        """The smallest owner of each window, over all its occurrences.

        The windows are in the index themselves, so the first suffix is enough.
        """
        found = [self._bound(starts[i:i + batch], 0) for i in range(0, len(starts), batch)]
        return self.first_owner[self.group[np.concatenate(found)]]


def _search_shards(window: int, shard_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        size = 0
        for batch in batches:
            while batch.num_rows:
                anchors = batch.column("anchor").to_numpy()
                if size >= shard_words and held[-1].column("anchor")[-1].as_py() != anchors[0]:
                    yield _search(held, window)
                    held, size = [], 0
                lengths = np.cumsum(batch.column("words").to_numpy()) + size
                full = int(np.searchsorted(lengths, shard_words))
                later = np.flatnonzero(anchors[full:] != anchors[min(full, len(anchors) - 1)])
                cut = full + int(later[0]) if len(later) else batch.num_rows
                held.append(batch.slice(0, cut))
                size = int(lengths[cut - 1])
                batch = batch.slice(cut)
        if held:
            yield _search(held, window)
    return run


def _search(held: list[pa.RecordBatch], window: int) -> pa.RecordBatch:
    """Index the segments of one shard, stream them through it, and return their windows' owners."""
    shard = pa.Table.from_batches(held).combine_chunks()
    words = shard.column("words").to_numpy()
    text = np.frombuffer(b"".join(shard.column("hashes").to_pylist()), np.uint32)
    dense = np.unique(text, return_inverse=True)[1] + 1
    ends = np.cumsum(words + 1)
    inner = np.ones(ends[-1], bool)
    inner[ends - 1] = False
    symbols = np.zeros(ends[-1], np.int64)
    symbols[inner] = dense
    index = FMIndex(symbols, np.repeat(shard.column("_key").to_numpy(), words + 1), window)
    windows = words - window + 1
    offsets = np.r_[0, np.cumsum(windows)]
    starts = np.arange(offsets[-1]) + np.repeat(ends - words - 1 - offsets[:-1], windows)
    owners = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()),
                                      pa.array(index.first_owners(starts), pa.int64()))
    one = shard.to_batches()[0]
    return pa.RecordBatch.from_arrays([one.column("anchor"), one.column("digest"), owners],
                                      ["anchor", "digest", "owners"])


def repeated_windows(docs: DataFrame, window: int, shard_words: int = 1_000_000) -> DataFrame:
    """(_key, _found): each segment that may repeat, with its windows' first owners.

    ``docs`` has _key and _text. Only segments whose anchor two documents have
    can hold a repeated window. Of segments that read the same, one is indexed
    and searched, for the smallest key that has it. Sorted by anchor, they form
    shards of about ``shard_words`` words; all equal windows are in one shard,
    so each document is searched in just the shards that can hold its windows.
    """
    def cut(batches):
        for batch in batches:
            keys = batch.column("_key").to_numpy()
            out = []
            for key, text in zip(keys, raw_texts(batch, "_text")):
                hashes = word_hashes(text)
                anchor, start, words = segments(hashes, window)
                out.append((anchor, digests(hashes, start, words), np.full(len(start), key),
                            start << 32 | words))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x), pa.int64()) for x in zip(*out)],
                                             ["anchor", "digest", "_key", "place"])

    def read(batches):
        for batch in batches:
            out = []
            wanted = batch.column("wanted").to_pylist()
            for key, text, parts in zip(batch.column("_key").to_pylist(), raw_texts(batch, "_text"), wanted):
                hashes = word_hashes(text)
                for w in present(hashes, parts):
                    start, words = w["place"] >> 32, w["place"] & 0xFFFFFFFF
                    out.append((w["anchor"], w["digest"], key, words,
                                hashes[start:start + words].astype(np.uint32).tobytes()))
            columns = zip(*out) if out else [()] * 5
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                             ["anchor", "digest", "_key", "words", "hashes"])

    every = docs.select("_key", "_text").mapInArrow(
        cut, "anchor long not null, digest long not null, _key long not null, place long not null"
    ).repartition("anchor")
    variants = every.groupBy("anchor", "digest").agg(
        F.min("_key").alias("first"), F.max("_key").alias("last"), F.min_by("place", "_key").alias("place"))
    # Asks for the place too: a shuffle is shared only by readers of the same columns.
    shared = (variants.groupBy("anchor")
              .agg(F.min("first").alias("a"), F.max("last").alias("b"), F.min("place").alias("place"))
              .filter("a < b AND place >= 0").select("anchor"))
    wanted = (variants.join(shared, "anchor", "left_semi")
              .select(F.col("first").alias("_key"), F.struct("anchor", "digest", "place").alias("w"))
              .groupBy("_key").agg(F.collect_list("w").alias("wanted")))
    owners = (docs.join(wanted, "_key")
              .mapInArrow(read, "anchor long, digest long, _key long, words int, hashes binary")
              .repartition("anchor").sortWithinPartitions("anchor")
              .mapInArrow(_search_shards(window, shard_words),
                          "anchor long, digest long, owners array<long>"))
    # An inner join with the distinct anchors: Spark moves a semi join below the repartition, which shuffles anew.
    return (every.join(shared, "anchor").join(owners, ["anchor", "digest"])
            .filter(F.exists("owners", lambda o: o < F.col("_key")))
            .groupBy("_key").agg(F.collect_list(F.struct("place", "digest", "owners")).alias("_found")))


def present(hashes: np.ndarray, parts: list[dict]) -> list[dict]:
    """Those parts that the text holds at their place; rows that repeat a key get each other's."""
    place = np.array([p["place"] for p in parts])
    start, words = place >> 32, place & 0xFFFFFFFF
    inside = np.flatnonzero(start + words <= len(hashes))
    same = digests(hashes, start[inside], words[inside]) == np.array([p["digest"] for p in parts])[inside]
    return [parts[i] for i in inside[same]]


def remove_repeated_words(docs: DataFrame, window: int = 13, text: str = "text",
                          key: str = "doc_id") -> DataFrame:
    """(key, n_words, n_removed, kept) for each row of ``docs``.

    A word goes if a run of ``window`` words that covers it also occurs in a
    row with a smaller key; runs are judged on the given texts, not on what is
    left of them. Words are what white space in ASCII separates, and equal only
    to the byte; kept joins the others by one space. NULL texts have no words.
    Rows with a NULL key keep all words, and no other row loses words to them
    or to rows with its own key. Keys are integers.
    """
    given = docs.select(F.col(key).cast("long").alias("_key"), F.col(text).alias("_text"))
    keyed = given.filter("_key IS NOT NULL")
    joined = keyed.join(repeated_windows(keyed, window), "_key", "left")
    rest = given.filter("_key IS NULL").withColumn("_found", F.lit(None).cast(joined.schema["_found"].dataType))

    def compute(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        totals, removed, kept = [], [], []
        keys, found = batch.column("_key").to_pylist(), batch.column("_found").to_pylist()
        for own, body, parts in zip(keys, raw_texts(batch, "_text"), found):
            words = body.split()
            gone = bytearray(len(words))
            for part in present(word_hashes(body), parts) if parts else ():
                for i, owner in enumerate(part["owners"], part["place"] >> 32):
                    if owner < own:
                        gone[i:i + window] = b"\1" * window
            totals.append(len(words))
            removed.append(sum(gone))
            kept.append(b" ".join(w for w, g in zip(words, gone) if not g) if parts else b" ".join(words))
        return {"n_words": pa.array(totals, pa.int64()), "n_removed": pa.array(removed, pa.int64()),
                "kept": pa.array(kept, pa.binary()).cast(pa.string())}

    return (add_columns(joined.unionByName(rest), compute,
                        [StructField("n_words", LongType()), StructField("n_removed", LongType()),
                         StructField("kept", StringType())])
            .select(F.col("_key").alias(key), "n_words", "n_removed", "kept"))
