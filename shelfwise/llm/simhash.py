"""Near-duplicate documents by the bit distance of their SimHash fingerprints."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField

from shelfwise.llm.frames import add_columns, give_back_memory, raw_texts
from shelfwise.operators.graph import connected_components
from shelfwise.session import written


def fingerprint(text: bytes, shingle_words: int = 4, seed: int = 42, chunk: int = 1 << 16) -> int:
    """The 64-bit SimHash of a text, as a signed number.

    Bit b is 1 if it is 1 in more than half of the XXH64 hashes of the text's
    shingles, repeats included. A-Z count as a-z; words are what white space
    in ASCII separates. A text with fewer words than a shingle is one shingle,
    a text without words has fingerprint zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = [e + i for i, e in enumerate(accumulate(map(len, words)))]
    starts = [0] + [e + 1 for e in ends[:-1]]
    count = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, count, chunk):
        some = range(at, min(at + chunk, count))
        hashes = np.fromiter(
            (xxhash.xxh64_intdigest(joined[starts[i]:ends[min(i + shingle_words, len(words)) - 1]], seed)
             for i in some), dtype=">u8", count=len(some))
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > count).tobytes(), "big", signed=True)


def _components(n: int, u: np.ndarray, v: np.ndarray) -> np.ndarray:
    """Smallest position of each of n points that the links u-v connect."""
    label = np.arange(n)
    while len(u):
        low = np.minimum(label[u], label[v])
        before = label.copy()
        np.minimum.at(label, label[u], low)
        np.minimum.at(label, label[v], low)
        np.minimum.at(label, u, low)
        np.minimum.at(label, v, low)
        label = label[label]
        if np.array_equal(label, before):
            break
    return label


def close_pairs(a: np.ndarray, b: np.ndarray | None, distance: int,
                block: int = 512) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions in a and b (None: a itself) whose fingerprints differ in few bits.

    Every pair of blocks is compared by exclusive or and bit counts, except
    where the population counts of the four 16-bit quarters already differ by
    more than ``distance`` together. Sorting by these counts makes blocks narrow.
    """
    def blocks(x: np.ndarray):
        quarters = np.bitwise_count(x.view(np.uint16).reshape(-1, 4)).astype(np.int16)
        order = np.lexsort(quarters.T)
        cut = range(0, len(x), block)
        rows = [order[i:i + block] for i in cut]
        return (rows, [x[r] for r in rows], np.array([quarters[r].min(axis=0) for r in rows]),
                np.array([quarters[r].max(axis=0) for r in rows]))

    rows_a, bits_a, low_a, high_a = blocks(a)
    rows_b, bits_b, low_b, high_b = (rows_a, bits_a, low_a, high_a) if b is None else blocks(b)
    for i in range(len(rows_a)):
        gap = np.maximum(0, np.maximum(low_b - high_a[i], low_a[i] - high_b)).sum(axis=1)
        for j in np.flatnonzero(gap <= distance):
            if b is None and j < i:
                continue
            x, y = np.nonzero(np.bitwise_count(bits_a[i][:, None] ^ bits_b[j][None, :]) <= distance)
            if len(x):
                yield rows_a[i][x], rows_b[j][y]


def _tile_links(distance: int):
    def links(table: pa.Table) -> pa.Table:
        """A star of links for each group of fingerprints that two tiles connect."""
        side = table.column("second").to_numpy()
        bits = table.column("bits").to_numpy().view(np.uint64)
        node = table.column("node").to_numpy()
        order = np.lexsort((node, side))  # the same links if the task runs again
        bits, node, first = bits[order], node[order], int((~side).sum())
        within = table.column("a")[0] == table.column("b")[0]
        u, v = np.empty(0, np.int64), np.empty(0, np.int64)
        pending, size = [], 0

        def contract():
            label = _components(len(bits), np.concatenate([u, *(p[0] for p in pending)]),
                                np.concatenate([v, *(p[1] for p in pending)]))
            linked = np.flatnonzero(label != np.arange(len(bits)))
            return linked, label[linked]

        if within or 0 < first < len(bits):
            for x, y in close_pairs(bits[:first], None if within else bits[first:], distance):
                pending.append((x, y if within else y + first))
                size += len(x)
                if size > 1 << 20:
                    u, v = contract()
                    pending, size = [], 0
        u, v = contract()
        pending = []
        give_back_memory()
        return pa.table({"src": pa.array(node[u], pa.int64()), "dst": pa.array(node[v], pa.int64())})
    return links


def fingerprint_links(distinct: DataFrame, distance: int = 4, tile_rows: int = 1 << 17,
                      least_rows: int = 1 << 12) -> DataFrame:
    """Links (src, dst) that connect all fingerprints within ``distance`` bits of each other.

    ``distinct`` has one row (bits, node) per fingerprint. Rows are dealt into
    tiles by population count, of ``least_rows`` to ``tile_rows`` rows; a count with many rows
    gets several. Two
    tiles meet in one task unless their population counts differ by more than
    ``distance``, which proves all their fingerprints apart. A task holds two
    tiles and returns fewer links than it has rows, however many pairs are
    close. Only the 65 sizes by population count reach the driver.
    """
    ones = F.bit_count("bits")
    sizes = dict(distinct.groupBy(ones.alias("ones")).count().collect())
    most = min(tile_rows, max(least_rows, sum(sizes.values()) // 12))
    tiles: list[tuple[int, int]] = []  # population counts from, to
    first, parts = [0] * 65, [1] * 65
    room = 0
    for count in range(65):
        n = sizes.get(count, 0)
        if n > room or not tiles:
            first[count], parts[count] = len(tiles), max(1, -(-n // most))
            tiles += [(count, count)] * parts[count]
            room = most - n if parts[count] == 1 else 0
        else:
            first[count] = len(tiles) - 1
            tiles[-1] = (tiles[-1][0], count)
            room -= n
    own = [tiles[f] for f in first]
    near = [[t for t, (low, high) in enumerate(tiles) if low - b <= distance and a - high <= distance]
            for a, b in own]

    def at(values: list[int]):
        return F.array(*map(F.lit, values))[ones]

    tile = at(first) + F.pmod(F.xxhash64("bits"), at(parts)).cast("int")
    met = (distinct.select("bits", "node", tile.alias("tile"),
                           F.explode(F.sequence(at([n[0] for n in near]), at([n[-1] for n in near])))
                           .alias("other"))
           .select(F.least("tile", "other").alias("a"), F.greatest("tile", "other").alias("b"),
                   (F.col("tile") > F.col("other")).alias("second"), "bits", "node"))
    return met.groupBy("a", "b").applyInArrow(_tile_links(distance), "src long, dst long")


def near_duplicates(spark: SparkSession, docs: DataFrame, shingle_words: int = 4, distance: int = 4,
                    seed: int = 42, text: str = "text", key: str = "doc_id") -> DataFrame:
    """(key, fingerprint, component_id) for each row of ``docs``.

    Documents whose fingerprints differ in at most ``distance`` bits are
    linked; component_id is the smallest key that links reach, the row's own
    included. Equal fingerprints are compared once, so groups of copies cost
    nothing. Texts without words, NULL ones included, have fingerprint zero and
    are linked like any other. Rows with a NULL key get the component of their
    fingerprint, NULL if no row with a key has it. Keys are integers; rows
    that repeat a key are in one component.
    """
    prints = add_columns(
        docs.select(F.col(key).alias("_key"), F.col(text).alias("_text")),
        lambda batch: {"bits": pa.array(
            [fingerprint(t, shingle_words, seed) for t in raw_texts(batch, "_text")], pa.int64())},
        [StructField("bits", LongType())]).drop("_text")
    prints = written(spark, prints, "fingerprints")
    distinct = written(spark, prints.filter(F.col("_key").isNotNull())
                       .groupBy("bits").agg(F.min("_key").cast("long").alias("node")), "distinct")
    groups = connected_components(spark, distinct.select("node").distinct(),
                                  fingerprint_links(distinct, distance))
    group_of = distinct.join(groups, "node").select("bits", "component")
    return (prints.join(group_of, "bits", "left")
            .select(F.col("_key").alias(key),
                    F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"),
                    F.col("component").alias("component_id")))
