"""Fixed phrases of a corpus: word sequences that occur together more than their parts suggest."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.llm.frames import raw_texts, slices_by_bytes
from shelfwise.session import written

SPACE, BREAK = ord(" "), ord("\n")
# A to Z in lower case, tabs as spaces, and every sign that ends a passage as a line end.
PLAIN = bytes(BREAK if chr(b) in ".,;:!?\n\v\f\r" else SPACE if b == ord("\t")
              else b + 32 if ord("A") <= b <= ord("Z") else b for b in range(256))
UNKNOWN = "und"
LONGEST = 4
MIX = np.uint64(0x9E3779B97F4A7C15)
STRIPE = "lang string, prefix string, words array<string>, counts array<long>"


class Sieve(NamedTuple):
    """A bitmap over the upper bits of 64-bit hashes; what it lacks is surely not in the set."""

    bits: np.ndarray
    shift: int

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        """Which of the unsigned hashes may be in the set."""
        at = hashes >> np.uint64(self.shift)
        return (self.bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def sieve(members: DataFrame, hash_column: str, most_bits: int = 29) -> Sieve:
    """A sieve of the hashes in a written table, of 2 ** ``most_bits`` bits (64 MB) at most.

    Up to that size it has 32 bits for each member. Beyond, it lets more through,
    which costs time but changes no result.
    """
    size = min(most_bits, max(15, (32 * members.count()).bit_length()))
    at = F.shiftrightunsigned(hash_column, 64 - size) + 1
    parts = (members.select(F.bitmap_bucket_number(at).alias("part"), F.bitmap_bit_position(at).alias("bit"))
             .groupBy("part").agg(F.bitmap_construct_agg("bit").alias("bits")).toArrow())
    bits = np.zeros((1 << size) // 8, np.uint8)
    for part, found in zip(parts.column("part").to_pylist(), parts.column("bits").to_pylist()):
        bits[(part - 1) * len(found):part * len(found)] = np.frombuffer(found, np.uint8)
    return Sieve(bits, 64 - size)


class Words(NamedTuple):
    """The words of a few documents in a row."""

    text: pa.Array      # distinct words
    code: np.ndarray    # place in text of each word
    passage: np.ndarray  # words of one passage are neighbours and have the same number
    lang: np.ndarray    # place in langs of each word's language
    langs: list[str]

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word with its language, the one that Spark's xxhash64 gives."""
        keys, at = np.unique(self.lang * len(self.text) + self.code, return_inverse=True)
        seeds = [xxhash.xxh64_intdigest(x.encode(), 42) for x in self.langs]
        raw = self.text.cast(pa.binary()).to_pylist()
        n = max(1, len(raw))
        return np.fromiter((xxhash.xxh64_intdigest(raw[k % n], seeds[k // n]) for k in keys.tolist()),
                           np.uint64, len(keys))[at]


def read_words(texts: list[bytes], langs: list[str]) -> Words:
    data = np.frombuffer(b"".join(t.translate(PLAIN) + b"\n" for t in texts), np.uint8)
    ends = np.cumsum([len(t) + 1 for t in texts])
    gap = (data == SPACE) | (data == BREAK)
    starts = np.flatnonzero(~gap & np.concatenate([[True], gap[:-1]]))
    stops = np.flatnonzero(gap & np.concatenate([[False], ~gap[:-1]]))
    offsets = np.concatenate([[0], np.cumsum(stops - starts)]).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(starts), pa.py_buffer(offsets), pa.py_buffer(data[~gap])).dictionary_encode()
    names, of_text = np.unique(np.array(langs, object), return_inverse=True)
    return Words(words.dictionary, words.indices.to_numpy().astype(np.int64),
                 np.cumsum(data == BREAK, dtype=np.int32)[starts],
                 of_text[np.searchsorted(ends, starts, "right")], names.tolist())


def stripes(words: Words, longest: int, follows: np.ndarray | None = None) -> Iterator[pa.RecordBatch]:
    """For each prefix of up to ``longest`` - 1 words, how often each word follows it within a passage.

    ``follows`` tells for each word whether it may be joined with the one
    before it. The empty prefix counts the words themselves; with ``follows``
    it is left out.
    """
    n = max(1, len(words.text))
    start = np.arange(len(words.code))  # of each phrase
    prefix, names, lang = words.lang, pa.array([""] * len(words.langs), pa.string()), np.arange(len(words.langs))
    for size in range(1, longest + 1):
        keys, at, counts = np.unique(prefix * n + words.code[start + size - 1],
                                     return_inverse=True, return_counts=True)
        before, last = np.divmod(keys, n)
        if len(keys) and (size > 1 or follows is None):
            first = np.flatnonzero(np.diff(before, prepend=-1))
            bounds = pa.array(np.append(first, len(keys)), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.array(words.langs, object)[lang[before[first]]], pa.string()),
                 names.take(pa.array(before[first])),
                 pa.ListArray.from_arrays(bounds, words.text.take(pa.array(last))),
                 pa.ListArray.from_arrays(bounds, pa.array(counts, pa.int64()))],
                ["lang", "prefix", "words", "counts"])
        if size == longest:
            return
        said = words.text.take(pa.array(last))
        names = said if size == 1 else pc.binary_join_element_wise(names.take(pa.array(before)), said, " ")
        lang = lang[before]
        more = start + size < len(words.code)
        more[more] = words.passage[start[more]] == words.passage[start[more] + size]
        if follows is not None:
            more[more] = follows[start[more] + size]
        start, prefix = start[more], at[more]


def merged(parts: DataFrame) -> DataFrame:
    """(lang, prefix, word, n): stripes added up word by word, so that no prefix has to fit into one task."""
    entry = F.explode(F.arrays_zip("words", "counts")).alias("entry")
    return (parts.select("lang", "prefix", entry)
            .groupBy("lang", "prefix", F.col("entry.words").alias("word")).agg(F.sum("entry.counts").alias("n")))


def _joined(words: Column) -> Column:
    return F.array_join(words, " ")


def fixed_phrases(spark: SparkSession, docs: DataFrame, least: int = 30, top: int = 2000,
                  longest: int = LONGEST, slice_bytes: int = 8_000_000,
                  text: str = "text", lang: str = "lang") -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the ``top`` fixed phrases of each language.

    Words are what spaces and tabs separate, in lower case as far as A to Z go.
    No phrase crosses a line end or one of ``.,;:!?``. Candidates have 2 to
    ``longest`` words and occur ``least`` times (a). Cut in two, with parts that
    occur l and r times, a phrase scores 2,000,000 * a / (l + r), rounded down;
    of all cuts the one of lowest score counts, then the one after fewer words.
    A candidate is left out if a longer one around it occurs at least 80% as
    often. Ties go to the more frequent phrase, then to the smaller one. n counts
    the words of the language.

    A NULL text counts as empty, a NULL language as ``und``. Repeated rows count
    each time.

    Words are counted first. Then pairs of frequent words are counted by hash
    alone, and only phrases whose pairs are all frequent enough are spelled
    out. Both choices pass through sieves of bounded size that let too much
    through at worst, so all counts are exact.
    """
    rows = docs.select(F.coalesce(F.col(lang), F.lit(UNKNOWN)).alias("_lang"), F.col(text).alias("_text"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[Words]:
        for batch in batches:
            texts, langs = raw_texts(batch, "_text"), batch.column("_lang").to_pylist()
            for part in slices_by_bytes([len(t) for t in texts], slice_bytes):
                yield read_words(texts[part], langs[part])

    def count_words(batches):
        for words in read(batches):
            yield from stripes(words, 1)

    words = written(spark, merged(rows.mapInArrow(count_words, STRIPE)), "words")
    frequent = words.filter(F.col("n") >= least)
    known = spark.sparkContext.broadcast(sieve(frequent.select(F.xxhash64("lang", "word").alias("hash")), "hash"))

    def pairs(found: Words) -> tuple[np.ndarray, np.ndarray]:
        """Which words follow one in their passage where both are frequent, and the hashes of these pairs."""
        hashes = found.hashes()
        near = known.value.holds(hashes)
        follows = np.zeros(len(near), bool)
        follows[1:] = near[1:] & near[:-1] & (found.passage[1:] == found.passage[:-1])
        at = np.flatnonzero(follows)
        return follows, hashes[at - 1] * MIX + hashes[at]

    def count_pairs(batches):
        for found in read(batches):
            hashes, counts = np.unique(pairs(found)[1], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(counts, pa.int64())],
                                             ["hash", "n"])

    joined = written(spark, rows.mapInArrow(count_pairs, "hash long, n long").groupBy("hash")
                     .agg(F.sum("n").alias("n")).filter(F.col("n") >= least).select("hash"), "pairs")
    usual = spark.sparkContext.broadcast(sieve(joined, "hash"))

    def count_phrases(batches):
        for found in read(batches):
            follows, hashes = pairs(found)
            follows[follows] = usual.value.holds(hashes)
            yield from stripes(found, longest, follows)

    longer = written(spark, merged(rows.mapInArrow(count_phrases, STRIPE)).filter(F.col("n") >= least), "stripes")
    return _ranked(words, frequent.unionByName(longer), top)


def _ranked(words: DataFrame, entries: DataFrame, top: int) -> DataFrame:
    """The best phrases from merged stripes, each entry being the phrase of its prefix and word."""
    phrase = F.when(F.col("prefix") == "", F.col("word")).otherwise(F.concat_ws(" ", "prefix", "word"))
    found = entries.select("lang", "prefix", phrase.alias("phrase"), "n")
    longer = found.filter("prefix != ''")
    without_first = F.expr("substring(phrase, instr(phrase, ' ') + 1)")
    around = (longer.select("lang", F.explode(F.array("prefix", without_first)).alias("phrase"), "n")
              .groupBy("lang", "phrase").agg(F.max("n").alias("around")))
    kept = (longer.join(around, ["lang", "phrase"], "left")
            .filter(F.expr("around IS NULL OR 5 * cast(around AS decimal(20)) < 4 * cast(n AS decimal(20))"))
            .select("lang", "phrase", F.col("n").alias("a"), F.split("phrase", " ").alias("w")))
    cut = F.explode(F.sequence(F.lit(1), F.size("w") - 1)).alias("k")
    cuts = kept.select("*", cut).select(
        "lang", "phrase", "a", "k", _joined(F.slice("w", F.lit(1), F.col("k"))).alias("first"),
        _joined(F.slice("w", F.col("k") + 1, F.size("w"))).alias("rest"))
    first = found.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l"))
    rest = found.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r"))
    score = F.expr("2000000 * cast(a AS decimal(20)) div (cast(l AS decimal(20)) + r)")
    scored = (cuts.join(first, ["lang", "first"]).join(rest, ["lang", "rest"])
              .groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    best = scored.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    return best.join(words.groupBy("lang").agg(F.sum("n").alias("n")), "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
