"""Removal of runs of lines that an earlier document already has."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField

from shelfwise.llm.frames import add_columns, numbered, raw_texts, returning_memory
from shelfwise.session import written

MIX = np.uint64(0x9E3779B97F4A7C15)  # odd, so that no bit of a line's hash is lost


def _lines(text: bytes) -> tuple[list[bytes], list[int]]:
    """All lines of a text, and the numbers of those that hold a word."""
    lines = text.split(b"\n")
    return lines, [i for i, line in enumerate(lines) if not line.isspace() and line]


RUNS = "array<struct<start:int,size:int,run:long>>"


def _fingerprints(window: int, run_words: int, common_words: int):
    """Fingerprints of texts as rows: a line's hash, and the runs of lines around it that must match.

    Each shortest run that counts has the smallest of its line hashes as its
    fingerprint, so two texts that share the run select the same line of it.
    Shorter lines that may be boilerplate are fingerprints of their own.
    """
    @returning_memory
    def run(batches):
        for batch in batches:
            full = [[lines[n] for n in at] for lines, at in map(_lines, raw_texts(batch, "_text"))]
            counts = np.array([len(x) for x in full], np.int64)
            owner = np.repeat(np.arange(len(full)), counts)
            place = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
            hashes = np.fromiter((xxhash.xxh64_intdigest(x) for lines in full for x in lines),
                                 np.uint64, len(owner))
            words = np.fromiter((len(x.split()) for lines in full for x in lines), np.int64, len(owner))
            shorter, prints, n_words, found = np.zeros(len(owner) + 1, bool), 0, 0, []
            for size in range(1, min(window, len(owner)) + 1):
                last = slice(size - 1, None)
                span = len(owner) - size + 1
                prints = hashes if size == 1 else prints[:span] * MIX + hashes[last]
                n_words = words if size == 1 else n_words[:span] + words[last]
                least = np.arange(span) if size == 1 else np.where(hashes[last] < hashes[least[:span]],
                                                                   np.arange(size - 1, len(owner)), least[:span])
                enough = (owner[:span] == owner[last]) & ((n_words >= run_words) | (size == window))
                # A run is the union of its two shorter ones where both are long enough.
                at = np.flatnonzero(enough & ~(shorter[:-1] & shorter[1:]))
                found.append((least[at], at, size, prints[at]))
                if size == 1:
                    short = np.flatnonzero(~enough & (words >= common_words))
                shorter = enough
            if not len(owner):
                continue
            line, start, print_ = (np.concatenate([f[i] for f in found]) for i in (0, 1, 3))
            size = np.repeat([f[2] for f in found], [len(f[0]) for f in found])
            order = np.argsort(line, kind="stable")
            selected, first = np.unique(line[order], return_index=True)
            _, once = np.unique(hashes[short] + owner[short].astype(np.uint64) * MIX, return_index=True)
            lines = np.concatenate([selected, short])
            runs = pa.StructArray.from_arrays(
                [pa.array(np.concatenate([place[start][order], place[short]]), pa.int32()),
                 pa.array(np.concatenate([size[order], np.ones(len(short), np.int64)]), pa.int32()),
                 pa.array(np.concatenate([print_[order], hashes[short]]).view(np.int64))], ["start", "size", "run"])
            bounds = np.concatenate([first, np.arange(len(order), len(order) + len(short) + 1)])
            rows = pa.array(owner[lines], pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column("_key").take(rows), batch.column("_copy").take(rows),
                 pa.array(hashes[lines].view(np.int64)), pa.array(np.arange(len(lines)) >= len(selected)),
                 pa.array(np.isin(np.arange(len(lines)) - len(selected), once)),
                 pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), runs)],
                ["_key", "_copy", "print", "short", "once", "around"])
    return run


def repeated_runs(spark: SparkSession, docs: DataFrame, window: int = 3, run_words: int = 50,
                  common_share: float = 0.05, common_words: int = 3) -> DataFrame:
    """(_key, _copy, _runs): start and size of the runs of lines that occur earlier.

    A run counts from ``window`` lines or ``run_words`` words on. Texts are
    winnowed first: only lines of smallest hash among those of a shortest run
    are compared, which no shared run can do without. Where such a line occurs
    again, the match is extended both ways to the runs around it. Runs that
    overlap add up to the longer ones. A shorter line of ``common_words`` words
    or more counts if ``common_share`` of all documents hold it. Of equal runs
    the first one, by key and place, stays. A run that a third of all documents
    share is counted by partial aggregation, never paired.
    """
    fields = f"_key {docs.schema['_key'].dataType.simpleString()}, _copy long, print long, short boolean, once boolean"
    prints = written(spark, docs.mapInArrow(_fingerprints(window, run_words, common_words),
                                            f"{fields}, around {RUNS}"), "fingerprints")
    least = common_share * docs.count()
    shared = (prints.groupBy("print", "short").agg(F.count(F.lit(1)).alias("n"), F.count_if("once").alias("docs"))
              .filter(F.col("n") > 1).filter(~F.col("short") | (F.col("docs") >= least)).select("print", "short"))
    # Written, so that a run that many documents share can be split over tasks in each step.
    runs = written(spark, prints.join(shared, ["print", "short"], "left_semi")
                   .select("_key", "_copy", F.explode("around").alias("r")).select("_key", "_copy", "r.*"), "runs")
    at = F.struct("_key", "_copy", "start")
    first = written(spark, runs.groupBy("run").agg(F.min(at).alias("first"), F.max(at).alias("last")).filter(
        F.col("first") < F.col("last")).select("run", "first"), "first_runs")
    return (runs.join(first, "run").filter(at > F.col("first"))
            .groupBy("_key", "_copy").agg(F.collect_set(F.struct("start", "size")).alias("_runs")))


def _without(text: bytes, runs: list[dict] | None) -> tuple[bytes, int]:
    if not runs:
        return text, 0
    lines, full = _lines(text)
    gone = {full[r["start"] + i] for r in runs for i in range(r["size"])}
    return b"\n".join(line for i, line in enumerate(lines) if i not in gone), len(gone)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, window: int = 3, run_words: int = 50,
                          common_share: float = 0.05, common_words: int = 3,
                          text: str = "text", key: str = "doc_id") -> DataFrame:
    """``docs`` without lines that repeat, and with n_lines_removed.

    A line goes if it lies in a run of ``window`` lines, or of fewer lines with
    together ``run_words`` words, that also begins earlier: in a row with a
    smaller key, or further up in the same text. Lines must be equal to the
    byte. The first occurrence of every run stays whole.

    A shorter line alone may repeat by chance, as answers and headings do. It
    goes as boilerplate if the share ``common_share`` of all documents hold it and
    it has ``common_words`` words; its first occurrence stays too. As only the
    share counts, a growing corpus doesn't turn ordinary sentences into
    boilerplate. Lines without a word take no part and stay.

    NULL texts stay NULL, rows with a NULL key stay as they are. Rows that
    repeat a key but differ in text are told apart by a hash of the text; rows
    equal in both are treated alike. A column named n_lines_removed is replaced.
    """
    rows, (body, own) = numbered(docs, text, key)
    copy = F.xxhash64(body)
    runs = repeated_runs(spark, rows.filter(F.col(own).isNotNull()).select(
        F.col(own).alias("_key"), copy.alias("_copy"), F.col(body).alias("_text")),
        window, run_words, common_share, common_words)
    joined = (rows.join(runs, (F.col(own) == F.col("_key")) & (copy == F.col("_copy")), "left")
              .drop("_key", "_copy"))

    def compute(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        done = [_without(t, r)
                for t, r in zip(raw_texts(batch, body), batch.column("_runs").to_pylist())]
        empty = batch.column(body).is_null().to_pylist()
        return {body: pa.array([None if e else t.decode() for (t, _), e in zip(done, empty)], pa.string()),
                "n_lines_removed": pa.array([n for _, n in done], pa.int64())}

    changed = add_columns(joined, compute, [StructField(body, StringType()),
                                            StructField("n_lines_removed", LongType())])
    return changed.select(*[F.col(place).alias(name) for place, name in zip(rows.columns, docs.columns)
                            if name.lower() != "n_lines_removed"], "n_lines_removed")
