"""Search of titles by words, through a stored index."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.operators.details import title_labels
from shelfwise.session import scratch_path
from shelfwise.sources.catalog import load_catalog

SEARCHES = ("lantern keeper", "The Hidden GARDEN", "café rooke")
# Weights of the ranking: how fast repeats of a word stop to count, and how much longer titles lose.
REPEATS, LENGTH = 1.2, 0.75


def words_of(text: Column) -> Column:
    """The runs of letters, marks and digits, in lower case."""
    return F.transform(F.regexp_extract_all(text, F.lit(r"[\p{L}\p{M}\p{Nd}]+"), F.lit(0)), F.lower)


def build_title_index(spark: SparkSession, root: str, folder: str) -> str:
    """Write what searches need to ``folder``: word entries, titles for display, and totals.

    An entry says how often a title and its author hold a word, and how long
    they are. Entries are sorted by word, so a search reads only the row groups
    of its own words.
    """
    cat = load_catalog(spark, root)
    title = cat.bib_records.select(
        F.col("record_id").alias("bib_record_id"),
        F.concat(words_of(F.col("best_title")),
                 F.coalesce(words_of(F.col("best_author")), F.array().cast("array<string>"))).alias("words"))
    entries = (title.select("bib_record_id", F.size("words").alias("length"), F.explode("words").alias("word"))
               .groupBy("word", "bib_record_id", "length").agg(F.count(F.lit(1)).alias("found")))
    entries.repartitionByRange("word").sortWithinPartitions("word", "bib_record_id").write.parquet(f"{folder}/entries")
    title.agg(F.count(F.lit(1)).alias("titles"), F.avg(F.size("words")).alias("mean_length")).write.parquet(
        f"{folder}/totals")
    (cat.bib_records.select(F.col("record_id").alias("bib_record_id"), "best_title")
     .join(title_labels(cat).withColumnRenamed("title_id", "bib_record_id"), "bib_record_id", "left")
     .repartitionByRange("bib_record_id").sortWithinPartitions("bib_record_id").write.parquet(f"{folder}/titles"))
    return folder


def title_search(spark: SparkSession, root: str, searches: Iterable[str] = SEARCHES, k: int = 10,
                 index: str | None = None) -> DataFrame:
    """The ``k`` titles that match each search best, by the words they share.

    Rare words weigh more than frequent ones, repeats and long titles add less.
    ``index`` is a folder that ``build_title_index`` wrote; without it a new
    index is built first. Case, punctuation and order of words don't matter.
    """
    index = index or build_title_index(spark, root, scratch_path(spark, "title_index"))
    asked = spark.createDataFrame([(s,) for s in dict.fromkeys(searches)], "search string").select(
        "search", F.explode(F.array_distinct(words_of(F.col("search")))).alias("word"))
    words = [r.word for r in asked.select("word").distinct().collect()]  # as few as staff type
    entries = spark.read.parquet(f"{index}/entries").filter(F.col("word").isin(words))
    holders = entries.groupBy("word").agg(F.count(F.lit(1)).alias("holders"))
    totals = spark.read.parquet(f"{index}/totals").head()
    rarity = F.log(1 + (F.lit(totals.titles) - F.col("holders") + 0.5) / (F.col("holders") + 0.5))
    brevity = REPEATS * (1 - LENGTH + LENGTH * F.col("length") / F.lit(totals.mean_length))
    weight = rarity * (REPEATS + 1) * F.col("found") / (F.col("found") + brevity)
    best = Window.partitionBy("search").orderBy(F.desc("score"), "bib_record_id")
    ranked = (asked.join(entries.join(F.broadcast(holders), "word"), "word")
              .groupBy("search", "bib_record_id").agg(F.round(F.sum(weight), 6).alias("score"))
              .withColumn("match_rank", F.row_number().over(best)).filter(F.col("match_rank") <= k))
    return ranked.join(spark.read.parquet(f"{index}/titles"), "bib_record_id").select(
        "search", "match_rank", "bib_record_id", "bib_num", "best_title", "score")
