"""Titles to offer instead of those that patrons wait for."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.operators.demand import target_records
from shelfwise.plans.fulfilment import free_copies, pull_list
from shelfwise.plans.reports import ReportBuilder
from shelfwise.rules import DEFAULT_AS_OF, as_date
from shelfwise.session import written
from shelfwise.sources.catalog import Catalog, load_catalog, read_table

BLOCKS = 128  # of wanted titles; a fixed number, so that copies of the offered ones grow only with their patrons


def title_patrons(spark: SparkSession, root: str, cat: Catalog) -> DataFrame:
    """(title_id, patron): who ever had a hold on a title or one of its volumes, each once."""
    titles = target_records(cat).filter("title_id IS NOT NULL").select("record_id", "title_id")
    held = [read_table(spark, root, name).select("record_id", F.col("patron_record_id").alias("patron"))
            for name in ("hold_requests", "hold_history")]
    return held[0].unionByName(held[1]).distinct().join(titles, "record_id").select("title_id", "patron").distinct()


def _most_active(holders: DataFrame) -> DataFrame:
    """(title_id, patron): the one patron of each title who holds most titles altogether."""
    return holders.groupBy("title_id").agg(F.max(F.struct("titles", "patron")).alias("top")).select(
        "title_id", F.col("top.patron").alias("patron"))


def _similarity(shared: Column) -> Column:
    """The cosine of two titles' sets of patrons."""
    return F.round(shared / F.sqrt(F.col("patrons_a") * F.col("patrons_b")), 6)


def shared_patrons(spark: SparkSession, holders: DataFrame, wanted: DataFrame, offered: DataFrame,
                   least: int = 3, least_similar: float = 0.0, most: int | None = None) -> DataFrame:
    """(a, b, shared): pairs of a wanted and an offered title with ``least`` patrons in common or more.

    With ``most``, only the offered titles most similar to each wanted one are
    returned, the smaller id first among equals.

    Two titles with ``least`` common patrons still have one after each has lost
    its ``least`` - 1 most active ones. So pairs are found through the others
    alone, and patrons who hold very many titles, being the most active ones
    nearly everywhere, don't pair all of them. What they share is added by
    looking up just those few patrons for the pairs found.

    Similar pairs still grow faster than the titles. Wanted titles are therefore
    dealt into BLOCKS, each of which gets a copy of the much fewer patrons of
    offered titles, so that pairs are counted and ranked where they are found.
    """
    activity = holders.groupBy("patron").agg(F.count(F.lit(1)).alias("titles"))
    sizes = holders.groupBy("title_id").agg(F.count(F.lit(1)).alias("patrons"))
    left = written(spark, holders.join(activity, "patron"), "title_patrons")
    tops = []
    for _ in range(least - 1):
        top = written(spark, _most_active(left), "active_patrons")
        left = left.join(top, ["title_id", "patron"], "left_anti")
        tops.append(top)
    active = left.select("title_id", "patron").limit(0)
    for top in tops:
        active = active.unionByName(top)
    titles = sizes.filter(F.col("patrons") >= least).join(active.groupBy("title_id").agg(F.collect_set("patron").alias("active")), "title_id", "left")

    def side(rows: DataFrame, chosen: DataFrame, name: str, block: Column) -> DataFrame:
        renamed = {c: f"{c}_{name}" for c in ("patrons", "active")} | {"title_id": name}
        return (rows.join(chosen, "title_id", "left_semi").withColumn("block", block)
                .withColumnsRenamed(renamed).repartitionById(BLOCKS, F.col("block")))

    left = written(spark, left.select("title_id", "patron"), "other_patrons")
    own, every = F.pmod(F.hash("title_id"), F.lit(BLOCKS)), F.explode(F.sequence(F.lit(0), F.lit(BLOCKS - 1)))
    others = {"a": side(left, wanted, "a", own), "b": side(left, offered, "b", every)}
    few = F.array().cast(holders.select(F.array("patron")).schema[0].dataType)
    pairs = (others["a"].join(others["b"], ["block", "patron"]).filter("a != b")
             .groupBy("block", "a", "b").agg(F.count(F.lit(1)).alias("shared"))
             .join(side(titles, wanted, "a", own), ["block", "a"]).join(side(titles, offered, "b", every), ["block", "b"])
             .withColumns({f"active_{name}": F.coalesce(f"active_{name}", few) for name in "ab"})
             .filter(_similarity(F.col("shared") + 2 * (least - 1)) >= least_similar)
             .withColumn("shared", F.col("shared") + F.size(F.array_intersect("active_a", "active_b"))))
    for one, other in ("ab", "ba"):
        kept = [F.first(c).alias(c) for c in ("shared", "patrons_a", "patrons_b", "active_a", "active_b")]
        pairs = (pairs.withColumn("patron", F.explode_outer(F.array_except(f"active_{one}", f"active_{other}")))
                 .join(others[other].withColumn("found", F.lit(1)), ["block", other, "patron"], "left")
                 .groupBy("block", "a", "b").agg(*kept, F.count("found").alias("more"))
                 .withColumn("shared", F.col("shared") + F.col("more")).drop("more"))
    pairs = pairs.filter((F.col("shared") >= least) & (_similarity(F.col("shared")) >= least_similar))
    if most is not None:
        best = Window.partitionBy("block", "a").orderBy(_similarity(F.col("shared")).desc(), "b")
        pairs = pairs.withColumn("place", F.row_number().over(best)).filter(F.col("place") <= most)
    return pairs.select("a", "b", "shared")


def alternative_title_offers(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, most: int = 5,
                             least_shared: int = 3, least_similar: float = 0.1) -> DataFrame:
    """For each title on a report, up to ``most`` titles with idle copies that the same patrons hold.

    Similarity is the cosine of the two titles' sets of patrons. Idle copies are
    on the shelf and not needed for any hold next in line.
    """
    cat, as_of = load_catalog(spark, root), as_date(as_of)
    holders = written(spark, title_patrons(spark, root, cat), "holders")
    reported = written(spark, ReportBuilder(cat, as_of).report_waterfall.filter("report IS NOT NULL")
                       .select("title_id").distinct(), "reported_titles")
    needed = pull_list(cat, as_of).select("item_record_id")
    idle = written(spark, free_copies(cat).join(needed, "item_record_id", "left_anti")
                   .filter("bib_record_id IS NOT NULL").groupBy(F.col("bib_record_id").alias("title_id"))
                   .agg(F.count(F.lit(1)).alias("idle_copies")), "idle_copies")
    sizes = holders.groupBy("title_id").agg(F.count(F.lit(1)).alias("patrons"))
    of = lambda name: sizes.select(F.col("title_id").alias(name), F.col("patrons").alias(f"patrons_{name}"))
    best = Window.partitionBy("a").orderBy(F.desc("similarity"), "b")
    return (shared_patrons(spark, holders, reported, idle, least_shared, least_similar, most)
            .join(of("a"), "a").join(of("b"), "b").withColumn("similarity", _similarity(F.col("shared")))
            .withColumn("offer_rank", F.row_number().over(best)).filter(F.col("offer_rank") <= most)
            .join(idle.withColumnRenamed("title_id", "b"), "b")
            .select(F.col("a").alias("bib_record_id"), F.col("b").alias("offered_bib_record_id"), "offer_rank",
                    F.col("shared").alias("shared_patrons"), "similarity", "idle_copies"))
