"""Troubleshooting queries staff run by hand. They never affect the reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.dates import as_of_timestamp, wanted_from
from shelfwise.functions.text import record_label
from shelfwise.operators import demand, details
from shelfwise.plans.reports import ReportBuilder
from shelfwise.rules import DEFAULT_AS_OF, as_date
from shelfwise.sources.catalog import load_catalog


def trace_title(spark: SparkSession, root: str, labels: Sequence[str] | None = None,
                as_of=DEFAULT_AS_OF, limit: int = 100) -> DataFrame:
    """Demand summary rows, with volume labels, of targets named by record label.

    A target matches when its own label or its title's label is listed
    (labels are trimmed and lower-cased first). ``labels=None`` traces every
    target. At most ``limit`` rows, by record id then label.
    """
    b = ReportBuilder(load_catalog(spark, root), as_date(as_of))
    meta = b.cat.record_metadata
    own = meta.select(F.col("id").alias("record_id"),
                      record_label(F.col("record_type_code"), F.col("record_num")).alias("label"))
    title = meta.select(F.col("id").alias("title_id"),
                        record_label(F.col("record_type_code"), F.col("record_num"))
                        .alias("title_label"))
    rows = (b.demand_summary.join(own, "record_id", "left")
            .join(title, "title_id", "left"))
    if labels is not None:
        wanted = [str(x).strip().lower() for x in labels]
        rows = rows.filter(F.col("label").isin(*wanted) | F.col("title_label").isin(*wanted))
    vols = details.volume_labels(b.cat).select("record_id", "vol")
    return (rows.join(vols, "record_id", "left")
            .orderBy(F.asc("record_id"), F.asc_nulls_last("vol"))
            .limit(limit)
            .select("label", "record_id", "vol", "bcode2", "count_active_holds",
                    "count_active_copies", "count_copies_on_order"))


def hold_delay_status(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF,
                      patrons: Sequence[int] = ()) -> DataFrame:
    """When each hold is wanted from, and whether a real delay has passed."""
    holds = demand.distinct_holds(load_catalog(spark, root).hold_requests,
                                  ("id", "patron_record_id", "placed_gmt", "delay_days"))
    if patrons:
        holds = holds.filter(F.col("patron_record_id").isin(*[int(p) for p in patrons]))
    nwb = wanted_from(F.col("placed_gmt"), F.col("delay_days"))
    passed = F.coalesce((F.col("delay_days") > 0) & (nwb < as_of_timestamp(as_date(as_of))),
                        F.lit(False))
    return holds.select(F.col("id").alias("hold_id"), "patron_record_id", "placed_gmt",
                        "delay_days", nwb.alias("not_wanted_before"),
                        passed.alias("past_not_wanted_before"))


def holds_by_level(spark: SparkSession, root: str) -> DataFrame:
    """Distinct holds per record level of the held record (NULL: not found).

    Holds are counted per record first, then the level is joined."""
    cat = load_catalog(spark, root)
    per_record = (demand.distinct_holds(cat.hold_requests, ("id", "record_id"))
                  .groupBy("record_id").agg(F.count(F.lit(1)).alias("_n")))
    meta = cat.record_metadata.select(F.col("id").alias("record_id"), "record_type_code")
    return (per_record.join(meta, "record_id", "left")
            .groupBy("record_type_code").agg(F.sum("_n").cast("long").alias("hold_count")))


def linked_record_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per held title and hold level: holds, linked copies and linked volumes."""
    cat = load_catalog(spark, root)
    holds = (demand.eligible_holds(cat).filter(F.col("title_id").isNotNull())
             .groupBy("title_id", "record_type_code")
             .agg(F.count(F.lit(1)).alias("hold_count")))
    copies = (cat.item_records.filter(F.col("bib_record_id").isNotNull())
              .groupBy(F.col("bib_record_id").alias("title_id"))
              .agg(F.count(F.lit(1)).alias("linked_copies")))
    volumes = (cat.volume_links.groupBy(F.col("bib_record_id").alias("title_id"))
               .agg(F.count_distinct("volume_record_id").alias("linked_volumes")))
    return (holds.join(details.title_labels(cat), "title_id", "left")
            .join(copies, "title_id", "left")
            .join(volumes, "title_id", "left")
            .select("title_id", "record_type_code", "bib_num", "hold_count",
                    F.coalesce("linked_copies", F.lit(0)).cast("long").alias("linked_copies"),
                    F.coalesce("linked_volumes", F.lit(0)).cast("long").alias("linked_volumes")))
