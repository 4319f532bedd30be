"""Demand side: which holds count, and per-target hold statistics.

A *target* is the record a hold is placed on: a title (record type 'b') or a
volume ('j'). Holds on copies ('i') are ignored by the reports.

Scale note: one title may carry a tenth or more of all holds, so hold rows
are never joined or windowed on the target key. Everything that depends only
on the hold (flags, patron type, age) is evaluated per hold and summed per
target with partial (map-side) aggregation; the per-target conditions
(record type, title, cataloging) are joined to the much smaller aggregate.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.dates import hold_age_days, wanted_from
from shelfwise.rules import DEFAULT_RULES, Rules
from shelfwise.sources.catalog import Catalog

TARGET_TYPES = ("b", "j")


HOLD_COLUMNS = ("id", "record_id", "patron_record_id", "placed_gmt", "delay_days",
                "pickup_location_code")


def distinct_holds(holds: DataFrame, columns: tuple[str, ...] | None = None) -> DataFrame:
    """One row per hold id, projected to ``columns`` (default: all).

    Repeated extract rows of a hold are exact copies, so a distinct over the
    projected columns is one row per id; it plans as a hash aggregate with
    map-side combining, unlike a keep-first deduplication.
    """
    return holds.select(*(columns or holds.columns)).distinct()


def unflagged_holds(holds: DataFrame) -> DataFrame:
    """Holds that are not borrowed, interlibrary or frozen. A NULL flag drops
    the hold. The comparisons push down into the Parquet scan."""
    return holds.filter((F.col("is_ir") == F.lit(False))
                        & (F.col("is_ill") == F.lit(False))
                        & (F.col("is_frozen") == F.lit(False)))


def volume_titles(volume_links: DataFrame) -> DataFrame:
    """The title of each volume: the smallest linked title id."""
    return (volume_links.groupBy("volume_record_id")
            .agg(F.min("bib_record_id").alias("title_id")))


def target_records(cat: Catalog) -> DataFrame:
    """Every title and volume record with its title and the title's bib state.

    Columns: record_id, record_type_code, record_num, title_id, has_bib,
    uncataloged, bcode2. ``uncataloged`` is true when the title has a bib row with a NULL
    cataloging date; a title without a bib row is not uncataloged.
    """
    meta = (cat.record_metadata
            .filter(F.col("record_type_code").isin(*TARGET_TYPES))
            .select(F.col("id").alias("record_id"), "record_type_code", "record_num"))
    vols = volume_titles(cat.volume_links).withColumnRenamed(
        "volume_record_id", "record_id")
    bibs = cat.bib_records.select(
        F.col("record_id").alias("title_id"), "bcode2",
        F.col("cataloging_date_gmt").isNull().alias("uncataloged"),
        F.lit(True).alias("has_bib"))
    with_title = (meta.join(vols, "record_id", "left")
                  .withColumn("title_id",
                              F.when(F.col("record_type_code") == "b", F.col("record_id"))
                              .otherwise(F.col("title_id"))))
    return (with_title.join(bibs, "title_id", "left")
            .select("record_id", "record_type_code", "record_num", "title_id",
                    F.coalesce("has_bib", F.lit(False)).alias("has_bib"),
                    F.coalesce("uncataloged", F.lit(False)).alias("uncataloged"),
                    "bcode2"))


def eligible_targets(cat: Catalog) -> DataFrame:
    """Title and volume records whose holds enter the reports."""
    return target_records(cat).filter(~F.col("uncataloged"))


def open_holds(cat: Catalog, columns: tuple[str, ...] = HOLD_COLUMNS) -> DataFrame:
    """Distinct unflagged holds, without any patron or target lookup."""
    return distinct_holds(unflagged_holds(cat.hold_requests), columns)


def on_eligible_targets(cat: Catalog, per_record: DataFrame,
                        target_columns: tuple[str, ...] = ()) -> DataFrame:
    """Rows already aggregated per record_id, for records whose holds enter the reports.

    Joining after the aggregation keeps a popular title's holds out of the join.
    """
    return per_record.join(eligible_targets(cat).select("record_id", *target_columns), "record_id")


def holds_with_ptype(cat: Catalog, patron_columns: tuple[str, ...] = (),
                     hold_columns: tuple[str, ...] = ()) -> DataFrame:
    """Distinct unflagged holds with the patron's type (NULL for unknown patrons)."""
    patrons = cat.patron_records.select(
        F.col("record_id").alias("patron_record_id"), "ptype_code", *patron_columns)
    return open_holds(cat, HOLD_COLUMNS + hold_columns).join(patrons, "patron_record_id", "left")


ELIGIBLE_COLUMNS = ("hold_id", "record_id", "record_type_code", "title_id",
                    "patron_record_id", "ptype_code", "placed_gmt", "delay_days",
                    "pickup_location_code")


def eligible_holds(cat: Catalog, target_columns: tuple[str, ...] = (),
                   patron_columns: tuple[str, ...] = (),
                   hold_columns: tuple[str, ...] = ()) -> DataFrame:
    """Hold-grain list of the holds that enter every report.

    ``target_columns`` (from ``target_records``, e.g. bcode2),
    ``patron_columns`` (from patron_records) and ``hold_columns`` (further
    ones of the hold, e.g. expires_gmt) are carried along. The join on
    the target key is skew-prone; adaptive execution splits the oversized
    partitions of the hold side.
    """
    targets = eligible_targets(cat).select("record_id", "record_type_code", "title_id",
                                           *target_columns)
    return (holds_with_ptype(cat, patron_columns, hold_columns).join(targets, "record_id", "inner")
            .withColumnRenamed("id", "hold_id")
            .select(*ELIGIBLE_COLUMNS, *target_columns, *patron_columns, *hold_columns))


def with_hold_age(holds: DataFrame, as_of: dt.date, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Adds wanted_from, age_days and is_aged to hold rows."""
    return (holds.withColumn("wanted_from", wanted_from(F.col("placed_gmt"), F.col("delay_days")))
            .withColumn("age_days", hold_age_days(F.col("wanted_from"), as_of))
            .withColumn("is_aged", F.col("age_days") >= rules.aged_hold_days))


def hold_statistics(cat: Catalog, as_of: dt.date, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per eligible target, every hold statistic the reports use, in one pass.

    Holds are summed per record id before any per-target condition is joined,
    so the hot title's holds are combined map-side and never shuffled as rows.
    Columns: record_id, record_type_code, title_id, has_bib, bcode2,
    count_active_holds, count_eligible_holds, aged_holds, over_90_os,
    over_90_not_os, oldest_wanted_from, oldest_placed, newest_placed.
    """
    counted = F.col("ptype_code").isin(*rules.counted_ptypes)
    aged = F.col("is_aged")
    pickup = F.col("pickup_location_code")
    per_record = (with_hold_age(holds_with_ptype(cat), as_of, rules)
                  .groupBy("record_id")
                  .agg(F.count_if(F.coalesce(counted, F.lit(False))).alias("count_active_holds"),
                       F.count(F.lit(1)).alias("count_eligible_holds"),
                       F.count_if(aged).alias("aged_holds"),
                       F.count_if(aged & (pickup == rules.outreach_pickup)).alias("over_90_os"),
                       F.count_if(aged & (pickup != rules.outreach_pickup)).alias("over_90_not_os"),
                       F.min(F.when(aged, F.col("wanted_from"))).alias("oldest_wanted_from"),
                       F.min("placed_gmt").alias("oldest_placed"),
                       F.max("placed_gmt").alias("newest_placed")))
    return eligible_targets(cat).join(per_record, "record_id", "inner")


def reportable(stats: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Targets whose title exists with a material code that is not a serial."""
    return stats.filter(F.col("bcode2").isNotNull()
                        & ~F.col("bcode2").isin(*rules.excluded_bcode2))


def active_hold_counts(cat: Catalog, as_of: dt.date, rules: Rules = DEFAULT_RULES,
                       stats: DataFrame | None = None) -> DataFrame:
    stats = stats if stats is not None else hold_statistics(cat, as_of, rules)
    return reportable(stats, rules).select(
        "record_id", "record_type_code", "title_id", "bcode2",
        "count_active_holds", "count_eligible_holds")


def aged_targets(stats: DataFrame) -> DataFrame:
    """Targets with at least one hold aged ninety days, whatever the patron type."""
    return (stats.filter(F.col("aged_holds") > 0)
            .select("record_id", "aged_holds", "oldest_wanted_from"))


def aged_pickup_split(stats: DataFrame) -> DataFrame:
    return stats.select("record_id", "over_90_os", "over_90_not_os")


def hold_date_range(stats: DataFrame) -> DataFrame:
    return stats.select("record_id",
                        F.col("oldest_placed").cast("date").alias("oldest_hold_date"),
                        F.col("newest_placed").cast("date").alias("newest_hold_date"))
