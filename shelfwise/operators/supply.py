"""Supply side: active copies and copies on order."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.dates import younger_than
from shelfwise.rules import DEFAULT_RULES, Rules
from shelfwise.sources.catalog import Catalog


def item_active_status(cat: Catalog, as_of: dt.date, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One row per copy with a metadata row, times each of its current loans.

    A copy is active when its status is holdable and it is not due 60 or more
    calendar days ago, or when it is in transit and was updated within 60
    days. Copies, metadata and loans are all keyed by the copy id, so the
    joins share one hash partitioning.
    """
    limit = rules.active_age_limit_days
    items = cat.item_records.select(
        F.col("record_id").alias("item_record_id"), "bib_record_id",
        "volume_record_id", "item_status_code")
    meta = cat.record_metadata.select(
        F.col("id").alias("item_record_id"), "record_last_updated_gmt")
    loans = cat.checkouts.select(
        F.col("id").alias("checkout_id"), "item_record_id", "due_gmt")
    status = F.col("item_status_code")
    due_ok = F.col("due_gmt").isNull() | younger_than(F.col("due_gmt"), as_of, limit)
    updated = F.col("record_last_updated_gmt")
    transit_ok = updated.isNull() | younger_than(updated, as_of, limit)
    active = ((status.isin(*rules.active_statuses) & due_ok)
              | ((status == rules.transit_status) & transit_ok))
    return (items.join(meta, "item_record_id", "inner")
            .join(loans, "item_record_id", "left")
            .select("item_record_id", "checkout_id", "bib_record_id",
                    "volume_record_id",
                    F.coalesce(active, F.lit(False)).alias("is_active")))


def active_copy_counts(status: DataFrame) -> DataFrame:
    """Active copy-and-loan rows per title and per volume.

    Each active row counts once for its title and once for its volume, so a
    title counts the copies of its volumes too.
    """
    ids = F.explode(F.array(F.col("bib_record_id"), F.col("volume_record_id")))
    return (status.filter("is_active")
            .select(ids.alias("record_id"))
            .filter(F.col("record_id").isNotNull())
            .groupBy("record_id")
            .agg(F.count(F.lit(1)).alias("count_active_copies")))


def open_order_lines(order_lines: DataFrame, rules: Rules = DEFAULT_RULES,
                     columns: tuple[str, ...] = ()) -> DataFrame:
    """Awaited order lines: open status, a real location, and no line of the
    order received yet. ``columns`` names further ones to carry along."""
    received = (order_lines.filter(F.col("received_gmt").isNotNull())
                .select("order_record_id"))
    loc = F.col("location_code")
    return (order_lines
            .filter((F.col("order_status_code") == rules.open_order_status)
                    & loc.isNotNull() & (loc != rules.multi_location))
            .join(received, "order_record_id", "left_anti")
            .select("order_record_id", "bib_record_id", "copies", "location_code", *columns))


def copies_on_order(open_lines: DataFrame) -> DataFrame:
    return (open_lines.groupBy("bib_record_id")
            .agg(F.sum(F.coalesce(F.col("copies"), F.lit(0))).cast("long")
                 .alias("count_copies_on_order")))
