"""Collection-planning and service analyses over the holds catalog.

Hold-grain inputs are reduced with partial aggregation before any join on
the target key wherever the result depends on the target only through its
attributes, so a title holding a large share of all holds is never a single
hot partition of rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.functions.dates import (US_PER_DAY, as_of_timestamp, calendar_age_days,
                                       ntz_literal, younger_than)
from shelfwise.functions.numeric import holds_ratio
from shelfwise.operators import demand, details
from shelfwise.plans.reports import ReportBuilder, applicable_limit
from shelfwise.rules import DEFAULT_AS_OF, DEFAULT_RULES, Rules, as_date
from shelfwise.sources.catalog import load_catalog


def _builder(spark, root, as_of=DEFAULT_AS_OF, rules=DEFAULT_RULES) -> ReportBuilder:
    return ReportBuilder(load_catalog(spark, root), as_date(as_of), rules)


def demand_by_material_type(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Demand against supply per material code and level (titles and volumes apart)."""
    ds = _builder(spark, root, as_of).demand_summary
    out = ds.groupBy("bcode2", "record_type_code").agg(
        F.count(F.lit(1)).alias("targets"),
        F.sum("count_active_holds").cast("long").alias("holds"),
        F.sum("count_active_copies").cast("long").alias("copies"),
        F.sum("count_copies_on_order").cast("long").alias("on_order"))
    return out.withColumn("ratio", holds_ratio(F.col("holds"), F.col("copies") + F.col("on_order")))


def pickup_location_monthly_holds(spark: SparkSession, root: str) -> DataFrame:
    """Eligible holds and distinct patrons per pickup location and calendar month."""
    holds = demand.eligible_holds(load_catalog(spark, root))
    return (holds.groupBy("pickup_location_code",
                          F.trunc("placed_gmt", "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("holds"),
                 F.count_distinct("patron_record_id").alias("patrons")))


def patron_type_hold_activity(spark: SparkSession, root: str,
                              rules: Rules = DEFAULT_RULES) -> DataFrame:
    holds = demand.eligible_holds(load_catalog(spark, root))
    return (holds.groupBy("ptype_code")
            .agg(F.count(F.lit(1)).alias("holds"),
                 F.count_distinct("patron_record_id").alias("patrons"))
            .withColumn("counted", F.coalesce(F.col("ptype_code").isin(*rules.counted_ptypes),
                                              F.lit(False))))


def purchase_suggestions(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF,
                         rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Copies to add so that holds per copy fall to the limit: the smallest
    n >= 1 with holds / (copies + n) <= limit."""
    rb = _builder(spark, root, as_of, rules).ratio_breaches
    limit = applicable_limit(F.col("record_type_code"), F.col("bcode2"), rules)
    need = F.ceil((F.col("count_active_holds") - F.col("ratio_limit") * F.col("total_count_copies"))
                  / F.col("ratio_limit"))
    return (rb.withColumn("ratio_limit", limit.cast("double"))
            .withColumn("copies_needed", F.greatest(F.lit(1), need).cast("long"))
            .select("record_id", "bcode2", "count_active_holds", "total_count_copies",
                    "ratio_limit", "copies_needed"))


def queue_positions(holds: DataFrame, bucket: str = "minute",
                    targets: DataFrame | None = None,
                    columns: tuple[str, ...] = ()) -> DataFrame:
    """Place of each hold in its record's queue by (placed_gmt, hold_id).

    With ``targets`` only the queues of their record ids are returned; the
    lookup meets the counts, not the holds. ``columns`` of the holds are
    carried along.

    A window over the record would put a popular title's whole queue into one
    task. Instead holds are counted per (record, time bucket) with map-side
    aggregation; a window over those counts - at most one row per bucket of
    the time span, however many holds there are - gives each bucket's offset
    and the queue length; and holds are ranked only within their bucket.
    """
    b = F.date_trunc(bucket, "placed_gmt").alias("_bucket")
    keyed = holds.select("hold_id", "record_id", "placed_gmt", b, *columns)
    counts = keyed.groupBy("record_id", "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    per_record = Window.partitionBy("record_id")
    before = per_record.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "record_id", "_bucket",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
        F.sum("_n").over(per_record).alias("queue_length"))
    if targets is not None:
        offsets = offsets.join(targets.select("record_id"), "record_id", "left_semi")
    within = Window.partitionBy("record_id", "_bucket").orderBy("placed_gmt", "hold_id")
    return (keyed.join(offsets, ["record_id", "_bucket"], "inner")
            .select("hold_id", "record_id",
                    (F.col("_offset") + F.row_number().over(within)).cast("long")
                    .alias("queue_position"),
                    F.col("queue_length").cast("long"), *columns))


def hold_queue_position(spark: SparkSession, root: str) -> DataFrame:
    cat = load_catalog(spark, root)
    holds = demand.open_holds(cat, ("id", "record_id", "placed_gmt")).withColumnRenamed("id", "hold_id")
    return queue_positions(holds, targets=demand.eligible_targets(cat))


def top_requested_titles(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF,
                         k: int = 100) -> DataFrame:
    """The k targets with most active holds (ties by record id).

    ``limit`` after ``orderBy`` plans as a per-partition top-k merge, so only
    k rows per partition move."""
    ds = _builder(spark, root, as_of).demand_summary
    top = ds.orderBy(F.desc("count_active_holds"), F.asc("record_id")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("count_active_holds"), F.asc("record_id")))
    return top.select(rank.cast("int").alias("rank"), "record_id", "bcode2",
                      "count_active_holds", "total_count_copies")


def duplicate_patron_holds(spark: SparkSession, root: str) -> DataFrame:
    cat = load_catalog(spark, root)
    repeated = (demand.open_holds(cat, ("id", "patron_record_id", "record_id", "placed_gmt"))
                .groupBy("patron_record_id", "record_id")
                .agg(F.count(F.lit(1)).alias("holds"), F.min("placed_gmt").alias("first_placed"),
                     F.max("placed_gmt").alias("last_placed"))
                .filter(F.col("holds") >= 2))
    return demand.on_eligible_targets(cat, repeated).select(repeated.columns)


def blocked_patron_holds(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Eligible holds of patrons expired, or else blocked, on the report date."""
    as_of_ts = as_of_timestamp(as_date(as_of))
    cat = load_catalog(spark, root)
    known = cat.patron_records.select(F.col("record_id").alias("patron_record_id"),
                                      F.lit(True).alias("_known"))
    holds = demand.eligible_holds(
        cat, patron_columns=("expiration_date_gmt", "block_until_date_gmt"))
    reason = (F.when(F.col("expiration_date_gmt") < as_of_ts, F.lit("expired"))
              .when(F.col("block_until_date_gmt") > as_of_ts, F.lit("blocked")))
    return (holds.join(known, "patron_record_id", "left_semi")
            .withColumn("reason", reason)
            .filter(F.col("reason").isNotNull())
            .select("hold_id", "patron_record_id", "record_id", "reason"))


def order_status_by_bib(spark: SparkSession, root: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    lines = load_catalog(spark, root).order_lines
    received = F.when(F.col("received_gmt").isNotNull(), F.col("order_record_id"))
    return lines.groupBy("bib_record_id", "order_status_code").agg(
        F.count_distinct("order_record_id").alias("orders"),
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.coalesce(F.col("copies"), F.lit(0))).cast("long").alias("copies"),
        F.count_distinct(received).alias("received_orders"),
        F.count_if(F.col("location_code") == rules.multi_location).alias("multi_lines"))


def item_status_by_bib(spark: SparkSession, root: str) -> DataFrame:
    cat = load_catalog(spark, root)
    loaned = (cat.checkouts.select(F.col("item_record_id").alias("record_id")).distinct()
              .withColumn("_loaned", F.lit(True)))
    return (cat.item_records.join(loaned, "record_id", "left")
            .groupBy("bib_record_id", "item_status_code")
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.count_if(F.col("_loaned")).alias("on_loan")))


def overdue_checkouts(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF,
                      rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Loans due 60 or more calendar days ago, which stop a copy counting as active."""
    as_of = as_date(as_of)
    cat = load_catalog(spark, root)
    items = cat.item_records.select(F.col("record_id").alias("item_record_id"), "bib_record_id")
    due = F.col("due_gmt")
    late = (cat.checkouts.filter(due.isNotNull()
                                 & ~younger_than(due, as_of, rules.active_age_limit_days)))
    return (late.join(items, "item_record_id", "left")
            .select(F.col("id").alias("checkout_id"), "item_record_id", "bib_record_id",
                    "patron_record_id", "due_gmt", calendar_age_days(due, as_of).alias("age")))


EXCLUSION_REASONS = ("unknown_record", "copy_or_other_level", "borrowed_or_ill", "frozen",
                     "awaiting_cataloging", "no_title", "serial_or_untyped", "reported")


def excluded_holds_breakdown(spark: SparkSession, root: str,
                             rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Distinct holds by the first reason they stay off the reports.

    Reasons depend only on the hold's flags and its record, so holds are
    first counted per (record, flags) and the record attributes are joined
    to those counts.
    """
    cat = load_catalog(spark, root)
    flags = ["is_ir", "is_ill", "is_frozen"]
    holds = demand.distinct_holds(cat.hold_requests, ("id", "record_id", *flags))
    counts = holds.groupBy("record_id", *flags).agg(F.count(F.lit(1)).alias("_n"))
    targets = demand.target_records(cat)
    known = cat.record_metadata.select(F.col("id").alias("record_id"), "record_type_code")
    rec = known.join(targets.drop("record_type_code"), "record_id", "left")
    t = F.col("record_type_code")
    borrowed = ~F.coalesce(~F.col("is_ir") & ~F.col("is_ill"), F.lit(False))
    frozen = ~F.coalesce(~F.col("is_frozen"), F.lit(False))
    bcode = F.col("bcode2")
    reason = (F.when(t.isNull(), F.lit("unknown_record"))
              .when(~t.isin(*demand.TARGET_TYPES), F.lit("copy_or_other_level"))
              .when(borrowed, F.lit("borrowed_or_ill"))
              .when(frozen, F.lit("frozen"))
              .when(F.col("uncataloged"), F.lit("awaiting_cataloging"))
              .when(F.col("title_id").isNull() | ~F.col("has_bib"), F.lit("no_title"))
              .when(bcode.isNull() | bcode.isin(*rules.excluded_bcode2), F.lit("serial_or_untyped"))
              .otherwise(F.lit("reported")))
    return (counts.join(rec, "record_id", "left")
            .groupBy(reason.alias("reason"))
            .agg(F.sum("_n").cast("long").alias("holds")))


def copy_level_holds(spark: SparkSession, root: str) -> DataFrame:
    cat = load_catalog(spark, root)
    copies = (cat.record_metadata.filter(F.col("record_type_code") == "i")
              .select(F.col("id").alias("record_id")))
    items = cat.item_records.select("record_id", "bib_record_id", "item_status_code",
                                    "itype_code_num")
    return (demand.distinct_holds(cat.hold_requests, ("id", "record_id"))
            .join(copies, "record_id", "left_semi")
            .join(items, "record_id", "left")
            .select(F.col("id").alias("hold_id"), F.col("record_id").alias("item_record_id"),
                    "bib_record_id", "item_status_code", "itype_code_num"))


def _hold_ages(spark, root, as_of, rules=DEFAULT_RULES, target_columns=()) -> DataFrame:
    holds = demand.eligible_holds(load_catalog(spark, root), target_columns=target_columns)
    return demand.with_hold_age(holds, as_date(as_of), rules)


def patron_hold_load(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    ages = _hold_ages(spark, root, as_of)
    return ages.groupBy("patron_record_id").agg(
        F.max("ptype_code").alias("ptype_code"),
        F.count(F.lit(1)).alias("holds"),
        F.count_if("is_aged").alias("aged_holds"),
        F.count_distinct("record_id").alias("targets"))


def outreach_aged_holds(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF,
                        rules: Rules = DEFAULT_RULES) -> DataFrame:
    ages = _hold_ages(spark, root, as_of, rules)
    return (ages.filter(F.col("is_aged") & (F.col("pickup_location_code") == rules.outreach_pickup))
            .select("hold_id", "record_id", "patron_record_id", "wanted_from", "age_days"))


def branch_collection_demand(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Active holds and copies of held titles per shelving-location prefix."""
    b = _builder(spark, root, as_of)
    titles = b.demand_summary.filter(F.col("record_type_code") == "b")
    locs = details.bib_location_list(b.cat).withColumnRenamed("bib_record_id", "record_id")
    prefixes = F.array_distinct(F.split("abbv_bib_locations", ","))
    return (titles.join(locs, "record_id", "left")
            .select("record_id", "count_active_holds", "count_active_copies",
                    F.explode_outer(prefixes).alias("prefix"))
            .groupBy("prefix")
            .agg(F.count(F.lit(1)).alias("titles"),
                 F.sum("count_active_holds").cast("long").alias("holds"),
                 F.sum("count_active_copies").cast("long").alias("copies")))


def hold_wait_quantiles(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF,
                        quantiles: tuple[float, float] = (0.5, 0.9)) -> DataFrame:
    """Median and 90th percentile of hold age per material code.

    Exact: holds are counted per (material, age in days) - a table bounded by
    the age range, not by the number of holds - and the quantile is read off
    the running count, the element at 1-based rank max(1, ceil(q * holds)).
    """
    ages = _hold_ages(spark, root, as_of, target_columns=("bcode2",))
    counts = ages.groupBy("bcode2", "age_days").agg(F.count(F.lit(1)).alias("_n"))
    group = Window.partitionBy("bcode2")
    running = group.orderBy("age_days").rowsBetween(Window.unboundedPreceding, 0)
    ranked = counts.select("bcode2", "age_days",
                           F.sum("_n").over(running).alias("_upto"),
                           F.sum("_n").over(group).alias("holds"))

    def pick(q: float) -> F.Column:
        target = F.greatest(F.lit(1), F.ceil(F.col("holds") * F.lit(q)))
        return F.min(F.when(F.col("_upto") >= target, F.col("age_days")))

    lo, hi = quantiles
    return ranked.groupBy("bcode2").agg(
        F.max("holds").cast("long").alias("holds"),
        pick(lo).cast("int").alias("p50"), pick(hi).cast("int").alias("p90"))


def approx_distinct_patrons_per_title(spark: SparkSession, root: str) -> DataFrame:
    """Holds and distinct patrons per target, counted exactly.

    Holds are counted per (target, patron) first, which spreads a popular
    title over all tasks; the second count combines map-side.
    """
    cat = load_catalog(spark, root)
    per_patron = (demand.open_holds(cat, ("id", "record_id", "patron_record_id"))
                  .groupBy("record_id", "patron_record_id").agg(F.count(F.lit(1)).alias("_n")))
    counts = per_patron.groupBy("record_id").agg(
        F.sum("_n").cast("long").alias("holds"), F.count("patron_record_id").alias("patrons"))
    return demand.on_eligible_targets(cat, counts).select("record_id", "holds", "patrons")


def heavy_hitter_titles(spark: SparkSession, root: str, share: float = 0.01) -> DataFrame:
    """Targets that each draw at least ``share`` of all eligible holds.

    One aggregation pass; counts are exact, and the total is a scalar
    subquery over the same aggregate."""
    cat = load_catalog(spark, root)
    counts = demand.on_eligible_targets(
        cat, demand.open_holds(cat, ("id", "record_id"))
        .groupBy("record_id").agg(F.count(F.lit(1)).alias("est_holds"))).select("record_id", "est_holds")
    total = counts.agg(F.sum("est_holds")).scalar()
    return counts.filter(F.col("est_holds") >= F.lit(share) * total)


def hold_audit_sample(spark: SparkSession, root: str, fraction: float = 0.01,
                      seed: int = 42) -> DataFrame:
    """Repeatable Bernoulli sample of eligible holds, independent per hold.

    Inclusion is decided by a hash of (hold id, seed), so the sample does not
    depend on partitioning or task retries, and each stratum (material code)
    is sampled at the same rate."""
    holds = demand.eligible_holds(load_catalog(spark, root), target_columns=("bcode2",))
    u = F.pmod(F.xxhash64(F.col("hold_id"), F.lit(seed)), F.lit(1 << 53)) / F.lit(float(1 << 53))
    return holds.filter(u < F.lit(fraction)).select("hold_id", "record_id", "bcode2")


def weekly_hold_trend(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF,
                      weeks: int = 26) -> DataFrame:
    """Least-squares slope and mean of weekly placements over the last ``weeks`` weeks.

    Weeks without holds count as zero, so with x = 0..W-1 the slope is
    (sum(x*y) - mean(x)*sum(y)) / sum((x - mean(x))^2), computed from
    per-(target, week) counts."""
    as_of = as_date(as_of)
    end = as_of_timestamp(as_of)
    start = ntz_literal(dt.datetime(as_of.year, as_of.month, as_of.day) - dt.timedelta(days=7 * weeks))
    cat = load_catalog(spark, root)
    holds = demand.open_holds(cat, ("id", "record_id", "placed_gmt"))
    week = F.floor(F.timestamp_diff("MICROSECOND", start, F.col("placed_gmt"))
                   / F.lit(7 * US_PER_DAY))
    in_span = (F.col("placed_gmt") >= start) & (F.col("placed_gmt") < end)
    x_mean = (weeks - 1) / 2.0
    sxx = weeks * (weeks * weeks - 1) / 12.0
    per_week = (holds.filter(in_span).withColumn("w", week)
                .groupBy("record_id", "w").agg(F.count(F.lit(1)).alias("y")))
    trend = per_week.groupBy("record_id").agg(
        (F.sum("y") / F.lit(float(weeks))).alias("mean_per_week"),
        ((F.sum(F.col("w") * F.col("y")) - F.lit(x_mean) * F.sum("y")) / F.lit(sxx)).alias("slope"))
    return demand.on_eligible_targets(cat, trend).select(trend.columns)


def expiring_holds(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """Eligible holds whose expiry falls within ``days`` days after the report
    date (from its midnight, inclusive, to the end, exclusive), with the days
    left, so staff can contact patrons before their holds lapse."""
    as_of = as_date(as_of)
    start = as_of_timestamp(as_of)
    end = ntz_literal(dt.datetime(as_of.year, as_of.month, as_of.day) + dt.timedelta(days=days))
    cat = load_catalog(spark, root)
    holds = demand.eligible_holds(cat, hold_columns=("expires_gmt",))
    left = F.timestamp_diff("MICROSECOND", start, F.col("expires_gmt")) / F.lit(float(US_PER_DAY))
    return (holds.filter((F.col("expires_gmt") >= start) & (F.col("expires_gmt") < end))
            .select("hold_id", "record_id", "patron_record_id", "expires_gmt",
                    left.alias("days_left")))


def pickup_branch_demand(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF,
                         rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per branch: counted eligible holds picked up at its locations, and the
    active copies shelved at its locations, to see where demand outruns the
    shelves. Holds are summed per pickup location before the branch lookup."""
    b = _builder(spark, root, as_of, rules)
    branch_of = b.cat.library_locations.select(F.col("code").alias("location_code"), "branch_code_num")
    counted = F.coalesce(F.col("ptype_code").isin(*rules.counted_ptypes), F.lit(False))
    holds = (demand.eligible_holds(b.cat).filter(counted)
             .groupBy(F.col("pickup_location_code").alias("location_code"))
             .agg(F.count(F.lit(1)).alias("_h"))
             .join(branch_of, "location_code", "inner")
             .groupBy("branch_code_num").agg(F.sum("_h").cast("long").alias("holds")))
    copies = (b.item_status.filter("is_active")
              .join(b.cat.item_records.select(F.col("record_id").alias("item_record_id"),
                                              "location_code"), "item_record_id", "inner")
              .groupBy("location_code").agg(F.count(F.lit(1)).alias("_c"))
              .join(branch_of, "location_code", "inner")
              .groupBy("branch_code_num").agg(F.sum("_c").cast("long").alias("active_copies")))
    # Locations without a branch form one row.
    shelved = copies.withColumnRenamed("branch_code_num", "_branch")
    out = (holds.join(shelved, F.col("branch_code_num").eqNullSafe(F.col("_branch")), "full_outer")
           .select(F.coalesce("branch_code_num", "_branch").alias("branch_code_num"),
                   F.coalesce("holds", F.lit(0)).alias("holds"),
                   F.coalesce("active_copies", F.lit(0)).alias("active_copies")))
    return out.withColumn("holds_per_copy", holds_ratio(F.col("holds"), F.col("active_copies")))
