"""Overviews for management: report totals with every subtotal, and how much each title's copies are used."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.functions.dates import as_of_timestamp
from shelfwise.operators import details
from shelfwise.operators.routing import department
from shelfwise.plans.reports import NINETY_DAY, NO_COPIES, SYSTEM_WIDE, ReportBuilder
from shelfwise.rules import DEFAULT_AS_OF, DEFAULT_RULES, Rules, as_date
from shelfwise.sources.catalog import Catalog, load_catalog, read_table

DIMENSIONS = ("bcode2", "record_type_code", "branch_code_num", "department")
YEAR_DAYS = 365


def title_places(cat: Catalog, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """(title_id, branch_code_num, department) of every title: where it stands first, and who looks after it."""
    by_title = lambda df, key="bib_record_id": df.withColumnRenamed(key, "title_id")
    own = by_title(details.bib_call_number(cat), "record_id").withColumnRenamed("call_number", "own")
    kept = F.filter("location_codes", lambda c: c != F.lit(rules.multi_location))
    branches = cat.library_locations.select(F.col("code").alias("first_location"), "branch_code_num")
    call_number = F.coalesce("call_number_norm", F.lower("own"))
    return (cat.bib_records.select(F.col("record_id").alias("title_id"), "bcode2",
                                   F.try_element_at(kept, F.lit(1)).alias("first_location"))
            .join(by_title(details.bib_location_list(cat, rules)), "title_id", "left")
            .join(by_title(details.first_copies(cat)), "title_id", "left").join(own, "title_id", "left")
            .join(branches, "first_location", "left")
            .select("title_id", "branch_code_num",
                    department(F.col("abbv_bib_locations"), F.col("bcode2"), F.col("first_item_itype"),
                               call_number, rules).alias("department")))


def report_totals(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Held targets, their active holds and reports, totalled over every subset of DIMENSIONS.

    summed_over tells which dimensions a row adds up (8, 4, 2 and 1, in their
    order), so a title without a branch stays apart from all branches together.
    Targets are counted per full combination first; the 16 groupings work on
    these few rows.
    """
    builder = ReportBuilder(load_catalog(spark, root), as_date(as_of), rules)
    names = {"system_wide": SYSTEM_WIDE, "ninety_day": NINETY_DAY, "no_copies": NO_COPIES}
    figures = ("targets", "active_holds", *names)
    finest = (builder.report_waterfall.select("title_id", "record_type_code", "bcode2", "count_active_holds", "report")
              .join(title_places(builder.cat, rules), "title_id", "left").groupBy(*DIMENSIONS)
              .agg(F.count(F.lit(1)).alias("targets"), F.sum("count_active_holds").alias("active_holds"),
                   *[F.count_if(F.col("report") == report).alias(name) for name, report in names.items()]))
    return (finest.cube(*DIMENSIONS).agg(F.grouping_id().cast("int").alias("summed_over"),
                                         *[F.sum(f).alias(f) for f in figures])
            .select("summed_over", *DIMENSIONS, *figures))


def title_turnover(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Loans, days on loan and idle copies per title in the year before ``as_of``.

    Loans of one copy that overlap count once for the days. Titles never lent
    have zeros.
    """
    as_of = as_date(as_of)
    end = as_of_timestamp(as_of)
    start = as_of_timestamp(as_of - dt.timedelta(days=YEAR_DAYS))
    cat = load_catalog(spark, root)
    returned = read_table(spark, root, "loan_history").select(
        "id", F.struct(F.lit(True).alias("ended"), "item_record_id", "checkout_gmt", "checkin_gmt").alias("loan"))
    current = cat.checkouts.select("id", F.struct(
        F.lit(False).alias("ended"), "item_record_id", "checkout_gmt",
        F.lit(None).cast("timestamp_ntz").alias("checkin_gmt")).alias("loan"))
    out, back = F.greatest("checkout_gmt", start), F.least(F.coalesce("checkin_gmt", end), end)
    loans = (returned.unionByName(current).groupBy("id").agg(F.max("loan").alias("loan")).select("loan.*")
             .select("item_record_id",
                     ((F.col("checkout_gmt") >= start) & (F.col("checkout_gmt") < end)).alias("counts"),
                     F.when(out < back, F.timestamp_diff("MICROSECOND", start, out)).alias("out"),
                     F.when(out < back, F.timestamp_diff("MICROSECOND", start, back)).alias("back")))
    earlier = Window.partitionBy("item_record_id").orderBy("out", "back").rowsBetween(Window.unboundedPreceding, -1)
    # What a loan adds to the time that the copy's earlier loans already cover.
    added = F.greatest(F.lit(0), F.col("back") - F.greatest("out", F.coalesce(F.max("back").over(earlier), "out")))
    per_copy = (loans.withColumn("added", F.coalesce(added, F.lit(0)))
                .groupBy(F.col("item_record_id").alias("record_id"))
                .agg(F.count_if("counts").alias("loans"), F.sum("added").alias("micros")))
    days = F.coalesce(F.sum("micros"), F.lit(0)) / 86_400_000_000
    return (cat.item_records.filter("bib_record_id IS NOT NULL").select("record_id", "bib_record_id")
            .join(per_copy, "record_id", "left").groupBy("bib_record_id")
            .agg(F.count(F.lit(1)).alias("copies"), F.coalesce(F.sum("loans"), F.lit(0)).alias("loans"),
                 days.alias("days_out"), F.count_if(F.coalesce("micros", F.lit(0)) == 0).alias("idle_copies"))
            .select("bib_record_id", "copies", "loans", (F.col("loans") / F.col("copies")).alias("turnover"),
                    "days_out",
                    (F.col("days_out") / (YEAR_DAYS * F.col("copies"))).alias("share_out"), "idle_copies"))
