"""The three mutually exclusive holds reports and their shared base.

The base is ``demand_summary``: one row per held title or volume with its
active holds, active copies and copies on order. Each report is a filter on
it plus display enrichment of the (small) selected target set. Reports are
claimed in priority order by ``report_waterfall``; because all counts are
taken before any claim, a first-match classification is exact.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.numeric import holds_ratio
from shelfwise.operators import demand, details, supply
from shelfwise.operators.routing import route_department
from shelfwise.rules import DEFAULT_AS_OF, DEFAULT_RULES, Rules, as_date
from shelfwise.session import written
from shelfwise.sources.catalog import Catalog

SYSTEM_WIDE, NINETY_DAY, NO_COPIES = "system_wide", "ninety_day", "no_copies"

DEMAND_COLUMNS = ("record_id", "record_type_code", "title_id", "bcode2", "count_active_holds",
                  "count_active_copies", "count_copies_on_order", "total_count_copies",
                  "ratio_holds_to_copies")


def ratio_limit_test(level: Column, bcode2: Column, ratio: Column, rules: Rules) -> Column:
    """True when the ratio exceeds any clause that applies to the code and level."""
    def clauses(conds):
        out = F.lit(False)
        for c in conds:
            member = bcode2.isin(*c.codes)
            applies = ~member if c.negate else member
            out = out | (applies & (ratio > F.lit(c.limit)))
        return out
    return F.coalesce(
        F.when(level == "b", clauses(rules.title_ratio_rules))
        .when(level == "j", clauses(rules.volume_ratio_rules)), F.lit(False))


def applicable_limit(level: Column, bcode2: Column, rules: Rules) -> Column:
    """The smallest limit among the clauses whose material part the code meets."""
    def smallest(conds):
        parts = []
        for c in conds:
            member = bcode2.isin(*c.codes)
            applies = ~member if c.negate else member
            parts.append(F.when(applies, F.lit(c.limit)))
        return F.least(*parts)
    return (F.when(level == "b", smallest(rules.title_ratio_rules))
            .when(level == "j", smallest(rules.volume_ratio_rules)))


def system_wide_order() -> list[Column]:
    return [F.asc_nulls_last(c) for c in ("media_type", "call_number", "title_norm", "vol")]


def no_copies_order() -> list[Column]:
    return [F.asc_nulls_last("sort_to_sheet"), F.desc_nulls_first("count_active_holds"), F.asc("record_id")]


@dataclass
class ReportBuilder:
    """Builds every report of one report date from one catalog.

    Intermediate frames are lazy and shared. Every report reads the one wide
    per-target frame (``target_summary``), so each report scans the hold table
    once; a job that publishes several reports persists ``report_waterfall``
    between their writes.
    """

    cat: Catalog
    as_of: dt.date = DEFAULT_AS_OF
    rules: Rules = DEFAULT_RULES

    def __post_init__(self):
        self.as_of = as_date(self.as_of)

    @cached_property
    def hold_stats(self) -> DataFrame:
        return demand.hold_statistics(self.cat, self.as_of, self.rules)

    @cached_property
    def active_hold_counts(self) -> DataFrame:
        return demand.active_hold_counts(self.cat, self.as_of, self.rules, self.hold_stats)

    @cached_property
    def item_status(self) -> DataFrame:
        return supply.item_active_status(self.cat, self.as_of, self.rules)

    @cached_property
    def active_copy_counts(self) -> DataFrame:
        return supply.active_copy_counts(self.item_status)

    @cached_property
    def open_order_lines(self) -> DataFrame:
        return supply.open_order_lines(self.cat.order_lines, self.rules)

    @cached_property
    def copies_on_order(self) -> DataFrame:
        return supply.copies_on_order(self.open_order_lines)

    @cached_property
    def target_summary(self) -> DataFrame:
        """Demand summary plus every per-target hold statistic, one wide row per target.

        All reports read this one frame. Keeping the aged counts, pickup split
        and placement dates on the same row means no report joins the hold
        statistics to themselves, so each job scans the hold table once.
        """
        orders = self.copies_on_order.withColumnRenamed("bib_record_id", "title_id")
        copies = F.coalesce(F.col("count_active_copies"), F.lit(0)).cast("long")
        on_order = F.coalesce(F.col("count_copies_on_order"), F.lit(0)).cast("long")
        base = (demand.reportable(self.hold_stats, self.rules)
                .join(self.active_copy_counts, "record_id", "left")
                .join(orders, "title_id", "left")
                .withColumn("count_active_copies", copies)
                .withColumn("count_copies_on_order", on_order))
        total = F.col("count_active_copies") + F.col("count_copies_on_order")
        return (base.withColumn("total_count_copies", total)
                .withColumn("ratio_holds_to_copies",
                            holds_ratio(F.col("count_active_holds"), F.col("total_count_copies"))))

    @cached_property
    def demand_summary(self) -> DataFrame:
        return self.target_summary.select(*DEMAND_COLUMNS)

    @cached_property
    def aged_targets(self) -> DataFrame:
        return demand.aged_targets(self.hold_stats)

    def _breach(self) -> Column:
        return ((F.col("count_active_copies") > 0) & (F.col("count_active_holds") > 0)
                & ratio_limit_test(F.col("record_type_code"), F.col("bcode2"),
                                   F.col("ratio_holds_to_copies"), self.rules))

    @cached_property
    def report_waterfall(self) -> DataFrame:
        """Each target with the first report that claims it (or NULL)."""
        copies, holds = F.col("count_active_copies"), F.col("count_active_holds")
        report = (F.when(self._breach(), F.lit(SYSTEM_WIDE))
                  .when((F.col("aged_holds") > 0) & (copies > 0) & (holds > 0), F.lit(NINETY_DAY))
                  .when((copies == 0) & (F.col("count_copies_on_order") == 0), F.lit(NO_COPIES)))
        return self.target_summary.withColumn("report", report)

    def claimed(self, report: str) -> DataFrame:
        return self.report_waterfall.filter(F.col("report") == report)

    @cached_property
    def ratio_breaches(self) -> DataFrame:
        return self.claimed(SYSTEM_WIDE).select(*DEMAND_COLUMNS)

    # Display enrichment -------------------------------------------------

    def _reported(self, report: str) -> tuple[DataFrame, Catalog]:
        """The targets that a report claims, and the catalog rows of their records.

        Few targets reach a report. Written once, their size is known when
        Spark plans the joins, so first fields and first copies are looked up
        for them alone and not for every title.
        """
        targets = written(self.cat.varfields.sparkSession, self.claimed(report), f"{report}_targets")
        ids = targets.select(F.explode(F.array_distinct(F.array("record_id", "title_id"))).alias("_id"))

        def only(df: DataFrame, key: str) -> DataFrame:
            return df.join(ids, df[key] == ids["_id"], "left_semi")

        cat = self.cat
        return targets, replace(cat, varfields=only(cat.varfields, "record_id"),
                                bib_records=only(cat.bib_records, "record_id"),
                                record_metadata=only(cat.record_metadata, "id"),
                                item_records=only(cat.item_records, "bib_record_id"))

    def _title_details(self, cat: Catalog) -> DataFrame:
        bibs = cat.bib_records.select(
            F.col("record_id").alias("title_id"), "publish_year",
            F.col("cataloging_date_gmt").cast("date").alias("cat_date"),
            "best_title", "best_title_norm")
        return details.title_labels(cat).join(bibs, "title_id", "inner")

    def _with_labels(self, targets: DataFrame, cat: Catalog) -> DataFrame:
        """Every volume label of each target; targets are held by definition."""
        labels = details.all_volume_labels(cat).select("record_id", "vol")
        return targets.join(labels, "record_id", "left")

    def _call_numbers(self, cat: Catalog) -> DataFrame:
        return details.bib_call_number(cat).withColumnRenamed("record_id", "title_id")

    @cached_property
    def system_wide_report(self) -> DataFrame:
        targets, cat = self._reported(SYSTEM_WIDE)
        names = details.material_type_pairs(cat).select(
            F.col("code").alias("bcode2"), F.col("name").alias("media_type"))
        rows = (self._with_labels(targets.select(*DEMAND_COLUMNS), cat)
                .join(self._title_details(cat), "title_id", "inner")
                .join(names, "bcode2", "inner")
                .join(self._call_numbers(cat), "title_id", "left")
                .select("bib_num", "vol", "publish_year", "cat_date", "media_type",
                        "best_title", "best_title_norm", "call_number",
                        "count_active_holds", "count_active_copies",
                        "count_copies_on_order", "ratio_holds_to_copies")
                .distinct())
        return (rows.withColumnsRenamed({"publish_year": "pub_year", "best_title": "title",
                                         "best_title_norm": "title_norm"})
                .orderBy(*system_wide_order()))

    @cached_property
    def ninety_day_report(self) -> DataFrame:
        targets, cat = self._reported(NINETY_DAY)
        rows = (self._with_labels(targets, cat)
                .join(self._title_details(cat), "title_id", "inner")
                .join(self._call_numbers(cat), "title_id", "left"))
        return (rows.orderBy(F.asc_nulls_last("bcode2"), F.asc_nulls_last("best_title_norm"))
                .select("bib_num", "vol", F.col("publish_year").alias("pub_year"),
                        "cat_date", F.col("bcode2").alias("media_type"),
                        F.col("best_title").alias("title"), "call_number",
                        "over_90_not_os", "over_90_os", "count_active_holds",
                        "count_active_copies", "count_copies_on_order"))

    @cached_property
    def no_copy_targets(self) -> DataFrame:
        return self.claimed(NO_COPIES).select(*DEMAND_COLUMNS[:7])

    @cached_property
    def no_copies_report(self) -> DataFrame:
        claimed, cat = self._reported(NO_COPIES)
        names = details.material_type_map(cat).select(
            F.col("code").alias("bcode2"), F.col("name").alias("mat_type"))
        by_title = lambda df, key="bib_record_id": df.withColumnRenamed(key, "title_id")
        targets = claimed.select(
            *DEMAND_COLUMNS[:7],
            F.col("oldest_placed").cast("date").alias("oldest_hold_date"),
            F.col("newest_placed").cast("date").alias("newest_hold_date"))
        # One pass over the fields gives each title's call number and ISBN.
        title_fields = details.varfield_firsts(cat).select(
            F.col("record_id").alias("title_id"), F.col("call_number").alias("_own"), "isbn")
        copies = by_title(details.first_copies(cat))
        rows = (targets
                .join(self._title_details(cat), "title_id", "inner")
                .join(names, "bcode2", "left")
                .join(title_fields, "title_id", "left")
                .join(copies, "title_id", "left")
                .withColumn("call_number",
                            F.coalesce(F.col("call_number_norm"), F.lower(F.col("_own"))))
                .join(details.first_volume_statement(cat), "record_id", "left")
                .join(by_title(details.bib_location_list(cat, self.rules)), "title_id", "left"))
        rows = rows.select(
            "record_id", F.col("bcode2").alias("mat_type_code"), "mat_type",
            "first_item_itype", "call_number", "isbn",
            F.col("bib_num").alias("bib_record_num"), F.col("title_id").alias("bib_record_id"),
            "publish_year", F.col("cat_date").alias("cataloging_date"), "best_title",
            "best_title_norm", "volume_statement", "oldest_hold_date", "newest_hold_date",
            "bib_locations", "abbv_bib_locations", "count_active_holds",
            "count_active_copies", "count_copies_on_order")
        routed = route_department(rows, self.rules)
        cols = ["record_id", "sort_to_sheet"] + [c for c in rows.columns if c != "record_id"]
        return routed.select(*cols).orderBy(*no_copies_order())


def location_by_branch(cat: Catalog) -> DataFrame:
    """Shelving locations of existing branches, by branch number."""
    branches = cat.library_branches.select(F.col("code_num").alias("branch_code_num")).distinct()
    return (cat.library_locations.join(branches, "branch_code_num", "left_semi")
            .select(F.col("code").alias("location_code"), "branch_code_num",
                    F.col("is_public").cast("int").alias("is_public"))
            .orderBy("branch_code_num", "location_code"))
