"""Jobs of the report pipeline, each taking a session and a catalog folder.

Every job reads the source tables under ``root`` (one Parquet dataset per
table) and returns a lazy DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators import demand, details, supply
from shelfwise.plans.reports import ReportBuilder, location_by_branch
from shelfwise.rules import DEFAULT_AS_OF, DEFAULT_RULES, Rules, as_date
from shelfwise.sources.catalog import load_catalog


def builder(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF,
            rules: Rules = DEFAULT_RULES) -> ReportBuilder:
    return ReportBuilder(load_catalog(spark, root), as_date(as_of), rules)


def eligible_holds_job(spark: SparkSession, root: str) -> DataFrame:
    return demand.eligible_holds(load_catalog(spark, root))


def active_hold_counts_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return builder(spark, root, as_of).active_hold_counts


def item_active_status_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return builder(spark, root, as_of).item_status


def active_copy_counts_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return builder(spark, root, as_of).active_copy_counts


def open_order_lines_job(spark: SparkSession, root: str) -> DataFrame:
    return supply.open_order_lines(load_catalog(spark, root).order_lines)


def copies_on_order_job(spark: SparkSession, root: str) -> DataFrame:
    return supply.copies_on_order(supply.open_order_lines(load_catalog(spark, root).order_lines))


def demand_summary_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return builder(spark, root, as_of).demand_summary


def hold_age_days_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    holds = demand.eligible_holds(load_catalog(spark, root))
    return (demand.with_hold_age(holds, as_date(as_of))
            .select("hold_id", "record_id", "wanted_from", "age_days", "is_aged"))


def ratio_breaches_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return builder(spark, root, as_of).ratio_breaches


def aged_targets_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return builder(spark, root, as_of).aged_targets


def aged_pickup_split_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return demand.aged_pickup_split(builder(spark, root, as_of).hold_stats)


def hold_date_range_job(spark: SparkSession, root: str) -> DataFrame:
    return demand.hold_date_range(builder(spark, root).hold_stats)


def bib_location_list_job(spark: SparkSession, root: str) -> DataFrame:
    return details.bib_location_list(load_catalog(spark, root))


def bib_call_number_job(spark: SparkSession, root: str) -> DataFrame:
    return details.bib_call_number(load_catalog(spark, root))


def preferred_call_number_job(spark: SparkSession, root: str) -> DataFrame:
    return details.preferred_call_number(load_catalog(spark, root))


def first_item_type_job(spark: SparkSession, root: str) -> DataFrame:
    return details.first_item_type(load_catalog(spark, root))


def first_volume_statement_job(spark: SparkSession, root: str) -> DataFrame:
    return details.first_volume_statement(load_catalog(spark, root))


def first_isbn_job(spark: SparkSession, root: str) -> DataFrame:
    return details.first_isbn(load_catalog(spark, root))


def volume_labels_job(spark: SparkSession, root: str) -> DataFrame:
    return details.volume_labels(load_catalog(spark, root))


def material_type_map_job(spark: SparkSession, root: str) -> DataFrame:
    return details.material_type_map(load_catalog(spark, root))


def system_wide_report_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return builder(spark, root, as_of).system_wide_report


def ninety_day_report_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return builder(spark, root, as_of).ninety_day_report


def no_copy_targets_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return builder(spark, root, as_of).no_copy_targets


def no_copies_report_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return builder(spark, root, as_of).no_copies_report


def route_department_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return builder(spark, root, as_of).no_copies_report.select("record_id", "sort_to_sheet")


def report_waterfall_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return builder(spark, root, as_of).report_waterfall.select(
        "record_id", "record_type_code", "title_id", "report")


def location_by_branch_job(spark: SparkSession, root: str) -> DataFrame:
    return location_by_branch(load_catalog(spark, root))
