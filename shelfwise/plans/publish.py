"""Publication jobs: the dated report datasets, the daily run and its restart,
the typed catalog snapshot, the title dimension and the database extract."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.numeric import display_ratio
from shelfwise.operators import details
from shelfwise.plans.reports import ReportBuilder, no_copies_order, system_wide_order
from shelfwise.rules import DEFAULT_AS_OF, DEFAULT_RULES, Rules, as_date
from shelfwise.session import scratch_path, written
from shelfwise.sources import jdbc, sinks
from shelfwise.sources.catalog import check_schema, load_catalog, read_table, table_path
from shelfwise.sources.schemas import SOURCE_SCHEMAS

REPORT_NAMES = {"system-wide": sinks.SYSTEM_WIDE_DATASET,
                "ninety-day": sinks.NINETY_DAY_DATASET,
                "holds-no-copies": sinks.NO_COPIES_DATASET}


def publish_root(spark: SparkSession, out_root: str | None) -> str:
    """Where reports are published: the argument, else the session setting
    ``shelfwise.publish.root``, else a fresh folder below the checkpoint root."""
    return (out_root or spark.conf.get("shelfwise.publish.root", None)
            or scratch_path(spark, "published"))


def system_wide_layout(report: DataFrame) -> DataFrame:
    """Published columns of the too-many-holds report, ratio to two decimals."""
    return report.select(
        "bib_num", "pub_year", "cat_date", "media_type", "title", "call_number", "vol",
        "count_active_holds", "count_active_copies", "count_copies_on_order",
        display_ratio(F.col("ratio_holds_to_copies")).alias("ratio_holds_to_copies"))


def ninety_day_layout(report: DataFrame) -> DataFrame:
    return report


def no_copies_layout(report: DataFrame) -> DataFrame:
    return report.select(
        "sort_to_sheet", "bib_record_num", "publish_year", "cataloging_date", "mat_type",
        "best_title", "call_number", "volume_statement", "count_active_holds",
        "oldest_hold_date", "newest_hold_date", "bib_locations", "isbn")


LAYOUTS = {sinks.SYSTEM_WIDE_DATASET: system_wide_layout,
           sinks.NINETY_DAY_DATASET: ninety_day_layout,
           sinks.NO_COPIES_DATASET: no_copies_layout}


def report_layout(df: DataFrame, report: str) -> DataFrame:
    """The published columns of a report, by dataset name or report name."""
    return LAYOUTS[REPORT_NAMES.get(report, report)](df)


def _publish_system_wide(b: ReportBuilder, root: str, fmt: str = "parquet") -> str:
    return sinks.write_report(system_wide_layout(b.system_wide_report), root,
                              sinks.SYSTEM_WIDE_DATASET, b.as_of, fmt)


def _publish_ninety_day(b: ReportBuilder, root: str, fmt: str = "parquet") -> str:
    return sinks.write_report(ninety_day_layout(b.ninety_day_report), root,
                              sinks.NINETY_DAY_DATASET, b.as_of, fmt)


def _publish_no_copies(b: ReportBuilder, root: str, fmt: str = "parquet") -> str:
    return sinks.write_by_department(no_copies_layout(b.no_copies_report), root, b.as_of,
                                     b.rules, fmt)


PUBLISHERS = ((sinks.SYSTEM_WIDE_DATASET, _publish_system_wide),
              (sinks.NINETY_DAY_DATASET, _publish_ninety_day),
              (sinks.NO_COPIES_DATASET, _publish_no_copies))


def published_counts(spark: SparkSession, root: str, as_of: dt.date,
                     fmt: str = "parquet") -> DataFrame:
    """Row count of each published report of a date, read back from the datasets.

    The no-copies count is that of its 'all' part.
    """
    def count(report: str) -> DataFrame:
        df = sinks.read_report(spark, root, report, as_of, fmt)
        if report == sinks.NO_COPIES_DATASET:
            df = df.filter(F.col(sinks.SHEET) == "all")
        return df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(report).alias("report"), "row_count")
    return reduce(DataFrame.unionByName, [count(r) for r, _ in PUBLISHERS])


def daily_report_run(spark: SparkSession, root: str, out_root: str | None = None,
                     as_of=DEFAULT_AS_OF, report: str = "system-wide",
                     rules: Rules = DEFAULT_RULES, fmt: str = "parquet") -> DataFrame:
    """Build all three reports of one report date and publish them together.

    ``report`` names the report of interest (system-wide, ninety-day or
    holds-no-copies); every run builds all three. They are written to a
    staging folder first, and the date's published folders change only after
    all three succeeded, so a failing stage leaves the date as it was.
    ``fmt`` is parquet or csv (with a header row).
    """
    if report not in REPORT_NAMES:
        raise ValueError(f"unknown report {report!r}; expected one of {sorted(REPORT_NAMES)}")
    as_of = as_date(as_of)
    out = publish_root(spark, out_root)
    run = sinks.start_run(spark, out, as_of)
    b = ReportBuilder(load_catalog(spark, root, verify=True), as_of, rules)
    # The per-target table feeds all three reports; keep it between writes.
    waterfall = b.report_waterfall.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for _, publish in PUBLISHERS:
            publish(b, run, fmt)
    finally:
        waterfall.unpersist()
    sinks.mark_staged(spark, run)
    sinks.publish_staged(spark, out, run, [name for name, _ in PUBLISHERS], as_of)
    return published_counts(spark, out, as_of, fmt)


def resume_report_run(spark: SparkSession, root: str, out_root: str | None = None,
                      as_of=DEFAULT_AS_OF, report: str = "system-wide",
                      rules: Rules = DEFAULT_RULES, fmt: str = "parquet") -> DataFrame:
    """Finish a stopped daily run, so that the date holds the reports of one run.

    If the date's last run had staged all its reports, the rest of them is
    published. Otherwise nothing of that run was published, and the tables may
    have changed since, so the date is built anew.
    """
    as_of = as_date(as_of)
    out = publish_root(spark, out_root)
    names = [name for name, _ in PUBLISHERS]
    run = sinks.last_run(spark, out, as_of)
    if run and sinks.is_staged(spark, run):
        sinks.publish_staged(spark, out, run, names, as_of)
        if all(sinks.is_complete(spark, sinks.date_path(out, name, as_of)) for name in names):
            return published_counts(spark, out, as_of, fmt)
    return daily_report_run(spark, root, out, as_of, report, rules, fmt)


def system_wide_published(spark: SparkSession, root: str, out_root: str | None = None,
                          as_of=DEFAULT_AS_OF, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Publish the too-many-holds report and return its published rows, in order."""
    b = ReportBuilder(load_catalog(spark, root), as_date(as_of), rules)
    built = written(spark, b.system_wide_report, "system_wide_report")
    rows = system_wide_layout(built.orderBy(*system_wide_order()))
    sinks.write_report(rows, publish_root(spark, out_root), sinks.SYSTEM_WIDE_DATASET, b.as_of)
    return rows


def no_copies_published(spark: SparkSession, root: str, out_root: str | None = None,
                        as_of=DEFAULT_AS_OF, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Publish the no-copies report by department and return its published rows."""
    b = ReportBuilder(load_catalog(spark, root), as_date(as_of), rules)
    built = written(spark, b.no_copies_report, "no_copies_report")
    rows = no_copies_layout(built.orderBy(*no_copies_order()))
    sinks.write_by_department(rows, publish_root(spark, out_root), b.as_of, rules)
    return rows


def write_no_copies_by_department(spark: SparkSession, root: str, out_root: str | None = None,
                                  as_of=DEFAULT_AS_OF, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Publish the department parts and count the rows of each, empty ones included."""
    as_of = as_date(as_of)
    out = publish_root(spark, out_root)
    b = ReportBuilder(load_catalog(spark, root), as_of, rules)
    _publish_no_copies(b, out)
    parts = (sinks.read_report(spark, out, sinks.NO_COPIES_DATASET, as_of)
             .groupBy(F.col(sinks.SHEET).alias("sort_to_sheet"))
             .agg(F.count(F.lit(1)).alias("row_count")))
    names = spark.createDataFrame([(d,) for d in rules.departments], "sort_to_sheet string")
    return (names.join(parts, "sort_to_sheet", "left")
            .select("sort_to_sheet", F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count")))


def catalog_snapshot_load(spark: SparkSession, root: str, out_root: str | None = None,
                          as_of=DEFAULT_AS_OF) -> DataFrame:
    """Check every source table's schema, then write a typed snapshot per table
    under the date and return per-table row statistics of the snapshot.

    All schemas are checked (footers only) before anything is written, so a
    bad table publishes nothing for the date. An earlier snapshot of the date
    stays until all tables of the new one are written.
    """
    as_of = as_date(as_of)
    out = publish_root(spark, out_root)
    for name, declared in SOURCE_SCHEMAS.items():
        check_schema(name, spark.read.parquet(table_path(root, name)).schema, declared)
    paths = {name: sinks.date_path(out, f"snapshot/{name}", as_of) for name in SOURCE_SCHEMAS}
    sinks.write_datasets(spark, {path: read_table(spark, root, name) for name, path in paths.items()})
    return reduce(DataFrame.unionByName, [
        table_statistics(spark.read.schema(SOURCE_SCHEMAS[name]).parquet(path), name)
        for name, path in paths.items()])


def table_statistics(df: DataFrame, name: str) -> DataFrame:
    """rows_read, distinct_rows and null_first_column in one aggregation pass."""
    first = df.columns[0]
    groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return groups.agg(
        F.sum("_n").cast("long").alias("rows_read"),
        F.count(F.lit(1)).cast("long").alias("distinct_rows"),
        F.coalesce(F.sum(F.when(F.col(first).isNull(), F.col("_n"))), F.lit(0))
        .cast("long").alias("null_first_column"),
    ).select(F.lit(name).alias("table_name"), "rows_read", "distinct_rows", "null_first_column")


def jdbc_parallel_extract(spark: SparkSession, root: str, out_root: str | None = None,
                          partitions: int = 8, lower: int | None = None,
                          upper: int | None = None) -> DataFrame:
    """Copy the hold relation by parallel key ranges into the lake.

    The Parquet hold table stands in for the database relation and is split
    with the same range predicates ``read_jdbc`` sends to the database. Bounds
    default to the key's minimum and maximum; rows outside given bounds
    still land in the open first and last ranges.
    """
    source = read_table(spark, root, "hold_requests")
    if lower is None or upper is None:
        # As a database client would: ask for the key's bounds first (one row).
        lo, hi = source.agg(F.min("id"), F.max("id")).first()
        lower = lo if lower is None else lower
        upper = hi if upper is None else upper
    copy = jdbc.read_ranges(source, "id", lower, upper, partitions)
    path = f"{publish_root(spark, out_root)}/extract/hold_requests"
    sinks.write_datasets(spark, {path: copy})
    return spark.read.schema(SOURCE_SCHEMAS["hold_requests"]).parquet(path)


def bib_dimension(cat, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One wide row per title with every display field the reports use."""
    by_title = lambda df, key: df.withColumnRenamed(key, "bib_record_id")
    names = details.material_type_map(cat).select(
        F.col("code").alias("bcode2"), F.col("name").alias("mat_type"))
    labels = by_title(details.title_labels(cat), "title_id").withColumnRenamed(
        "bib_num", "bib_record_num")
    pcn = details.preferred_call_number(cat).withColumnRenamed(
        "call_number", "preferred_call_number")
    return (cat.bib_records.select(
                F.col("record_id").alias("bib_record_id"), "bcode2", "publish_year",
                F.col("cataloging_date_gmt").cast("date").alias("cataloging_date"),
                "best_title", "best_title_norm", "best_author")
            .join(labels, "bib_record_id", "left")
            .join(names, "bcode2", "left")
            .join(by_title(details.bib_call_number(cat), "record_id"), "bib_record_id", "left")
            .join(pcn, "bib_record_id", "left")
            .join(details.first_item_type(cat), "bib_record_id", "left")
            .join(by_title(details.first_isbn(cat), "record_id"), "bib_record_id", "left")
            .join(details.bib_location_list(cat, rules), "bib_record_id", "left")
            .select("bib_record_id", "bib_record_num", "bcode2", "mat_type", "publish_year",
                    "cataloging_date", "best_title", "best_title_norm", "best_author",
                    "call_number", "preferred_call_number", "first_item_itype", "isbn",
                    "bib_locations", "abbv_bib_locations"))


def bib_dimension_build(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Write the title dimension table and return it as read back."""
    path = f"{publish_root(spark, out_root)}/dimensions/bib"
    sinks.write_datasets(spark, {path: bib_dimension(load_catalog(spark, root))})
    return spark.read.parquet(path)
