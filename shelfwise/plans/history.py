"""Tables maintained across runs: report membership history, report changes
between dates, and the merged hold table."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.dates import ntz_literal
from shelfwise.plans.publish import publish_root
from shelfwise.plans.reports import ReportBuilder
from shelfwise.rules import DEFAULT_RULES, Rules, as_date
from shelfwise.sources.catalog import load_catalog, read_table
from shelfwise.sources.schemas import HOLD_REQUESTS
from shelfwise.sources.sinks import is_complete, subfolders, write_datasets


def waterfall_of(spark: SparkSession, root: str, as_of, rules: Rules = DEFAULT_RULES) -> DataFrame:
    b = ReportBuilder(load_catalog(spark, root), as_date(as_of), rules)
    return b.report_waterfall.select("record_id", "report")


def merge_report_history(history_path: str, waterfall: DataFrame, as_of: dt.date) -> None:
    """Merge one run into the history table keyed by (report_date, record_id).

    Each date is a folder of its own and is overwritten as a whole, so a rerun
    replaces its own date only, also when it has no rows.
    """
    rows = waterfall.filter(F.col("report").isNotNull()).select("record_id", "report")
    write_datasets(waterfall.sparkSession, {f"{history_path}/report_date={as_of.isoformat()}": rows})


def read_report_history(spark: SparkSession, history_path: str) -> DataFrame:
    return (spark.read.schema("record_id long, report string, report_date date").parquet(history_path)
            .select("report_date", "record_id", "report"))


def report_history_append(spark: SparkSession, root: str, out_root: str | None = None,
                          dates: Iterable = ("2025-12-01", "2026-01-01", "2026-01-01"),
                          rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Merge the waterfall of each run date into the history and return it."""
    path = f"{publish_root(spark, out_root)}/history/report_membership"
    for d in dates:
        merge_report_history(path, waterfall_of(spark, root, d, rules), as_date(d))
    return read_report_history(spark, path)


def report_diff_between_dates(spark: SparkSession, root: str, before="2025-12-01",
                              after="2026-01-01", rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Targets whose report changed between two dates (NULL = on no report)."""
    a = waterfall_of(spark, root, before, rules).withColumnRenamed("report", "report_before")
    b = waterfall_of(spark, root, after, rules).withColumnRenamed("report", "report_after")
    return (a.join(b, "record_id", "full_outer")
            .filter(~F.col("report_before").eqNullSafe(F.col("report_after")))
            .select("record_id", "report_before", "report_after"))


def upsert_holds(table: DataFrame, batch: DataFrame) -> DataFrame:
    """The hold table after merging a batch by hold id.

    Batch rows win; repeated batch rows merge as one; ids only in the table
    stay. Re-merging the same batch gives the same table.
    """
    # Dealt by id first, as sorting all rows of an input file for their ids takes memory in proportion to the file.
    incoming = batch.repartition("id").dropDuplicates(["id"])
    kept = table.join(incoming.select("id"), "id", "left_anti")
    return incoming.unionByName(kept)


def _parts(spark: SparkSession, base: str) -> dict[str, str]:
    """The folder that now holds each part of a merged table: that of its newest finished version."""
    return {folder.rsplit("/", 1)[1]: folder for version in subfolders(spark, base) if is_complete(spark, version)
            for folder in subfolders(spark, version) if "/part=" in folder}


def read_merged_holds(spark: SparkSession, base: str, parts: set[str] | None = None) -> DataFrame:
    """The merged hold table, or only some of its parts."""
    folders = [folder for name, folder in _parts(spark, base).items() if parts is None or name in parts]
    if not folders:
        return spark.createDataFrame([], HOLD_REQUESTS)
    return spark.read.schema(HOLD_REQUESTS).parquet(*folders)


def merge_holds(spark: SparkSession, base: str, batch: DataFrame, part_ids: int = 1_000_000) -> None:
    """Merge a batch into the hold table below ``base``, rewriting only the parts that it touches.

    A part holds the holds of ``part_ids`` successive ids, so its size is
    bounded and a day's new and changed holds touch few parts. Each merge
    writes a new version of those parts and changes no earlier file; a merge
    that stops before its end leaves the table as it was. Large parts are
    written by several tasks.
    """
    part = F.floor(F.col("id") / part_ids)
    touched = {f"part={row[0]}" for row in batch.select(part).distinct().collect()}
    versions = subfolders(spark, base)
    number = int(versions[-1].rsplit("=", 1)[1]) + 1 if versions else 0
    (upsert_holds(read_merged_holds(spark, base, touched), batch.select(*HOLD_REQUESTS.fieldNames()))
     .withColumn("part", part).hint("rebalance", F.col("part"))
     .write.partitionBy("part").parquet(f"{base}/version={number:08d}"))


def hold_upsert_merge(spark: SparkSession, root: str, out_root: str | None = None,
                      prior_before: str = "2025-07-01", merges: int = 2) -> DataFrame:
    """Maintain a hold table by upserting today's extract into it.

    The table starts from the holds placed before ``prior_before`` (with
    their pickup marked 'old'); the full extract is then merged ``merges``
    times.
    """
    base = f"{publish_root(spark, out_root)}/tables/holds"
    batch = read_table(spark, root, "hold_requests")
    cutoff = ntz_literal(dt.datetime.fromisoformat(prior_before))
    merge_holds(spark, base, batch.filter(F.col("placed_gmt") < cutoff)
                .withColumn("pickup_location_code", F.lit("old")))
    for _ in range(merges):
        merge_holds(spark, base, batch)
    return read_merged_holds(spark, base)
