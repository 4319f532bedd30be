"""Data quality jobs: broken references and hold validation."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.dates import as_of_timestamp
from shelfwise.plans.publish import publish_root
from shelfwise.rules import DEFAULT_AS_OF, DEFAULT_RULES, Rules, as_date
from shelfwise.sources.catalog import load_catalog


def _count(df: DataFrame, name: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).cast("long").alias("violations")).select(
        F.lit(name).alias("check"), "violations")


def orphan_reference_report(spark: SparkSession, root: str,
                            rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Number of distinct offending ids per reference check; every check appears."""
    cat = load_catalog(spark, root)
    holds = cat.hold_requests.select("id", "record_id", "patron_record_id").distinct()
    # Distinct hold ids per referenced key first, so a popular record is one row.
    by_record = holds.groupBy("record_id").agg(F.count(F.lit(1)).alias("_n"))
    by_patron = holds.groupBy("patron_record_id").agg(F.count(F.lit(1)).alias("_n"))
    meta_ids = cat.record_metadata.select(F.col("id").alias("record_id"))
    patron_ids = cat.patron_records.select(F.col("record_id").alias("patron_record_id"))
    bib_ids = cat.bib_records.select(F.col("record_id").alias("bib_record_id"))
    item_ids = cat.item_records.select(F.col("record_id").alias("item_record_id"))
    branches = cat.library_branches.select(F.col("code_num").alias("branch_code_num"))

    def summed(df: DataFrame, name: str) -> DataFrame:
        return df.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("violations")
                      ).select(F.lit(name).alias("check"), "violations")

    checks = [
        summed(by_record.join(meta_ids, "record_id", "left_anti"), "hold_unknown_record"),
        summed(by_patron.join(patron_ids, "patron_record_id", "left_anti"), "hold_unknown_patron"),
        _count(cat.item_records.join(bib_ids, "bib_record_id", "left_anti")
               .select("record_id").distinct(), "copy_without_title"),
        _count(cat.volume_links.groupBy("volume_record_id")
               .agg(F.count_distinct("bib_record_id").alias("_t")).filter(F.col("_t") >= 2),
               "volume_many_titles"),
        _count(cat.checkouts.join(item_ids, "item_record_id", "left_anti")
               .select("id").distinct(), "loan_unknown_copy"),
        _count(cat.checkouts.groupBy("item_record_id").agg(F.count(F.lit(1)).alias("_l"))
               .filter(F.col("_l") >= 2), "copy_many_loans"),
        _count(cat.order_lines.join(bib_ids, "bib_record_id", "left_anti")
               .select("order_record_id").distinct(), "order_unknown_title"),
        _count(cat.library_locations.filter(F.col("branch_code_num").isNotNull())
               .join(branches, "branch_code_num", "left_anti").select("code").distinct(),
               "location_unknown_branch"),
    ]
    return reduce(DataFrame.unionByName, checks)


def validate_holds(cat, as_of) -> DataFrame:
    """One row per distinct hold id with its copy count and first failed check."""
    as_of_ts = as_of_timestamp(as_of)
    # Dealt by id first, as sorting all rows of an input file for their ids takes memory in proportion to the file.
    holds = (cat.hold_requests.repartition("id").groupBy("id")
             .agg(F.count(F.lit(1)).alias("row_copies"),
                  *[F.first(c).alias(c) for c in cat.hold_requests.columns if c != "id"]))
    meta = cat.record_metadata.select(F.col("id").alias("record_id"), "record_type_code")
    patrons = cat.patron_records.select(F.col("record_id").alias("patron_record_id"),
                                        F.lit(True).alias("_patron"))
    t = F.col("record_type_code")
    reason = (F.when(t.isNull(), F.lit("unknown_record"))
              .when(~t.isin("b", "j"), F.lit("not_title_or_volume"))
              .when(F.col("is_ir").isNull() | F.col("is_ill").isNull() | F.col("is_frozen").isNull(),
                    F.lit("null_flag"))
              .when(F.col("_patron").isNull(), F.lit("unknown_patron"))
              .when(F.col("placed_gmt") > as_of_ts, F.lit("future_placed")))
    return (holds.join(meta, "record_id", "left").join(patrons, "patron_record_id", "left")
            .withColumn("reason", reason)
            .drop("record_type_code", "_patron"))


def hold_validation_quarantine(spark: SparkSession, root: str, out_root: str | None = None,
                               as_of=DEFAULT_AS_OF) -> DataFrame:
    """Split holds into a clean table (once per id) and a quarantine with the
    reason, both written under the publish root; returns the verdict per id."""
    as_of = as_date(as_of)
    cat = load_catalog(spark, root)
    checked = validate_holds(cat, as_of)
    out = f"{publish_root(spark, out_root)}/validated/report_date={as_of.isoformat()}"
    written = checked.withColumn(
        "_part", F.when(F.col("reason").isNull(), F.lit("clean")).otherwise(F.lit("quarantine")))
    # A popular title's holds meet in one join task; they are written by several.
    (written.hint("rebalance", F.col("id")).write.mode("overwrite").partitionBy("_part").parquet(out))
    result = spark.read.parquet(out)
    return result.select(F.col("id").alias("hold_id"), "row_copies", "reason")
