"""Streaming jobs over the hold feed.

The hold feed is a folder of Parquet files read in file order. Every job
deduplicates holds by id in the state store; no watermark is set, because a
late hold must still count however late it is, so the id state grows with
the number of distinct holds (use the RocksDB state store provider, which
keeps it on executor disk, partitioned by id).

Aggregated results leave each micro-batch through ``foreachBatch`` into an
update log: the rows of batch N are written to ``batch_id=N`` with overwrite,
so a batch replayed after a failure replaces its own output and never adds
to it. The current result is the newest row per key in the log. Together with
the checkpointed offsets and state this gives exactly-once results across
restarts. From time to time a run merges the log into one table, so that reads
need only that table and the batches after it; older batches may then be
deleted by hand.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfwise.operators import demand, supply
from shelfwise.plans.publish import publish_root
from shelfwise.plans.reports import ratio_limit_test
from shelfwise.rules import DEFAULT_AS_OF, DEFAULT_RULES, Rules, as_date
from shelfwise.sources.catalog import load_catalog, table_path
from shelfwise.sources.schemas import HOLD_REQUESTS

BATCH = "batch_id"
MERGE_EVERY = 50  # log batches


def hold_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the hold files at ``path`` (a folder, or one file), oldest first.

    A micro-batch takes all waiting files unless ``max_files_per_trigger`` is set.
    """
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(HOLD_REQUESTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fs.exists(jpath) and fs.getFileStatus(jpath).isFile():
        reader = reader.option("pathGlobFilter", jpath.getName())
        path = jpath.getParent().toString()
    return reader.parquet(path)


def job_folder(spark: SparkSession, out_root: str | None, name: str) -> str:
    """Output and checkpoint folder of a streaming job; reusing ``out_root``
    resumes the job from its checkpoint."""
    return f"{publish_root(spark, out_root)}/streams/{name}"


def _log_writer(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn(BATCH, F.lit(batch_id).cast("long"))
         .write.mode("overwrite").parquet(f"{path}/{BATCH}={batch_id}"))
    return write


def _batches(spark: SparkSession, path: str) -> list[int]:
    """Numbers of the completely written batches below ``path``, oldest first."""
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/{BATCH}=*/_SUCCESS")
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(int(found.getPath().getParent().getName().partition("=")[2])
                  for found in fs.globStatus(jpath) or [])


def latest_rows(spark: SparkSession, folder: str, keys: list[str], values: list[str],
                merge_every: int = MERGE_EVERY, schema: StructType | None = None) -> DataFrame:
    """The newest logged row of each key (combined map-side per key).

    Call it between runs of the stream. When ``merge_every`` batches have been
    logged since the last merge, their newest rows are first written to one table.
    Before anything has been logged, the result is an empty table of ``schema``.
    """
    merged = _batches(spark, f"{folder}/merged")[-1:]
    recent = [n for n in _batches(spark, f"{folder}/log") if not merged or n > merged[0]]
    parts = [spark.read.option("basePath", f"{folder}/{kind}").parquet(
                 *[f"{folder}/{kind}/{BATCH}={n}" for n in numbers]).select(*keys, *values, BATCH)
             for kind, numbers in (("merged", merged), ("log", recent)) if numbers]
    newest = F.max_by(F.struct(*values), F.col(BATCH)).alias("_v")
    if not parts:  # nothing has arrived yet
        return spark.createDataFrame([], StructType([schema[c] for c in (*keys, *values)]))
    rows = (reduce(DataFrame.unionByName, parts).groupBy(*keys).agg(newest)
            .select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values]))
    if len(recent) < merge_every:
        return rows
    path = f"{folder}/merged/{BATCH}={recent[-1]}"
    rows.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def run_until_drained(writer, checkpoint: str) -> None:
    """Process every available input, then stop; rerunning resumes from the checkpoint."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def _source(spark, root, source):
    return source if source is not None else table_path(root, "hold_requests")


def hold_stream_ingest(spark: SparkSession, root: str, out_root: str | None = None,
                       source: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Append each distinct hold once to the hold table, surviving restarts.

    The file sink commits each batch in its metadata log together with the
    checkpoint, so readers see every hold exactly once.
    """
    folder = job_folder(spark, out_root, "hold_ingest")
    holds = hold_stream(spark, _source(spark, root, source), max_files_per_trigger)
    writer = (holds.dropDuplicates(["id"]).writeStream.format("parquet")
              .option("path", f"{folder}/table"))
    run_until_drained(writer, f"{folder}/_checkpoint")
    return spark.read.schema(HOLD_REQUESTS).parquet(f"{folder}/table")


def _counted_holds(spark: SparkSession, root: str, source: str | None, rules: Rules,
                   max_files_per_trigger: int, folder: str) -> DataFrame:
    """Distinct unflagged streamed holds joined to the static catalog.

    The reportable-target dimension is derived from three catalog tables; it
    is written once per run below the job folder, so each micro-batch joins a
    plain table scan instead of re-deriving it.
    """
    cat = load_catalog(spark, root)
    patrons = cat.patron_records.select(F.col("record_id").alias("patron_record_id"), "ptype_code")
    dim_path = f"{folder}/targets"
    (demand.reportable(demand.eligible_targets(cat), rules)
     .select("record_id", "record_type_code", "title_id", "bcode2")
     .write.mode("overwrite").parquet(dim_path))
    targets = spark.read.parquet(dim_path)
    holds = demand.unflagged_holds(
        hold_stream(spark, _source(spark, root, source), max_files_per_trigger))
    return (holds.dropDuplicates(["id"])
            .join(patrons, "patron_record_id", "left")
            .join(targets, "record_id", "inner"))


def _running_counts(holds: DataFrame, rules: Rules) -> DataFrame:
    counted = F.coalesce(F.col("ptype_code").isin(*rules.counted_ptypes), F.lit(False))
    return holds.groupBy("record_id").agg(
        F.count_if(counted).alias("count_active_holds"),
        F.count(F.lit(1)).alias("count_eligible_holds"))


def stream_active_hold_counts(spark: SparkSession, root: str, out_root: str | None = None,
                              source: str | None = None, rules: Rules = DEFAULT_RULES,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Per-target active and eligible hold counts, kept current as holds stream in."""
    folder = job_folder(spark, out_root, "active_hold_counts")
    counts = _running_counts(
        _counted_holds(spark, root, source, rules, max_files_per_trigger, folder), rules)
    writer = counts.writeStream.outputMode("update").foreachBatch(_log_writer(f"{folder}/log"))
    run_until_drained(writer, f"{folder}/_checkpoint")
    return latest_rows(spark, folder, ["record_id"],
                       ["count_active_holds", "count_eligible_holds"], schema=counts.schema)


def static_supply(cat, as_of, rules: Rules) -> DataFrame:
    """Active copies plus copies on order per target, on the report date."""
    copies = supply.active_copy_counts(supply.item_active_status(cat, as_of, rules))
    orders = supply.copies_on_order(supply.open_order_lines(cat.order_lines, rules)) \
        .withColumnRenamed("bib_record_id", "title_id")
    targets = demand.eligible_targets(cat).select("record_id", "title_id")
    return (targets.join(copies, "record_id", "left").join(orders, "title_id", "left")
            .select("record_id",
                    F.coalesce("count_active_copies", F.lit(0)).cast("long").alias("count_active_copies"),
                    F.coalesce("count_copies_on_order", F.lit(0)).cast("long").alias("count_copies_on_order")))


def stream_ratio_alerts(spark: SparkSession, root: str, out_root: str | None = None,
                        as_of=DEFAULT_AS_OF, source: str | None = None,
                        rules: Rules = DEFAULT_RULES, max_files_per_trigger: int | None = None) -> DataFrame:
    """One alert per target, the first time streamed holds push it over its limit.

    Supply is static at the report date and written once per run, which cuts
    its lineage out of every micro-batch. Each batch checks only the targets
    whose counts changed, and skips targets alerted by an earlier batch.
    """
    as_of = as_date(as_of)
    folder = job_folder(spark, out_root, "ratio_alerts")
    cat = load_catalog(spark, root)
    supply_path = f"{folder}/supply"
    static_supply(cat, as_of, rules).write.mode("overwrite").parquet(supply_path)
    holds = _counted_holds(spark, root, source, rules, max_files_per_trigger, folder)
    counts = holds.groupBy("record_id", "record_type_code", "bcode2").agg(
        F.count_if(F.coalesce(F.col("ptype_code").isin(*rules.counted_ptypes), F.lit(False)))
        .alias("count_active_holds"))
    alerts_path, log_path = f"{folder}/alerts", f"{folder}/log"

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist(StorageLevel.MEMORY_AND_DISK)  # read twice, and stateful
        try:
            record_batch(batch, batch_id)
        finally:
            batch.unpersist()

    def record_batch(batch: DataFrame, batch_id: int) -> None:
        _log_writer(log_path)(batch, batch_id)
        supplied = batch.join(spark.read.parquet(supply_path), "record_id", "inner")
        total = F.col("count_active_copies") + F.col("count_copies_on_order")
        ratio = F.try_divide(F.col("count_active_holds").cast("double"),
                             F.nullif(total, F.lit(0)).cast("double"))
        over = supplied.filter((F.col("count_active_copies") > 0) & (F.col("count_active_holds") > 0)
                               & ratio_limit_test(F.col("record_type_code"), F.col("bcode2"),
                                                  ratio, rules))
        new = over.select("record_id")
        if _exists(spark, alerts_path):
            earlier = spark.read.parquet(alerts_path).filter(F.col(BATCH) < batch_id)
            new = new.join(earlier.select("record_id"), "record_id", "left_anti")
        _log_writer(alerts_path)(new, batch_id)

    writer = counts.writeStream.outputMode("update").foreachBatch(on_batch)
    run_until_drained(writer, f"{folder}/_checkpoint")
    if not _exists(spark, alerts_path):  # no hold has arrived yet
        return spark.createDataFrame([], "record_id long, count_active_holds long, total_count_copies long")
    latest = latest_rows(spark, folder, ["record_id"], ["count_active_holds"])
    supplied = spark.read.parquet(supply_path).select(
        "record_id", (F.col("count_active_copies") + F.col("count_copies_on_order"))
        .alias("total_count_copies"))
    return (spark.read.parquet(alerts_path).select("record_id").distinct()
            .join(latest, "record_id", "inner").join(supplied, "record_id", "inner")
            .select("record_id", "count_active_holds", "total_count_copies"))


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return bool(jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(jpath))


def stream_hourly_pickup_counts(spark: SparkSession, root: str, out_root: str | None = None,
                                source: str | None = None,
                                max_files_per_trigger: int | None = None) -> DataFrame:
    """Distinct holds per hourly placement window and pickup location.

    Without a watermark a late hold updates its own window however late; the
    window state is bounded by hours of the span times pickup codes.
    """
    folder = job_folder(spark, out_root, "hourly_pickup_counts")
    holds = hold_stream(spark, _source(spark, root, source), max_files_per_trigger)
    counts = (holds.dropDuplicates(["id"])
              .groupBy(F.window("placed_gmt", "1 hour").alias("w"), "pickup_location_code")
              .agg(F.count(F.lit(1)).alias("holds"))
              .select(F.col("w.start").alias("window_start"), "pickup_location_code", "holds"))
    writer = counts.writeStream.outputMode("update").foreachBatch(_log_writer(f"{folder}/log"))
    run_until_drained(writer, f"{folder}/_checkpoint")
    return latest_rows(spark, folder, ["window_start", "pickup_location_code"], ["holds"],
                       schema=counts.schema)
