"""Alerts that the passing of time raises, not only the arrival of holds."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from uuid import uuid4

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor

from shelfwise.functions.dates import aged_from, wanted_from
from shelfwise.operators import demand
from shelfwise.rules import DEFAULT_AS_OF, DEFAULT_RULES, Rules, as_date
from shelfwise.sources.catalog import load_catalog, table_path
from shelfwise.streaming.holds import (_log_writer, hold_stream, job_folder, latest_rows,
                                       run_until_drained)

PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
DAY_MS = 86_400_000
CLOCK = "seen timestamp"


SHELF = 1000  # record ids that share a state
TARGET = ("record_id", "due", "hold_id", "raised")


class FirstAgedHolds(StatefulProcessor):
    """Keeps the hold of each target that turns aged first, and tells of it on that day.

    Days are counted from 1970. Later holds of a target can't change when it is
    first reported, so one hold per target is all the state there is. Up to
    SHELF targets with neighbouring ids share a state and are handled together;
    a timer waits for the next day on which one of them is due.
    """

    def init(self, handle) -> None:
        self.handle = handle
        self.first = handle.getValueState(
            "first", "record_id array<long>, due array<int>, hold_id array<long>, raised array<boolean>")

    def _known(self) -> pd.DataFrame:
        return pd.DataFrame(dict(zip(TARGET, self.first.get())))

    def _tell(self, first: pd.DataFrame, today: int) -> Iterator[pd.DataFrame]:
        """Store the holds, wait for the next day that matters, and return those now due for the first time."""
        now = ~first["raised"] & (first["due"] <= today)
        raised = first["raised"] | now
        self.first.update(tuple(first.assign(raised=raised)[c].tolist() for c in TARGET))
        if not raised.all():
            self.handle.registerTimer(int(first.loc[~raised, "due"].min()) * DAY_MS)
        if now.any():
            yield first.loc[now, ["record_id", "due", "hold_id"]]

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        seen = pd.concat(rows)
        seen = seen[seen["due"].notna()]  # ticks of the clock have none
        if seen.empty:
            return
        first = seen.astype({"due": int, "hold_id": int}).assign(raised=False)[list(TARGET)]
        if self.first.exists():
            first = pd.concat([self._known(), first])
        first = first.sort_values(["due", "hold_id", "raised"], ascending=[True, True, False])
        yield from self._tell(first.drop_duplicates("record_id"), int(seen["today"].max()))

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        yield from self._tell(self._known(), timerValues.getCurrentWatermarkInMs() // DAY_MS)

    def close(self) -> None:
        pass


def _first_of_each_target(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Combine before the shuffle, so that a popular title sends few rows to its task."""
    for frame in frames:
        yield frame.sort_values(["due", "hold_id"]).drop_duplicates("record_id")


def stream_ninety_day_alerts(spark: SparkSession, root: str, out_root: str | None = None,
                             as_of=DEFAULT_AS_OF, source: str | None = None, rules: Rules = DEFAULT_RULES,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """One row per target with the day on which a hold of it had first waited ninety days.

    Each call reads the holds that have arrived and lets time pass up to the
    midnight of ``as_of``; a later call with a later date goes on from there, and
    raises what has become due in between even if no hold has arrived. Dates
    must not go back. A late hold may move a target's alert to an earlier day;
    the newest row per target in the log is the one that counts.
    """
    as_of = as_date(as_of)
    folder = job_folder(spark, out_root, "ninety_day_alerts")
    cat = load_catalog(spark, root)
    targets_path, clock_path = f"{folder}/targets", f"{folder}/clock"
    demand.eligible_targets(cat).select("record_id").write.mode("overwrite").parquet(targets_path)
    # A tick at noon moves the watermark past midnight without making today's holds late.
    noon = F.lit(f"{as_of}T12:00:00Z").cast("timestamp")
    spark.range(1).select(noon.alias("seen")).coalesce(1).write.parquet(f"{clock_path}/tick={uuid4().hex}")
    wanted = wanted_from(F.col("placed_gmt"), F.col("delay_days"))
    today = (as_of - dt.date(1970, 1, 1)).days
    holds = (demand.unflagged_holds(hold_stream(
                 spark, source if source is not None else table_path(root, "hold_requests"), max_files_per_trigger))
             .join(spark.read.parquet(targets_path), "record_id")
             .select("record_id", F.unix_date(aged_from(wanted, rules.aged_hold_days)).alias("due"),
                     F.col("id").alias("hold_id"))
             .mapInPandas(_first_of_each_target, "record_id long, due int, hold_id long")
             .withColumn("seen", noon))
    ticks = (spark.readStream.schema(CLOCK).parquet(f"{clock_path}/*")
             .select(F.lit(-1).cast("long").alias("record_id"), F.lit(None).cast("int").alias("due"),
                     F.lit(None).cast("long").alias("hold_id"), "seen"))
    alerts = (holds.unionByName(ticks).withWatermark("seen", "1 hour").withColumn("today", F.lit(today))
              .withColumn("shelf", F.expr(f"record_id div {SHELF}")).groupBy("shelf").transformWithStateInPandas(
                  FirstAgedHolds(), "record_id long, due int, hold_id long", "Update", "EventTime")
              .select("record_id", F.date_from_unix_date("due").alias("alert_date"), "hold_id"))
    before = spark.conf.get(PROVIDER)
    spark.conf.set(PROVIDER, ROCKSDB)  # the only one that keeps timers
    try:
        run_until_drained(alerts.writeStream.outputMode("update").foreachBatch(_log_writer(f"{folder}/log")),
                          f"{folder}/_checkpoint")
    finally:
        spark.conf.set(PROVIDER, before)
    return latest_rows(spark, folder, ["record_id"], ["alert_date", "hold_id"], schema=alerts.schema)
