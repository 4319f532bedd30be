"""Streaming jobs resumed from their checkpoints give the batch answers."""

import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from shelfwise.plans import jobs
from shelfwise.streaming import alerts
from shelfwise.streaming import holds as streams


def _feed(sf_small):
    src = tempfile.mkdtemp(prefix="shelfwise-feed-")
    table = pq.read_table(f"{sf_small}/hold_requests.parquet")
    third = table.num_rows // 3
    pq.write_table(table.slice(0, third), f"{src}/part-000.parquet")
    rest = [table.slice(third, third), table.slice(2 * third), table.slice(0, 40)]
    return src, rest


def test_ratio_alerts_resume_and_alert_once(spark, sf_small):
    src, rest = _feed(sf_small)
    out = tempfile.mkdtemp(prefix="shelfwise-out-")
    streams.stream_ratio_alerts(spark, sf_small, out, source=src).collect()
    for i, part in enumerate(rest, start=1):
        pq.write_table(part, f"{src}/part-00{i}.parquet")
    final = streams.stream_ratio_alerts(spark, sf_small, out, source=src)
    alerts = spark.read.parquet(f"{out}/streams/ratio_alerts/alerts")
    assert alerts.count() == alerts.select("record_id").distinct().count()
    expected = jobs.ratio_breaches_job(spark, sf_small).select(
        "record_id", "count_active_holds", "total_count_copies")
    assert sorted(map(tuple, final.collect())) == sorted(map(tuple, expected.collect()))


def test_hourly_pickup_counts_resume(spark, sf_small):
    src, rest = _feed(sf_small)
    out = tempfile.mkdtemp(prefix="shelfwise-out-")
    streams.stream_hourly_pickup_counts(spark, sf_small, out, source=src).collect()
    for i, part in enumerate(rest, start=1):
        pq.write_table(part, f"{src}/part-00{i}.parquet")
    final = streams.stream_hourly_pickup_counts(spark, sf_small, out, source=src)
    holds = spark.read.parquet(f"{sf_small}/hold_requests.parquet")
    expected = (holds.groupBy(F.date_trunc("hour", "placed_gmt").cast("timestamp_ntz")
                              .alias("window_start"), "pickup_location_code")
                .agg(F.count_distinct("id").alias("holds")))
    assert sorted(map(tuple, final.collect()), key=str) == \
        sorted(map(tuple, expected.collect()), key=str)


def test_merged_log_gives_the_same_rows(spark):
    folder = tempfile.mkdtemp(prefix="shelfwise-log-")
    log = streams._log_writer(f"{folder}/log")
    newest = {}

    def rows(merge_every):
        return {r.k: r.v for r in streams.latest_rows(spark, folder, ["k"], ["v"], merge_every).collect()}

    for batch in range(7):
        changed = {batch % 3: batch, batch + 10: -batch}
        log(spark.createDataFrame(list(changed.items()), "k long, v long"), batch)
        newest |= changed
        assert rows(merge_every=3) == newest
    assert streams._batches(spark, f"{folder}/merged") == [2, 5]
    # What has been merged is no longer read: a change to an old batch has no effect.
    log(spark.createDataFrame([(99, 99)], "k long, v long"), 0)
    assert rows(merge_every=3) == newest


def test_an_empty_feed_gives_empty_tables(spark, sf_small, out_dir):
    feed = tempfile.mkdtemp(prefix="shelfwise-feed-")
    for job in (streams.stream_active_hold_counts, streams.stream_ratio_alerts, streams.stream_hourly_pickup_counts,
                alerts.stream_ninety_day_alerts):
        assert job(spark, sf_small, out_dir, source=feed).count() == 0
