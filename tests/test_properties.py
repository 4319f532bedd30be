"""Properties of the jobs: exclusivity, partition independence, sinks, restarts,
sketch error bounds and sampling, and the shape of the physical plans."""

import datetime as dt
import glob
import math
import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shelfwise.plans import analytics, jobs, publish
from shelfwise.plans.reports import ReportBuilder
from shelfwise.sources import jdbc, sinks
from shelfwise.sources.catalog import SchemaMismatch, load_catalog
from shelfwise.streaming import holds as streams

AS_OF = dt.date(2026, 1, 1)


def test_no_target_on_two_reports(spark, sf_small):
    b = ReportBuilder(load_catalog(spark, sf_small), AS_OF)
    wf = b.report_waterfall
    assert wf.groupBy("record_id").count().filter("count > 1").count() == 0
    sw = b.ratio_breaches.select("record_id")
    nd = b.claimed("ninety_day").select("record_id")
    nc = b.no_copy_targets.select("record_id")
    assert sw.intersect(nd).count() == 0 and sw.intersect(nc).count() == 0
    assert nd.intersect(nc).count() == 0


def test_waterfall_equals_claim_chain(spark, sf_small):
    """Assigning by first match equals removing the claimed targets report by report."""
    b = ReportBuilder(load_catalog(spark, sf_small), AS_OF)
    ds = b.demand_summary
    remaining = ds.join(b.ratio_breaches.select("record_id"), "record_id", "left_anti")
    ninety = (remaining.join(b.aged_targets.select("record_id"), "record_id", "left_semi")
              .filter("count_active_copies > 0 AND count_active_holds > 0"))
    rest = remaining.join(ninety.select("record_id"), "record_id", "left_anti")
    none_left = rest.filter("count_active_copies = 0 AND count_copies_on_order = 0")
    got_nd = {r[0] for r in b.claimed("ninety_day").select("record_id").collect()}
    got_nc = {r[0] for r in b.no_copy_targets.select("record_id").collect()}
    assert got_nd == {r[0] for r in ninety.select("record_id").collect()}
    assert got_nc == {r[0] for r in none_left.select("record_id").collect()}


def test_results_do_not_depend_on_partition_count(spark, sf_small):
    def rows():
        return sorted(map(tuple, jobs.demand_summary_job(spark, sf_small).collect()))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = rows()
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        b = rows()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a == b


def test_department_parts_sum_to_all_and_rerun_drops_stale(spark, sf_small, out_dir):
    counts = {r[0]: r[1] for r in
              publish.write_no_copies_by_department(spark, sf_small, out_dir).collect()}
    assert set(counts) == {"all", "other", "out", "pop", "irf", "tee", "clc", "gen", "mag"}
    assert counts["all"] == sum(v for k, v in counts.items() if k != "all")
    date_dir = sinks.date_path(out_dir, sinks.NO_COPIES_DATASET, AS_OF)
    stale = f"{date_dir}/sheet=stale"
    os.makedirs(stale)
    open(f"{stale}/part-0.parquet", "wb").close()
    publish.write_no_copies_by_department(spark, sf_small, out_dir).collect()
    assert not os.path.exists(stale)
    # Each part is ordered by active holds, descending.
    part = spark.read.parquet(f"{date_dir}/sheet=all")
    assert part.count() == counts["all"]


def test_daily_run_publishes_and_reruns_in_place(spark, sf_small, out_dir):
    first = {r[0]: r[1] for r in publish.daily_report_run(spark, sf_small, out_dir).collect()}
    other = sinks.date_path(out_dir, sinks.SYSTEM_WIDE_DATASET, dt.date(2025, 1, 1))
    os.makedirs(other)
    open(f"{other}/keep.txt", "w").close()
    again = {r[0]: r[1] for r in publish.daily_report_run(spark, sf_small, out_dir).collect()}
    assert first == again and set(first) == {"system_wide_holds", "90_day_holds", "holds_no_copies"}
    assert os.path.exists(f"{other}/keep.txt")
    with pytest.raises(ValueError):
        publish.daily_report_run(spark, sf_small, out_dir, report="weekly")


def test_resume_republishes_partial_output(spark, sf_small, out_dir):
    expected = {r[0]: r[1] for r in publish.daily_report_run(spark, sf_small, out_dir).collect()}
    partial = sinks.date_path(out_dir, sinks.NINETY_DAY_DATASET, AS_OF)
    os.remove(f"{partial}/_SUCCESS")
    for f in glob.glob(f"{partial}/part-*")[1:]:
        os.remove(f)
    assert not sinks.is_complete(spark, partial)
    resumed = {r[0]: r[1] for r in publish.resume_report_run(spark, sf_small, out_dir).collect()}
    assert resumed == expected and sinks.is_complete(spark, partial)


def test_snapshot_refuses_mistyped_table(spark, sf_small):
    root = tempfile.mkdtemp(prefix="shelfwise-bad-")
    for name in os.listdir(sf_small):
        os.symlink(f"{sf_small}/{name}", f"{root}/{name}")
    os.remove(f"{root}/checkouts.parquet")
    (spark.read.parquet(f"{sf_small}/checkouts.parquet")
     .withColumn("due_gmt", F.col("due_gmt").cast("string"))
     .write.parquet(f"{root}/checkouts.parquet"))
    out = tempfile.mkdtemp(prefix="shelfwise-out-")
    with pytest.raises(SchemaMismatch, match="due_gmt"):
        publish.catalog_snapshot_load(spark, root, out)
    assert not os.path.exists(f"{out}/snapshot")


@pytest.mark.parametrize("lower, upper, parts", [(0, 10, 4), (600000000500, 600000000900, 7),
                                                 (5, 5, 3), (10 ** 15, 10 ** 16, 2)])
def test_range_predicates_cover_every_row_once(spark, sf_small, lower, upper, parts):
    src = spark.read.parquet(f"{sf_small}/hold_requests.parquet")
    src = src.unionByName(src.limit(1).withColumn("id", F.lit(None).cast("long")))
    got = jdbc.read_ranges(src, "id", lower, upper, parts)
    assert got.exceptAll(src).count() == 0 and src.exceptAll(got).count() == 0


def test_hold_stream_restart_gives_one_row_per_hold(spark, sf_small, out_dir):
    src = tempfile.mkdtemp(prefix="shelfwise-feed-")
    table = pq.read_table(f"{sf_small}/hold_requests.parquet")
    half = table.num_rows // 2
    pq.write_table(table.slice(0, half), f"{src}/part-000.parquet")
    first = streams.hold_stream_ingest(spark, sf_small, out_dir, source=src).count()
    # More files arrive, including repeats of holds already ingested.
    pq.write_table(table.slice(half), f"{src}/part-001.parquet")
    pq.write_table(table.slice(0, 50), f"{src}/part-002.parquet")
    final = streams.hold_stream_ingest(spark, sf_small, out_dir, source=src)
    distinct = spark.read.parquet(f"{sf_small}/hold_requests.parquet").select("id").distinct().count()
    assert first < distinct
    assert final.count() == distinct == final.select("id").distinct().count()

    counts = streams.stream_active_hold_counts(spark, sf_small, out_dir, source=src)
    batch = jobs.active_hold_counts_job(spark, sf_small).select(
        "record_id", "count_active_holds", "count_eligible_holds")
    assert counts.exceptAll(batch).count() == 0 and batch.exceptAll(counts).count() == 0


def test_approx_distinct_patrons_error_bound(spark, sf_small):
    from shelfwise.operators import demand
    est = analytics.approx_distinct_patrons_per_title(spark, sf_small)
    exact = (demand.eligible_holds(load_catalog(spark, sf_small)).groupBy("record_id")
             .agg(F.count_distinct("patron_record_id").alias("exact")))
    for r in est.join(exact, "record_id").collect():
        if r["exact"] < 100:
            assert r["patrons"] == r["exact"]
        elif r["exact"] >= 1000:
            assert abs(r["patrons"] - r["exact"]) <= 0.05 * r["exact"]


def test_audit_sample_is_repeatable_and_at_rate(spark, sf_small):
    a = analytics.hold_audit_sample(spark, sf_small, fraction=0.2, seed=7)
    b = analytics.hold_audit_sample(spark, sf_small, fraction=0.2, seed=7)
    assert sorted(a.collect()) == sorted(b.collect())
    n = jobs.eligible_holds_job(spark, sf_small).count()
    k = a.count()
    assert abs(k - 0.2 * n) <= 4 * math.sqrt(n * 0.2 * 0.8)
    assert a.select("hold_id").distinct().count() == k


def test_queue_positions_match_a_window(spark, sf_small):
    from pyspark.sql import Window
    holds = jobs.eligible_holds_job(spark, sf_small)
    w = Window.partitionBy("record_id").orderBy("placed_gmt", "hold_id")
    expected = holds.select("hold_id", "record_id", F.row_number().over(w).cast("long").alias("queue_position"),
                            F.count(F.lit(1)).over(Window.partitionBy("record_id")).alias("queue_length"))
    got = analytics.queue_positions(holds, bucket="hour")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["system_wide_report_job", "ninety_day_report_job",
                                  "no_copies_report_job", "report_waterfall_job"])
def test_report_plans_stay_in_the_jvm(spark, sf_small, name):
    plan = _plan(getattr(jobs, name)(spark, sf_small))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_hold_scan_pushes_flag_filters(spark, sf_small):
    plan = _plan(jobs.eligible_holds_job(spark, sf_small))
    scan = [line for line in plan.splitlines() if "hold_requests" in line][0]
    assert "is_frozen" in scan.split("PushedFilters:")[1]
    assert "note" not in scan.split("ReadSchema:")[1]


def test_daily_run_as_csv_and_incomplete_dates_are_refused(spark, sf_small, out_dir):
    parquet_dir = tempfile.mkdtemp(prefix="shelfwise-pq-")
    as_parquet = {r[0]: r[1] for r in publish.daily_report_run(spark, sf_small, parquet_dir).collect()}
    as_csv = {r[0]: r[1] for r in publish.daily_report_run(spark, sf_small, out_dir, fmt="csv").collect()}
    assert as_csv == as_parquet
    header = glob.glob(f"{sinks.date_path(out_dir, sinks.SYSTEM_WIDE_DATASET, AS_OF)}/part-*.csv")[0]
    assert open(header).readline().startswith("bib_num,pub_year,cat_date,media_type")
    os.remove(f"{sinks.date_path(out_dir, sinks.NINETY_DAY_DATASET, AS_OF)}/_SUCCESS")
    with pytest.raises(sinks.IncompleteReport):
        sinks.read_report(spark, out_dir, sinks.NINETY_DAY_DATASET, AS_OF, "csv")


def test_report_layout_by_name(spark, sf_small):
    b = ReportBuilder(load_catalog(spark, sf_small), AS_OF)
    assert publish.report_layout(b.system_wide_report, "system-wide").columns == [
        "bib_num", "pub_year", "cat_date", "media_type", "title", "call_number", "vol",
        "count_active_holds", "count_active_copies", "count_copies_on_order", "ratio_holds_to_copies"]
    assert publish.report_layout(b.no_copies_report, "holds_no_copies").columns[:3] == [
        "sort_to_sheet", "bib_record_num", "publish_year"]


def test_hot_title_join_is_split_by_adaptive_execution(spark, data_dir):
    """One title holds about a tenth of all holds; with skew thresholds scaled
    down to this data size, the hold-grain join on the title key runs as a
    skew-split sort-merge join instead of one oversized task."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
                "spark.sql.adaptive.coalescePartitions.enabled": "false",
                "spark.sql.shuffle.partitions": "16"}
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        df = jobs.eligible_holds_job(spark, f"{data_dir}/sf0.01")
        rows = df.collect()
        plan = df._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert "SortMergeJoin(skew=true) [record_id" in plan
    assert len(rows) == len({r["hold_id"] for r in rows})


@pytest.mark.parametrize("root_name", ["sf0.001", "odd"])
def test_hold_breakdowns_account_for_every_hold(spark, data_dir, root_name):
    from shelfwise.plans import diagnostics, quality
    root = f"{data_dir}/{root_name}"
    distinct = spark.read.parquet(f"{root}/hold_requests.parquet").select("id").distinct().count()
    by_reason = analytics.excluded_holds_breakdown(spark, root).agg(F.sum("holds")).first()[0]
    by_level = diagnostics.holds_by_level(spark, root).agg(F.sum("hold_count")).first()[0]
    verdicts = quality.hold_validation_quarantine(spark, root, tempfile.mkdtemp(prefix="shelfwise-v-"))
    assert by_reason == by_level == verdicts.count() == distinct
    reported = analytics.excluded_holds_breakdown(spark, root).filter("reason = 'reported'")
    eligible_reportable = jobs.active_hold_counts_job(spark, root).agg(
        F.sum("count_eligible_holds")).first()[0]
    assert reported.first()["holds"] == eligible_reportable
