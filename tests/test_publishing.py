"""A date is published as a whole; failures and reruns at the edges; plans of hot titles."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from shelfwise.operators import details
from shelfwise.plans import analytics, history, models, publish
from shelfwise.sources import jdbc, sinks
from shelfwise.sources.catalog import load_catalog

AS_OF = dt.date(2026, 1, 1)


def changed_tables(spark, root, **tables):
    """A folder with the tables of ``root``, some replaced."""
    folder = tempfile.mkdtemp(prefix="shelfwise-changed-")
    for name in os.listdir(root):
        if name.removesuffix(".parquet") not in tables:
            os.symlink(f"{root}/{name}", f"{folder}/{name}")
    for name, df in tables.items():
        df.write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.fixture(scope="module")
def doubly_named(spark, data_dir):
    """Tables where every material code has a second name."""
    kinds = spark.read.parquet(f"{data_dir}/sf0.001/material_types.parquet")
    return changed_tables(spark, f"{data_dir}/sf0.001", material_types=kinds.unionByName(
        kinds.withColumn("name", F.concat("name", F.lit(" 2")))))


def published(spark, root):
    return {name: sorted(map(str, sinks.read_report(spark, root, name, AS_OF).collect()))
            for name, _ in publish.PUBLISHERS}


def stop_at(monkeypatch, number):
    """Make the run fail when it comes to a report."""
    def fail(*args):
        raise RuntimeError("stopped")
    steps = list(publish.PUBLISHERS)
    steps[number] = (steps[number][0], fail)
    monkeypatch.setattr(publish, "PUBLISHERS", tuple(steps))


def test_failure_in_the_last_report_leaves_the_date_and_resume_equals_a_whole_run(
        spark, sf_small, out_dir, monkeypatch):
    publish.daily_report_run(spark, sf_small, out_dir)
    before = published(spark, out_dir)
    holds = spark.read.parquet(f"{sf_small}/hold_requests.parquet")
    fewer = changed_tables(spark, sf_small, hold_requests=holds.filter("id % 3 > 0"))
    with monkeypatch.context() as m:
        stop_at(m, 2)
        with pytest.raises(RuntimeError):
            publish.daily_report_run(spark, fewer, out_dir)
    assert published(spark, out_dir) == before
    publish.resume_report_run(spark, fewer, out_dir)
    whole = tempfile.mkdtemp(prefix="shelfwise-whole-")
    publish.daily_report_run(spark, fewer, whole)
    assert published(spark, out_dir) == published(spark, whole) != before


def test_resume_finishes_an_interrupted_replacement(spark, sf_small, out_dir, monkeypatch):
    publish.daily_report_run(spark, sf_small, out_dir)
    expected = published(spark, out_dir)
    moves = []

    def stop_later(fs, source, target, move=sinks._move):
        moves.append(target)
        if len(moves) == 3:
            raise RuntimeError("stopped")
        move(fs, source, target)

    with monkeypatch.context() as m:
        m.setattr(sinks, "_move", stop_later)
        with pytest.raises(RuntimeError):
            publish.daily_report_run(spark, sf_small, out_dir)
    publish.resume_report_run(spark, sf_small, out_dir)
    assert published(spark, out_dir) == expected


def test_two_names_of_a_material_fail_a_count_too(spark, doubly_named):
    with pytest.raises(Exception, match="two names"):
        details.material_type_map(load_catalog(spark, doubly_named)).count()


def test_history_rerun_without_rows_clears_the_date(spark, out_dir):
    path = f"{out_dir}/history"
    rows = spark.createDataFrame([(1, "no-copies"), (2, None)], "record_id long, report string")
    for day in (1, 2):
        history.merge_report_history(path, rows, dt.date(2026, 1, day))
    history.merge_report_history(path, rows.limit(0), dt.date(2026, 1, 1))
    assert [tuple(r) for r in history.read_report_history(spark, path).collect()] == [
        (dt.date(2026, 1, 2), 1, "no-copies")]


def test_extract_of_an_empty_relation(spark, sf_small, out_dir):
    empty = changed_tables(spark, sf_small, hold_requests=spark.read.parquet(
        f"{sf_small}/hold_requests.parquet").limit(0))
    assert publish.jdbc_parallel_extract(spark, empty, out_dir).count() == 0
    assert jdbc.range_predicates("id", None, None, 8) == ["1 = 1"]


@pytest.mark.parametrize("job", [
    analytics.heavy_hitter_titles, analytics.approx_distinct_patrons_per_title,
    analytics.weekly_hold_trend, analytics.duplicate_patron_holds, models.hold_demand_forecast])
def test_holds_are_aggregated_before_any_join(spark, sf_small, job):
    plan = job(spark, sf_small)._jdf.queryExecution().optimizedPlan().toString().split("\n")
    depth = lambda line: len(line) - len(line.lstrip(" :+-"))
    scans = [i for i, line in enumerate(plan) if "Relation" in line and "is_frozen" in line]
    assert scans
    for scan in scans:
        above, level = [], depth(plan[scan])
        for line in reversed(plan[:scan]):
            if depth(line) < level:
                above.append(line)
                level = depth(line)
        names = [line.lstrip(" :+-").split()[0] for line in above]
        # From the scan up: one row per hold, then counts per record, then the lookup.
        assert names.index("Join") > [i for i, n in enumerate(names) if n == "Aggregate"][1]


def rows_below(spark, root):
    """What the finished datasets below a folder hold."""
    found = {}
    for folder, _, files in os.walk(root):
        if "_SUCCESS" in files and "/_staged/" not in folder:
            found[folder] = sorted(map(str, spark.read.parquet(folder).collect()))
    return found


def test_merge_rewrites_only_the_parts_it_touches(spark, sf_small, out_dir):
    holds = spark.read.parquet(f"{sf_small}/hold_requests.parquet").dropDuplicates(["id"])
    low, high = holds.agg(F.min("id"), F.max("id")).first()
    size = (high - low) // 5 + 1
    history.merge_holds(spark, out_dir, holds.filter(F.col("id") < high), part_ids=size)
    change = holds.filter(F.col("id") == high).withColumn("note", F.lit("moved"))
    history.merge_holds(spark, out_dir, change.unionByName(change), part_ids=size)
    assert [len(sinks.subfolders(spark, v)) for v in sinks.subfolders(spark, out_dir)][1] == 1
    merged = history.read_merged_holds(spark, out_dir)
    expected = holds.filter(F.col("id") < high).unionByName(change).select(merged.columns)
    assert sorted(map(str, merged.collect())) == sorted(map(str, expected.collect()))
    # A merge that stopped before its end has no mark of success and doesn't count.
    os.remove(f"{sinks.subfolders(spark, out_dir)[1].removeprefix('file:')}/_SUCCESS")
    assert history.read_merged_holds(spark, out_dir).filter("note = 'moved'").isEmpty()
