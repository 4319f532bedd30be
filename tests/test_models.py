"""Planning models checked against brute force, held-out data and invariants."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfwise.plans import jobs, models
from shelfwise.plans.publish import bib_dimension
from shelfwise.sources.catalog import load_catalog

AS_OF = dt.date(2026, 1, 1)


def test_forecast_matches_least_squares(spark, sf_small):
    got = {r["record_id"]: r for r in models.hold_demand_forecast(spark, sf_small).collect()}
    holds = jobs.eligible_holds_job(spark, sf_small).select("record_id", "placed_gmt").collect()
    series = {}
    for r in holds:
        k = (AS_OF.year - r["placed_gmt"].year) * 12 + AS_OF.month - r["placed_gmt"].month
        if 1 <= k <= 6:
            series.setdefault(r["record_id"], [0] * 6)[6 - k] += 1
    assert set(series) == set(got)
    x = np.arange(-6, 0)
    for rid, y in series.items():
        slope, intercept = np.polyfit(x, y, 1)
        assert got[rid]["slope_per_month"] == pytest.approx(slope, abs=1e-9)
        assert got[rid]["forecast_next_month"] == pytest.approx(max(0.0, intercept), abs=1e-9)


def test_material_forecast_sums_target_trends(spark, sf_small):
    per_target = models.hold_demand_forecast(spark, sf_small).groupBy("bcode2").agg(
        F.sum("mean_per_month").alias("m"), F.sum("slope_per_month").alias("s"))
    per_material = models.hold_demand_forecast_by_material(spark, sf_small)
    got = {r["bcode2"]: r for r in per_material.collect()}
    for r in per_target.collect():
        assert got[r["bcode2"]]["mean_per_month"] == pytest.approx(r["m"])
        assert got[r["bcode2"]]["slope_per_month"] == pytest.approx(r["s"])


def test_forecast_backtest_reports_errors(spark, sf_small):
    row = models.forecast_backtest(spark, sf_small).first()
    series = {}
    for r in jobs.eligible_holds_job(spark, sf_small).select("record_id", "placed_gmt").collect():
        k = (AS_OF.year - r["placed_gmt"].year) * 12 + AS_OF.month - r["placed_gmt"].month
        if 1 <= k <= 7:
            series.setdefault(r["record_id"], [0] * 7)[7 - k] += 1
    trend = [max(0.0, np.polyval(np.polyfit(np.arange(-6, 0), y[:6], 1), 0)) for y in series.values()]
    actual = [y[6] for y in series.values()]
    assert any(sum(y[:6]) == 0 for y in series.values())
    assert row["targets"] == len(series)
    assert row["trend_mae"] == pytest.approx(np.mean(np.abs(np.subtract(trend, actual))))
    assert row["last_month_mae"] == pytest.approx(np.mean([abs(y[6] - y[5]) for y in series.values()]))


def held_out_accuracy(titles):
    """(accuracy, share of the largest department) on titles of authors unseen in training."""
    fold = F.pmod(F.xxhash64(F.coalesce("best_author", "best_title")), F.lit(5))
    test = titles.filter(fold == 0)
    model, _ = models.train_department_model(titles.filter(fold > 0))
    known = test.join(titles.filter(fold > 0).select("rule_department").distinct(), "rule_department", "left_semi")
    scored, n = model.transform(known), test.count()
    largest = test.groupBy("rule_department").count().agg(F.max("count")).first()[0]
    return scored.filter(F.col("label") == F.col("prediction")).count() / n, largest / n


def test_department_classifier_beats_majority_on_held_out_authors(spark):
    # Titles are made up: one word in each tells the department, the rest are noise.
    words = {"clc": "picture", "tee": "teen", "mag": "weekly", "pop": "thriller"}
    rows = [(i, f"t{i}", f"author {i // 3}", f"{w} word{i % 7} word{i % 11} word{i % 5}", d)
            for i in range(600) for d, w in [list(words.items())[(i * i) % 10 % 4]]]
    titles = spark.createDataFrame(rows, "bib_record_id long, best_title string, best_author string, "
                                         "text string, rule_department string")
    accuracy, majority = held_out_accuracy(titles)
    assert majority < 0.7 and accuracy > 0.95


def test_department_classifier_falls_back_to_majority_without_telling_words(spark, data_dir):
    feats = models.routing_features(bib_dimension(load_catalog(spark, f"{data_dir}/sf0.01")))
    accuracy, majority = held_out_accuracy(feats.filter(F.col("rule_department") != "other"))
    assert accuracy > majority - 0.03


def test_never_active_patrons_count_from_joining(spark, data_dir):
    cat = load_catalog(spark, f"{data_dir}/sf0.01")
    never = (cat.patron_records.filter("activity_gmt IS NULL")
             .select(F.col("record_id").alias("patron_record_id"), "created_gmt"))
    rows = models.patron_features(cat, AS_OF).join(never, "patron_record_id").collect()
    assert rows
    for r in rows:
        assert r["days_since_activity"] == (dt.datetime(2026, 1, 1) - r["created_gmt"]).days


def test_patron_segments_cover_every_patron_once(spark, sf_small):
    seg = models.patron_segments(spark, sf_small, k=4, seed=5)
    patrons = spark.read.parquet(f"{sf_small}/patron_records.parquet").count()
    assert seg.count() == patrons == seg.select("patron_record_id").distinct().count()
    assert {r[0] for r in seg.select("segment").distinct().collect()} <= set(range(4))
    again = models.patron_segments(spark, sf_small, k=4, seed=5)
    assert sorted(map(tuple, seg.select("patron_record_id", "segment").collect())) == \
        sorted(map(tuple, again.select("patron_record_id", "segment").collect()))


def test_transfer_plan_moves_idle_copies_once_to_short_branches(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    plan = models.copy_transfer_plan(spark, root).collect()
    assert len({r["item_record_id"] for r in plan}) == len(plan)
    assert all(r["from_branch"] != r["to_branch"] for r in plan)
    items = {r["record_id"]: r for r in spark.read.parquet(f"{root}/item_records.parquet").collect()}
    loaned = {r[0] for r in spark.read.parquet(f"{root}/checkouts.parquet")
              .select("item_record_id").collect()}
    for r in plan:
        item = items[r["item_record_id"]]
        assert item["item_status_code"] == "-" and r["item_record_id"] not in loaned
        assert item["bib_record_id"] == r["title_id"]
