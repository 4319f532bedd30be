"""Wait estimates learn from closed and open holds."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from shelfwise.plans import waits

AS_OF = dt.date(2026, 1, 1)
HOLD = ("record_id long, placed_gmt timestamp_ntz, delay_days int, closed_gmt timestamp_ntz, close_code string")
FACTS = "record_id long, bcode2 string, record_type_code string, count_active_copies long"


def made_up_holds(spark, n=3000):
    """Holds made up for the test: titles with one copy wait about 60 days, those with ten about 6."""
    draw = random.Random(4)
    rows = []
    for i in range(n):
        placed = dt.datetime(2025, 1, 1) + dt.timedelta(days=draw.uniform(0, 364))
        closed = placed + dt.timedelta(days=draw.weibullvariate(6 if i % 2 else 60, 3))
        is_open = closed >= dt.datetime(2026, 1, 1)
        rows.append((i, placed, None, None if is_open else closed, None if is_open else "f"))
    facts = [(i, "a" if i % 3 else None, "b", 10 if i % 2 else 1) for i in range(n)]
    return spark.createDataFrame(rows, HOLD), spark.createDataFrame(facts, FACTS)


def test_model_beats_the_median_on_newer_holds(spark):
    holds, facts = made_up_holds(spark)
    found = waits.wait_errors(holds, facts, AS_OF, 90).collect()
    assert {r["bcode2"] for r in found} == {"a", None}
    assert all(r["model_error_days"] < 0.6 * r["median_error_days"] for r in found)


def test_open_holds_lengthen_the_estimate(spark):
    holds, facts = made_up_holds(spark)
    # Half of the long waits are cut short by a cancellation after 30 days.
    cut = F.col("placed_gmt") + F.expr("INTERVAL 30 DAYS")
    is_cut = (F.col("record_id") % 4 == 0) & (F.coalesce("closed_gmt", F.lit(dt.datetime(2026, 1, 1))) > cut)
    holds = (holds.withColumn("close_code", F.when(is_cut, "c").otherwise(F.col("close_code")))
             .withColumn("closed_gmt", F.when(is_cut, cut).otherwise(F.col("closed_gmt"))))
    model = waits.train(waits.with_queue(waits.known_waits(holds, AS_OF), facts))
    asked = facts.limit(2).withColumn("holds_ahead", F.lit(0))
    days = {r["count_active_copies"]: r for r in waits.estimate(model, asked).collect()}
    assert days[1]["expected_wait_days"] == pytest.approx(60 * 0.693 ** (1 / 3), rel=0.1)
    assert days[10]["expected_wait_days"] == pytest.approx(6 * 0.693 ** (1 / 3), rel=0.1)
    assert days[1]["late_wait_days"] > days[1]["expected_wait_days"]


def test_no_estimate_without_copies_or_without_filled_holds(spark, sf_small):
    rows = waits.hold_fill_time_model(spark, sf_small).collect()
    assert rows and all((r["expected_wait_days"] is None) == (r["count_active_copies"] == 0) for r in rows)
    holds, facts = made_up_holds(spark, 20)
    unfilled = waits.known_waits(holds.withColumn("close_code", F.lit("x")), AS_OF)
    assert waits.train(waits.with_queue(unfilled, facts)) is None
    assert waits.estimate(None, facts).filter("expected_wait_days IS NOT NULL").isEmpty()
