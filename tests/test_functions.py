"""Scalar expressions on hand-picked boundary values."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shelfwise.functions import dates, numeric, text

AS_OF = dt.date(2026, 1, 1)
T = dt.datetime


def one(spark, value, schema, expr):
    return spark.createDataFrame([(value,)], f"v {schema}").select(expr(F.col("v"))).first()[0]


@pytest.mark.parametrize("ts, days", [
    (T(2025, 11, 2, 6), 58.75),          # borrows November's 30 days: 1 month 28.75 days
    (T(2025, 11, 1, 0), 60.0),           # exactly two months
    (T(2025, 10, 2, 6), 89.75),
    (T(2025, 10, 2, 12), 89.5),
    (T(2025, 12, 31, 23, 59, 59), 1 / 86400),
    (T(2026, 3, 5, 6), -64.25),          # the future is negative
    (T(2024, 12, 31), 361.0),            # 12 months + 1 day with 30-day months
])
def test_calendar_age(spark, ts, days):
    got = one(spark, ts, "timestamp_ntz", lambda c: dates.calendar_age_days(c, AS_OF))
    assert got == pytest.approx(days, abs=1e-9)


def test_calendar_age_borrows_month_of_ts(spark):
    # 2025-10-31 to 2026-01-01: 3 months, day remainder 1 - 31 = -30 borrows
    # October's 31 days: 2 months 1 day = 61 days.
    got = one(spark, T(2025, 10, 31), "timestamp_ntz", lambda c: dates.calendar_age_days(c, AS_OF))
    assert got == 61.0


@pytest.mark.parametrize("wanted, age", [
    (T(2025, 10, 2, 12), 90),           # 89.5 rounds half up
    (T(2025, 10, 2, 12, 0, 1), 89),
    (T(2025, 10, 3), 89),
    (T(2024, 1, 1), 731),               # two years of 365.25 days: 730.5 rounds up
    (T(2026, 1, 10), -9),
])
def test_hold_age_days(spark, wanted, age):
    got = one(spark, wanted, "timestamp_ntz", lambda c: dates.hold_age_days(c, AS_OF))
    assert got == age


def test_wanted_from_null_delay(spark):
    df = spark.createDataFrame([(T(2025, 1, 1, 10), None), (T(2025, 1, 1, 10), 30)],
                               "p timestamp_ntz, d int")
    got = [r[0] for r in df.select(dates.wanted_from(F.col("p"), F.col("d"))).collect()]
    assert got == [T(2025, 1, 1, 10), T(2025, 1, 31, 10)]


@pytest.mark.parametrize("holds, copies, shown", [(125, 40, 3.12), (127, 40, 3.17), (129, 40, 3.23),
                                                  (10, 4, 2.5), (1, 3, 0.33)])
def test_display_ratio(spark, holds, copies, shown):
    assert one(spark, holds / copies, "double", numeric.display_ratio) == shown


def test_holds_ratio_zero_copies(spark):
    df = spark.createDataFrame([(5, 0), (5, 2)], "h long, c long")
    got = [r[0] for r in df.select(numeric.holds_ratio(F.col("h"), F.col("c"))).collect()]
    assert got == [None, 2.5]


@pytest.mark.parametrize("raw, clean", [
    ("  |aFICTION |BSmith|2x  ", "FICTION Smith|2x"),
    ("|a641.5\n|bROO", "641.5\nROO"),
    ("Crème |zBrûlée", "Crème Brûlée"),
])
def test_strip_subfields(spark, raw, clean):
    assert one(spark, raw, "string", text.strip_subfields) == clean


@pytest.mark.parametrize("raw, digits", [("080442957x (pbk)", "080442957"), ("978-1-4", "978"),
                                         ("none", None), ("ISBN 123", "123")])
def test_first_digit_run(spark, raw, digits):
    assert one(spark, raw, "string", text.first_digit_run) == digits


def test_descending_text_key_orders_digit_strings(spark):
    values = ["12", "123", "9", "0999", "10"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.orderBy(text.descending_text_key(F.col("v"))).collect()]
    assert got == sorted(values, reverse=True)


def test_record_label_null(spark):
    df = spark.createDataFrame([("b", 12), ("b", None)], "t string, n int")
    got = [r[0] for r in df.select(text.record_label(F.col("t"), F.col("n"))).collect()]
    assert got == ["b12a", None]


def test_first_aged_day(spark):
    """The first of all dates on which the age suffices, found without trying them."""
    start = F.lit("2023-12-25").cast("timestamp_ntz")
    minutes = F.element_at(F.array(*[F.lit(m) for m in (0, 719, 720, 721, 1439)]), (F.col("id") % 5 + 1).cast("int"))
    wanted = spark.range(5 * 140).select(F.timestamp_add(
        "MINUTE", minutes, F.timestamp_add("DAY", F.floor(F.col("id") / 5).cast("int"), start)).alias("wanted"))
    day = F.date_add(F.col("wanted").cast("date"), F.col("k"))
    aged = dates._rounded_age_days(day.cast("timestamp_ntz"), F.col("wanted")) >= 90
    tried = (wanted.select("wanted", F.explode(F.sequence(F.lit(80), F.lit(100))).alias("k")).filter(aged)
             .groupBy("wanted").agg(F.min(day).alias("day")))
    found = wanted.select("wanted", dates.aged_from(F.col("wanted"), 90).alias("day"))
    assert "lambda" not in found._jdf.queryExecution().analyzed().toString()
    assert sorted(found.collect()) == sorted(tried.collect())
