"""How long a new hold will wait, learned from how long earlier holds really waited.

A hold that is still open, was cancelled or lapsed has waited at least so
long. The model takes such waits as censored; leaving them out would make
every estimate too short.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import AFTSurvivalRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.functions.dates import US_PER_DAY, as_of_timestamp, wanted_from
from shelfwise.operators import demand
from shelfwise.plans.fulfilment import placed_holds
from shelfwise.plans.reports import ReportBuilder
from shelfwise.rules import DEFAULT_AS_OF, DEFAULT_RULES, Rules, as_date
from shelfwise.session import written
from shelfwise.sources.catalog import load_catalog

SHORTEST_WAIT = 1 / 24  # days; the model needs waits above zero
TARGET_FACTS = ("bcode2", "record_type_code", "count_active_copies")


def known_waits(holds: DataFrame, as_of: dt.date) -> DataFrame:
    """(record_id, since, until, days, is_filled): each hold's wait as known at the start of ``as_of``.

    ``until`` is NULL while a hold is open. Holds that patrons want later, or
    that closed before they were wanted, have no wait and are left out.
    """
    now = as_of_timestamp(as_of)
    since = wanted_from(F.col("placed_gmt"), F.col("delay_days"))
    until = F.when(F.col("closed_gmt") <= now, F.col("closed_gmt"))
    days = F.timestamp_diff("MICROSECOND", since, F.coalesce(until, now)) / float(US_PER_DAY)
    is_filled = F.coalesce(until.isNotNull() & (F.col("close_code") == "f"), F.lit(False))
    return (holds.select("record_id", since.alias("since"), until.alias("until"), days.alias("days"),
                         is_filled.alias("is_filled"))
            .filter("days >= 0"))


def queues_by_day(waits: DataFrame) -> DataFrame:
    """(record_id, day, holds_ahead): holds that were waiting before each day on which a queue changed.

    Holds are summed per record and day first, so the running total of a
    popular title reads one row a day and not one a hold.
    """
    changes = F.array(F.struct(F.col("since").cast("date").alias("day"), F.lit(1).alias("change")),
                      F.struct(F.col("until").cast("date").alias("day"), F.lit(-1).alias("change")))
    earlier = Window.partitionBy("record_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    return (waits.select("record_id", F.inline(changes)).filter("day IS NOT NULL")
            .groupBy("record_id", "day").agg(F.sum("change").alias("change"))
            .select("record_id", "day", F.coalesce(F.sum("change").over(earlier), F.lit(0)).alias("holds_ahead")))


def with_queue(waits: DataFrame, facts: DataFrame) -> DataFrame:
    """Waits with the queue that each hold joined and the facts of its title or volume."""
    queues = queues_by_day(waits).join(facts, "record_id")
    return waits.withColumn("day", F.col("since").cast("date")).join(queues, ["record_id", "day"])


def _inputs(rows: DataFrame) -> DataFrame:
    return (rows.withColumn("_material", F.coalesce("bcode2", F.lit("none")))
            .withColumn("_ahead", F.log1p("holds_ahead"))
            .withColumn("_copies", F.log1p("count_active_copies"))
            .withColumn("_volume", F.coalesce(F.col("record_type_code") == "j", F.lit(False)).cast("double")))


def train(waits: DataFrame) -> PipelineModel | None:
    """A Weibull model of waits by material, queue, copies and level; None if no hold was filled yet."""
    rows = (_inputs(waits).withColumn("_label", F.greatest("days", F.lit(SHORTEST_WAIT)))
            .withColumn("_ended", F.col("is_filled").cast("double")))
    if rows.filter("is_filled").isEmpty():
        return None
    return Pipeline(stages=[
        StringIndexer(inputCol="_material", outputCol="_code", handleInvalid="keep"),
        OneHotEncoder(inputCols=["_code"], outputCols=["_kind"]),
        VectorAssembler(inputCols=["_kind", "_ahead", "_copies", "_volume"], outputCol="_features"),
        AFTSurvivalRegression(featuresCol="_features", labelCol="_label", censorCol="_ended",
                              quantileProbabilities=[0.5, 0.9], quantilesCol="_quantiles"),
    ]).fit(rows)


def estimate(model: PipelineModel | None, rows: DataFrame) -> DataFrame:
    """``rows`` with the days after which half, and nine in ten, of such holds are filled."""
    if model is None:
        none = F.lit(None).cast("double")
        return rows.withColumn("expected_wait_days", none).withColumn("late_wait_days", none)
    days = vector_to_array("_quantiles")
    return (model.transform(_inputs(rows)).withColumn("expected_wait_days", days[0])
            .withColumn("late_wait_days", days[1])
            .select(*rows.columns, "expected_wait_days", "late_wait_days"))


def target_facts(b: ReportBuilder) -> DataFrame:
    """TARGET_FACTS of every title and volume."""
    return (demand.target_records(b.cat).join(b.active_copy_counts, "record_id", "left")
            .fillna(0, ["count_active_copies"]).select("record_id", *TARGET_FACTS))


def hold_fill_time_model(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF,
                         rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Days that a new hold on each held title or volume will wait before it is filled.

    ``expected_wait_days`` is the median and ``late_wait_days`` the time by
    which nine in ten such holds are filled. ``holds_ahead`` counts all holds
    that wait on the report date. Without an active copy there is no estimate,
    as the wait depends on orders then.
    """
    as_of = as_date(as_of)
    facts = written(spark, target_facts(ReportBuilder(load_catalog(spark, root), as_of, rules)), "target_facts")
    waits = written(spark, known_waits(placed_holds(spark, root), as_of), "hold_waits")
    model = train(written(spark, with_queue(waits, facts), "wait_model_rows"))
    held = (waits.filter("until IS NULL").groupBy("record_id").agg(F.count(F.lit(1)).alias("holds_ahead"))
            .join(facts, "record_id"))
    has_copy = F.col("count_active_copies") > 0
    return estimate(model, held).select(
        "record_id", "bcode2", "holds_ahead", "count_active_copies",
        *[F.when(has_copy, F.col(c)).alias(c) for c in ("expected_wait_days", "late_wait_days")])


def wait_errors(holds: DataFrame, facts: DataFrame, as_of: dt.date, horizon: int) -> DataFrame:
    """Errors of the model and of the plain median on holds that neither has seen; see hold_wait_backtest."""
    spark = holds.sparkSession
    start = as_of - dt.timedelta(days=2 * horizon)
    seen = written(spark, with_queue(known_waits(holds, start), facts), "wait_backtest_rows")
    medians = (seen.filter("is_filled").groupBy("bcode2")
               .agg(F.percentile_approx("days", 0.5).alias("median_days")))
    newer = (F.col("since") >= as_of_timestamp(start)) & (
        F.col("since") < as_of_timestamp(start + dt.timedelta(days=horizon)))
    asked = (with_queue(known_waits(holds, as_of), facts).filter(newer)
             .filter(F.col("is_filled") | (F.col("days") >= horizon)))
    medians = medians.withColumnRenamed("bcode2", "_bcode2")
    scored = estimate(train(seen), asked).join(medians, F.col("bcode2").eqNullSafe(F.col("_bcode2")))
    upto = lambda c: F.least(F.col(c), F.lit(float(horizon)))
    return scored.groupBy("bcode2").agg(
        F.count(F.lit(1)).alias("holds"),
        F.avg(F.abs(upto("expected_wait_days") - upto("days"))).alias("model_error_days"),
        F.avg(F.abs(upto("median_days") - upto("days"))).alias("median_error_days"))


def hold_wait_backtest(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, horizon: int = 90,
                       rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Mean error of the wait estimates per material, against quoting the median of filled holds.

    Both learn from what was known 2 * ``horizon`` days before the report date
    and are asked about the holds of the ``horizon`` days after that. Waits and
    estimates beyond ``horizon`` days count as that long, so holds that are
    still open take part too. Holds cancelled or lapsed earlier tell nothing.
    """
    as_of = as_date(as_of)
    facts = written(spark, target_facts(ReportBuilder(load_catalog(spark, root), as_of, rules)), "target_facts")
    holds = written(spark, placed_holds(spark, root), "placed_holds")
    return wait_errors(holds, facts, as_of, horizon)
