"""Planning models built from the catalog: demand forecast, department
classifier, patron segments and copy transfers.

All are Spark jobs: features come from grouped aggregations over whole
tables, and the learners are Spark ML estimators that train on executors.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import (HashingTF, IndexToString, RegexTokenizer,
                                StandardScaler, StringIndexer, VectorAssembler)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.functions.dates import as_of_timestamp, younger_than
from shelfwise.operators import demand
from shelfwise.operators.routing import department
from shelfwise.plans.publish import bib_dimension
from shelfwise.plans.reports import ReportBuilder, applicable_limit
from shelfwise.rules import DEFAULT_AS_OF, DEFAULT_RULES, Rules, as_date
from shelfwise.session import written
from shelfwise.sources.catalog import load_catalog


# Demand forecast ---------------------------------------------------------

def monthly_trend(counts: DataFrame, keys: list[str], months: int) -> DataFrame:
    """Least-squares line through monthly counts y at x = -months..-1 (months
    without holds are 0), evaluated at x = 0 for the next month, floored at 0."""
    x_mean = -(months + 1) / 2.0
    sxx = months * (months * months - 1) / 12.0
    agg = counts.groupBy(*keys).agg(F.sum("y").alias("_sy"),
                                    F.sum(F.col("x") * F.col("y")).alias("_sxy"))
    slope = (F.col("_sxy") - F.lit(x_mean) * F.col("_sy")) / F.lit(sxx)
    mean = F.col("_sy") / F.lit(float(months))
    return agg.select(*keys, mean.alias("mean_per_month"), slope.alias("slope_per_month"),
                      F.greatest(F.lit(0.0), mean - F.lit(x_mean) * slope).alias("forecast_next_month"))


def monthly_counts(holds: DataFrame, keys: list[str], as_of: dt.date, months: int,
                   skip: int = 0) -> DataFrame:
    """Eligible holds per key and calendar month for the ``months`` complete
    months before the report month (shifted back ``skip`` months), x = -k."""
    month0 = F.lit(dt.date(as_of.year, as_of.month, 1))
    k = F.months_between(month0, F.trunc("placed_gmt", "month")).cast("int") - F.lit(skip)
    return (holds.withColumn("_k", k).filter((F.col("_k") >= 1) & (F.col("_k") <= months))
            .groupBy(*keys, (-F.col("_k")).alias("x")).agg(F.count(F.lit(1)).alias("y")))


def _placements(cat) -> DataFrame:
    return demand.open_holds(cat, ("id", "record_id", "placed_gmt"))


def hold_demand_forecast(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF,
                         months: int = 6) -> DataFrame:
    """Next month's eligible holds per title or volume, from the linear trend
    of the last ``months`` complete months."""
    as_of = as_date(as_of)
    cat = load_catalog(spark, root)
    trend = monthly_trend(monthly_counts(_placements(cat), ["record_id"], as_of, months),
                          ["record_id"], months)
    return demand.on_eligible_targets(cat, trend, ("bcode2",)).select(
        "record_id", "bcode2", "mean_per_month", "slope_per_month", "forecast_next_month")


def hold_demand_forecast_by_material(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF,
                                     months: int = 6) -> DataFrame:
    """Next month's eligible holds per material code (NULL: titles without a
    code or bib row), from the trend of the material's monthly totals."""
    as_of = as_date(as_of)
    cat = load_catalog(spark, root)
    per_record = monthly_counts(_placements(cat), ["record_id"], as_of, months)
    counts = demand.on_eligible_targets(cat, per_record, ("bcode2",)).select("bcode2", "x", "y")
    return monthly_trend(counts, ["bcode2"], months)


def forecast_backtest(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF,
                      months: int = 6) -> DataFrame:
    """Mean absolute error of the trend forecast and of repeating the last
    month, predicting the last complete month from the months before it.

    Every target with a hold in any of these months counts; one without
    earlier holds is forecast 0."""
    as_of = as_date(as_of)
    cat = load_catalog(spark, root)
    holds = _placements(cat)
    fitted = monthly_trend(monthly_counts(holds, ["record_id"], as_of, months, skip=1),
                           ["record_id"], months)
    actual = (monthly_counts(holds, ["record_id"], as_of, 1)
              .select("record_id", F.col("y").alias("actual")))
    last = (monthly_counts(holds, ["record_id"], as_of, 1, skip=1)
            .select("record_id", F.col("y").alias("last_month")))
    joined = (fitted.join(actual, "record_id", "full_outer").join(last, "record_id", "left")
              .fillna(0, ["forecast_next_month", "actual", "last_month"]))
    return demand.on_eligible_targets(cat, joined).agg(
        F.avg(F.abs(F.col("forecast_next_month") - F.col("actual"))).alias("trend_mae"),
        F.avg(F.abs(F.col("last_month") - F.col("actual"))).alias("last_month_mae"),
        F.count(F.lit(1)).alias("targets"))


# Department classifier ---------------------------------------------------

def routing_features(dim: DataFrame) -> DataFrame:
    """Words of a title's name, author and call number, and the department the rules give it.

    The locations, material and item type that the rules read are no features:
    a row that no rule matches has none of their values, so a model of them
    would only repeat the rules.
    """
    text = F.lower(F.concat_ws(" ", "best_title_norm", "best_author", "preferred_call_number"))
    return dim.select("bib_record_id", "best_title", "best_author", text.alias("text"),
                      department(F.col("abbv_bib_locations"), F.col("bcode2"),
                                 F.col("first_item_itype"), F.col("preferred_call_number"))
                      .alias("rule_department"))


def department_pipeline() -> Pipeline:
    return Pipeline(stages=[
        StringIndexer(inputCol="rule_department", outputCol="label"),
        RegexTokenizer(inputCol="text", outputCol="words", pattern=r"[^0-9a-z]+"),
        HashingTF(inputCol="words", outputCol="features", numFeatures=1 << 14),
        # Most words say nothing about a department; the penalty drops them.
        LogisticRegression(maxIter=60, regParam=0.03, elasticNetParam=0.9, family="multinomial"),
    ])


def train_department_model(labelled: DataFrame):
    """Fit the department pipeline; returns the model and its label names."""
    model = department_pipeline().fit(labelled)
    labels = model.stages[0].labels
    return model, labels


def department_classifier(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF,
                          rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Suggest a department for each no-copies row the rules leave in 'other'.

    A multinomial logistic regression is trained on every title the rules do
    route (words of title, author and call number), then applied to the no-copies rows routed to 'other'.
    """
    cat = load_catalog(spark, root)
    feats = routing_features(bib_dimension(cat, rules))
    labelled = feats.filter(F.col("rule_department") != rules.fallback_department)
    model, labels = train_department_model(labelled)
    others = (ReportBuilder(cat, as_date(as_of), rules).no_copies_report
              .filter(F.col("sort_to_sheet") == rules.fallback_department)
              .select("record_id", F.col("bib_record_id")))
    scored = model.transform(feats.join(others, "bib_record_id", "inner"))
    to_name = IndexToString(inputCol="prediction", outputCol="suggested_department", labels=labels)
    return (to_name.transform(scored)
            .select("record_id", "bib_record_id", "best_title", "suggested_department",
                    F.array_max(vector_to_array("probability")).alias("confidence")))


# Patron segments ---------------------------------------------------------

PATRON_FEATURES = ("holds", "aged_holds", "targets", "loans", "overdue_loans", "renewals",
                   "owed", "days_since_activity")


def patron_features(cat, as_of: dt.date, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One row per patron with hold and loan behaviour on the report date."""
    holds = demand.with_hold_age(demand.eligible_holds(cat), as_of, rules)
    per_holds = holds.groupBy("patron_record_id").agg(
        F.count(F.lit(1)).alias("holds"), F.count_if("is_aged").alias("aged_holds"),
        F.count_distinct("record_id").alias("targets"))
    overdue = ~younger_than(F.col("due_gmt"), as_of, rules.active_age_limit_days)
    per_loans = cat.checkouts.groupBy("patron_record_id").agg(
        F.count(F.lit(1)).alias("loans"),
        F.count_if(F.coalesce(overdue, F.lit(False))).alias("overdue_loans"),
        F.avg("renewal_count").alias("renewals"))
    end = as_of_timestamp(as_of)
    patrons = cat.patron_records.select(
        F.col("record_id").alias("patron_record_id"),
        F.col("owed_amt").cast("double").alias("owed"),
        # A patron who was never active has been inactive since they joined.
        (F.timestamp_diff("DAY", F.coalesce("activity_gmt", "created_gmt"), end)).cast("double")
        .alias("days_since_activity"))
    return (patrons.join(per_holds, "patron_record_id", "left")
            .join(per_loans, "patron_record_id", "left")
            .fillna(0, list(PATRON_FEATURES)))


def patron_segments(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, k: int = 5,
                    seed: int = 11) -> DataFrame:
    """Cluster patrons into ``k`` segments with k-means on standardised features."""
    feats = patron_features(load_catalog(spark, root), as_date(as_of))
    model = Pipeline(stages=[
        VectorAssembler(inputCols=list(PATRON_FEATURES), outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(k=k, seed=seed, featuresCol="features", predictionCol="segment"),
    ]).fit(feats)
    return model.transform(feats).select("patron_record_id", "segment", *PATRON_FEATURES)


# Copy transfers ----------------------------------------------------------

def copy_transfer_plan(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF,
                       rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Moves of idle copies of over-limit titles to the branches whose pickup
    queues exceed the limit.

    Per (title, branch): demand is the counted holds picked up there, supply
    the copies shelved there that are available ('-') and not on loan. A
    branch needs ceil(holds / limit) - supply more copies; a branch whose
    idle copies exceed ceil(holds / limit) can give the rest. Donor copies
    and needed slots are ranked per title and matched rank to rank. Slots
    per title are at most its donor copies, so the ranking windows are
    bounded by a title's copies, not by its holds.
    """
    as_of = as_date(as_of)
    cat = load_catalog(spark, root)
    b = ReportBuilder(cat, as_of, rules)
    over = written(spark, b.ratio_breaches.filter(F.col("record_type_code") == "b")
            .select(F.col("record_id").alias("title_id"), "bcode2",
                    applicable_limit(F.col("record_type_code"), F.col("bcode2"), rules)
                    .alias("limit")), "over_limit")
    branch_of = (cat.library_locations.filter(F.col("branch_code_num").isNotNull())
                 .select(F.col("code").alias("location_code"), F.col("branch_code_num").alias("branch")))
    counted = F.coalesce(F.col("ptype_code").isin(*rules.counted_ptypes), F.lit(False))
    wanted = (demand.eligible_holds(cat).filter(counted)
              .filter(F.col("record_type_code") == "b")
              .join(over.select("title_id"), "title_id", "left_semi")
              .join(branch_of.withColumnRenamed("location_code", "pickup_location_code"),
                    "pickup_location_code", "inner")
              .groupBy("title_id", "branch").agg(F.count(F.lit(1)).alias("holds")))
    on_loan = cat.checkouts.select(F.col("item_record_id").alias("record_id")).distinct()
    idle = (cat.item_records.filter(F.col("item_status_code") == "-")
            .join(on_loan, "record_id", "left_anti")
            .join(over.select(F.col("title_id").alias("bib_record_id")), "bib_record_id", "left_semi")
            .join(branch_of, "location_code", "inner")
            .select(F.col("record_id").alias("item_record_id"),
                    F.col("bib_record_id").alias("title_id"), "branch"))
    shelf = idle.groupBy("title_id", "branch").agg(F.count(F.lit(1)).alias("idle"))
    balance = written(spark, wanted.join(shelf, ["title_id", "branch"], "full_outer")
               .fillna(0, ["holds", "idle"]).join(over, "title_id", "inner")
               .withColumn("keep", F.ceil(F.col("holds") / F.col("limit")).cast("long"))
               .withColumn("spare", F.greatest(F.lit(0), F.col("idle") - F.col("keep")))
               .withColumn("short", F.greatest(F.lit(0), F.col("keep") - F.col("idle"))), "branch_balance")
    spare_total = balance.groupBy("title_id").agg(F.sum("spare").alias("spare_total"))
    title_rank = lambda *order: F.row_number().over(Window.partitionBy("title_id").orderBy(*order))
    donors = (idle.join(balance.select("title_id", "branch", "spare"), ["title_id", "branch"])
              .withColumn("_n", F.row_number().over(
                  Window.partitionBy("title_id", "branch").orderBy("item_record_id")))
              .filter(F.col("_n") <= F.col("spare"))
              .withColumn("rank", title_rank("branch", "item_record_id"))
              .select("title_id", "rank", "item_record_id", F.col("branch").alias("from_branch")))
    slots = (balance.filter(F.col("short") > 0).join(spare_total, "title_id")
             .withColumn("slot", F.explode(F.sequence(
                 F.lit(1), F.least(F.col("short"), F.col("spare_total")).cast("int"))))
             .withColumn("rank", title_rank(F.desc("short"), "branch", "slot"))
             .select("title_id", "rank", F.col("branch").alias("to_branch")))
    return (donors.join(slots, ["title_id", "rank"], "inner")
            .select("item_record_id", "title_id", "from_branch", "to_branch"))
