"""Learned models, trained and applied with Spark MLlib on features Spark computes from the fact.

* Final room-night forecast per future stay date from the booking curve.  A training example is
  (stay date, lead L): the nights on the books L days before the date, L itself and the
  calendar position, labelled with the date's final room nights.  Stay dates of completed
  years give one example per lead point; a future date is scored at its current lead.
* Cancellation risk of active reservations from lead time, market, agent, room type, stay
  length and party size, by logistic regression on reservations whose outcome is known.

Both feature tables are built with aggregations and windows over the nights (one row per
stay date or per reservation), so training data grows with the calendar and the bookings,
and the estimators are the distributed MLlib ones.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressor
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylens.functions.columns import utc_date
from staylens.params import ReportParams

LEAD_POINTS = [0, 1, 2, 3, 5, 7, 10, 14, 21, 30, 45, 60, 90, 120, 150, 180, 240, 300, 365]
CURVE_FEATURES = ["lead_days", "otb_rn", "day_of_week", "stay_month"]


def booking_curve(otb: DataFrame, first: date, last: date, leads: list[int] = LEAD_POINTS) -> DataFrame:
    """(stay_date, lead_days, otb_rn, final_rn) for stay dates in [first, last] and each lead
    point: nights of the date sold at least lead_days before it.  Each night is counted once
    in the bucket of the largest lead point it reaches; the curve is a running sum."""
    points = sorted(leads, reverse=True)
    lead = F.datediff("stay_date", "sale_date")
    bucket = None
    for d in points:
        bucket = F.when(lead >= d, F.lit(d)) if bucket is None else bucket.when(lead >= d, F.lit(d))
    rows = otb.filter((F.col("stay_date") >= F.lit(first)) & (F.col("stay_date") <= F.lit(last)))
    per_bucket = rows.groupBy("stay_date", bucket.alias("lead_days")).agg(F.count(F.lit(1)).alias("n"))
    finals = rows.groupBy("stay_date").agg(F.count(F.lit(1)).alias("final_rn"))
    grid = finals.select("stay_date", "final_rn", F.explode(F.array(*[F.lit(d) for d in points])).alias("lead_days"))
    dense = grid.join(per_bucket.filter(F.col("lead_days").isNotNull()), ["stay_date", "lead_days"], "left")
    running = Window.partitionBy("stay_date").orderBy(F.desc("lead_days")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return dense.select(
        "stay_date",
        F.col("lead_days").cast("int").alias("lead_days"),
        F.sum(F.coalesce(F.col("n"), F.lit(0))).over(running).cast("double").alias("otb_rn"),
        F.col("final_rn").cast("double").alias("final_rn"),
    )


def with_calendar(df: DataFrame) -> DataFrame:
    """Add day of week and month as model features."""
    return df.withColumn("day_of_week", F.dayofweek("stay_date").cast("double")).withColumn(
        "stay_month", F.month("stay_date").cast("double")
    )


def books_at(otb: DataFrame, as_of: date, first: date, last: date) -> DataFrame:
    """Nights on the books at ``as_of`` per stay date in [first, last], with the lead in days."""
    rows = otb.filter((F.col("stay_date") >= F.lit(first)) & (F.col("stay_date") <= F.lit(last)))
    per_day = rows.groupBy("stay_date").agg(
        F.count(F.when(F.col("sale_date") <= F.lit(as_of), 1)).cast("double").alias("otb_rn"),
        F.count(F.lit(1)).cast("double").alias("final_rn"),
    )
    days = otb.sparkSession.range((last - first).days + 1).select(F.date_add(F.lit(first), F.col("id").cast("int")).alias("stay_date"))
    out = days.join(per_day, "stay_date", "left").na.fill(0.0, ["otb_rn", "final_rn"])
    return out.withColumn("lead_days", F.datediff("stay_date", F.lit(as_of)))


def train_curve_model(curve: DataFrame, seed: int = 7) -> PipelineModel:
    """Fit the final-room-night model on booking-curve examples."""
    assembler = VectorAssembler(inputCols=CURVE_FEATURES, outputCol="features")
    # A forest grows all its trees in the same passes over the data (one per depth level), so
    # it trains in far fewer Spark jobs than boosting, at similar held-out error here.
    forest = RandomForestRegressor(featuresCol="features", labelCol="final_rn", numTrees=40, maxDepth=8, seed=seed)
    return Pipeline(stages=[assembler, forest]).fit(with_calendar(curve))


def final_rn_forecast(otb: DataFrame, p: ReportParams, train_years: list[int] | None = None) -> DataFrame:
    """``otb``: active nights of the training years and of Y0 (no sale cut)."""
    years = train_years or [p.year(k) for k in range(1, p.n_years)]
    curve = booking_curve(otb, date(min(years), 1, 1), date(max(years), 12, 31))
    curve = curve.persist(StorageLevel.MEMORY_AND_DISK)
    model = train_curve_model(curve)
    curve.unpersist()
    future = books_at(otb, p.as_of, p.as_of, date(p.year(0), 12, 31))
    scored = model.transform(with_calendar(future))
    return scored.select(
        "stay_date",
        F.col("lead_days").cast("int").alias("lead_days"),
        F.col("otb_rn").cast("bigint").alias("otb_rn"),
        F.greatest(F.col("prediction"), F.col("otb_rn")).alias("forecast_rn"),
    )


def forecast_holdout_error(otb: DataFrame, p: ReportParams) -> DataFrame:
    """Held-out check: train on Y2..Y4, forecast Y1 from its books at cutoff_1, compare with
    Y1's final nights.  Returns the mean absolute error of the model and of the books alone."""
    train = [p.year(k) for k in range(2, p.n_years)]
    curve = booking_curve(otb, date(min(train), 1, 1), date(max(train), 12, 31))
    curve = curve.persist(StorageLevel.MEMORY_AND_DISK)
    model = train_curve_model(curve)
    curve.unpersist()
    t1 = p.cutoff(1)
    held = books_at(otb, t1, t1, date(p.year(1), 12, 31))
    scored = model.transform(with_calendar(held))
    return scored.agg(
        F.avg(F.abs(F.greatest("prediction", "otb_rn") - F.col("final_rn"))).alias("model_mae"),
        F.avg(F.abs(F.col("otb_rn") - F.col("final_rn"))).alias("books_only_mae"),
        F.count(F.lit(1)).alias("days"),
    )


# ---------------------------------------------------------------- cancellation risk

#: Cells that markets, agents and room types are hashed to; far more than their number.
HASHED_FEATURES = 1 << 16
CATEGORICAL = ["market_key", "agent_key", "room_key"]
NUMERIC = ["lead_days", "los", "adults", "children"]


def reservations(nights: DataFrame) -> DataFrame:
    """One row per reservation from its nights (all statuses); repeated copies of a night change none of
    its figures, so they need not be removed first."""
    per = nights.groupBy("reservation_id").agg(
        F.first("market", ignorenulls=True).alias("market"),
        F.first("agent", ignorenulls=True).alias("agent"),
        F.first("room_type", ignorenulls=True).alias("room_type"),
        F.min("arrival_date").alias("arrival_date"),
        F.max("departure_date").alias("departure_date"),
        F.min(utc_date("sale_time")).alias("sale_date"),
        F.max("adults").alias("adults"),
        F.max("children").alias("children"),
        F.max(F.when(F.col("status") == 1, 1).otherwise(0)).alias("active"),
    )
    return per.select(
        "reservation_id",
        "market",
        "agent",
        "room_type",
        "arrival_date",
        "sale_date",
        "active",
        F.upper(F.coalesce(F.nullif(F.trim("market"), F.lit("")), F.lit("UNKNOWN"))).alias("market_key"),
        F.coalesce("agent", F.lit("DIRECT")).alias("agent_key"),
        F.upper(F.trim("room_type")).alias("room_key"),
        F.datediff("arrival_date", "sale_date").cast("double").alias("lead_days"),
        F.datediff("departure_date", "arrival_date").cast("double").alias("los"),
        F.coalesce(F.col("adults"), F.lit(0)).cast("double").alias("adults"),
        F.coalesce(F.col("children"), F.lit(0)).cast("double").alias("children"),
    )


def cancellation_pipeline() -> Pipeline:
    """Logistic regression on stay features and every market, agent and room type (hashed, so no
    list of their names is needed)."""
    hasher = FeatureHasher(inputCols=[*NUMERIC, *CATEGORICAL], outputCol="features", numFeatures=HASHED_FEATURES)
    lr = LogisticRegression(featuresCol="features", labelCol="cancelled", maxIter=50, regParam=0.001)
    return Pipeline(stages=[hasher, lr])


def cancellation_training_set(res: DataFrame, p: ReportParams) -> DataFrame:
    """Reservations that arrived before the as-of date: their outcome is known."""
    known = res.filter(F.col("arrival_date") < F.lit(p.as_of))
    return known.withColumn("cancelled", (1 - F.col("active")).cast("double"))


def cancellation_risk(nights: DataFrame, p: ReportParams) -> DataFrame:
    """Probability of cancellation for reservations active on the books with arrival ahead.

    The reservation table (one row per reservation) is cached for the fit, whose
    optimiser passes over it several times; otherwise each pass would re-shuffle the nights."""
    res = reservations(nights).persist(StorageLevel.MEMORY_AND_DISK)
    model = cancellation_pipeline().fit(cancellation_training_set(res, p))
    res.unpersist()  # scoring reads the nights once more instead of holding the cache
    ahead = res.filter(
        (F.col("active") == 1) & (F.col("arrival_date") >= F.lit(p.as_of)) & (F.col("sale_date") <= F.lit(p.as_of))
    )
    scored = model.transform(ahead)
    return scored.select(
        "reservation_id",
        "market",
        "agent",
        "room_type",
        F.col("lead_days").cast("int").alias("lead_days"),
        F.col("los").cast("int").alias("los"),
        vector_to_array("probability")[1].alias("cancel_probability"),
    )


def cancellation_holdout(nights: DataFrame, p: ReportParams, seed: int = 42) -> DataFrame:
    """Held-out check on known outcomes: area under ROC on a 20% split, and base rate."""
    known = cancellation_training_set(reservations(nights), p).persist(StorageLevel.MEMORY_AND_DISK)
    train, test = known.randomSplit([0.8, 0.2], seed=seed)
    scored = cancellation_pipeline().fit(train).transform(test)
    auc = BinaryClassificationEvaluator(labelCol="cancelled", rawPredictionCol="rawPrediction").evaluate(scored)
    rates = scored.agg(F.avg("cancelled").alias("base_rate"), F.avg(vector_to_array("probability")[1]).alias("mean_probability")).first()
    known.unpersist()
    spark = nights.sparkSession
    return spark.createDataFrame(
        [(float(auc), float(rates["base_rate"]), float(rates["mean_probability"]))],
        "auc double, base_rate double, mean_probability double",
    )
