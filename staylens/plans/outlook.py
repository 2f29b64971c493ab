"""Looking ahead: will budgets be met, which rooms can still be sold, how good is the forecast."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.functions.columns import safe_div
from staylens.operators.dims import checked_broadcast
from staylens.operators.grid import days
from staylens.operators.otb import OTB_FACT_SQL
from staylens.params import ReportParams

BACKTEST_LEADS = [7, 14, 30, 60, 90, 180]
ALL_ROOMS = "ALL"


def budget_outlook(otb: DataFrame, market_budget: DataFrame, p: ReportParams) -> DataFrame:
    """``otb``: active nights of Y0 and Y1 with a market.  Revenue on the books plus what last year
    added after the same day, against the year's budget, per market."""
    booked = (F.col("stay_year") == p.year(0)) & (F.col("sale_date") <= F.lit(p.as_of))
    late = (F.col("stay_year") == p.year(1)) & (F.col("sale_date") > F.lit(p.cutoff(1)))
    actual = otb.groupBy("market").agg(F.sum(F.when(booked, F.col("revenue"))).alias("otb"), F.sum(F.when(late, F.col("revenue"))).alias("late"))
    budget = market_budget.filter(F.col("budget_year") == p.year(0)).groupBy("market").agg(F.max("bud_revenue").alias("bud_revenue"))
    revenue, added = F.coalesce("otb", F.lit(0.0)), F.coalesce("late", F.lit(0.0))
    out = actual.join(budget, "market", "full").select("market", revenue.alias("revenue_otb"), added.alias("late_revenue"), (revenue + added).alias("outlook"), "bud_revenue")
    target = F.col("bud_revenue").cast("double")
    return out.select("*", (F.col("outlook") - target).alias("gap"), (safe_div(F.col("outlook"), target) * 100.0).alias("reach_pct"))


def sellable_occupancy(nights: DataFrame, room_types: DataFrame, closures: DataFrame, p: ReportParams) -> DataFrame:
    """``nights``: distinct active nights of Y0 on the books.  Per day and room type, and for all
    rooms: capacity less closed rooms, nights sold, occupancy and oversold rooms."""
    first, last = F.lit(date(p.year(0), 1, 1)), F.lit(date(p.year(0), 12, 31))
    types = room_types.select(F.col("code").alias("room_type"), F.col("capacity").cast("bigint").alias("capacity"))
    begin, end = F.greatest("first_date", first), F.least(F.coalesce("last_date", last), last)
    closed = (
        closures.filter(begin <= end)
        .join(checked_broadcast(types), "room_type")
        .select("room_type", F.coalesce("rooms", "capacity").alias("rooms"), F.explode(F.sequence(begin, end)).alias("stay_date"))
        .groupBy("stay_date", "room_type")
        .agg(F.sum("rooms").alias("closed"))
    )
    sold = nights.groupBy("stay_date", "room_type").agg(F.count(F.lit(1)).alias("rn"))
    per_type = types.withColumn("stay_date", F.explode(F.sequence(first, last))).join(closed, ["stay_date", "room_type"], "left")
    open_rooms = F.greatest(F.col("capacity") - F.coalesce("closed", F.lit(0)), F.lit(0)).cast("bigint")
    per_type = per_type.select("stay_date", "room_type", open_rooms.alias("sellable"))
    calendar = days(nights.sparkSession, date(p.year(0), 1, 1), date(p.year(0), 12, 31)).withColumnRenamed("day", "stay_date")
    together = (
        calendar.join(per_type.groupBy("stay_date").agg(F.sum("sellable").alias("sellable")), "stay_date", "left")
        .join(sold.groupBy("stay_date").agg(F.sum("rn").alias("rn")), "stay_date", "left")
        .select("stay_date", F.lit(ALL_ROOMS).alias("room_type"), F.coalesce("sellable", F.lit(0)).cast("bigint").alias("sellable"), "rn")
    )
    rn = F.coalesce("rn", F.lit(0)).cast("bigint")
    return per_type.join(sold, ["stay_date", "room_type"], "left").unionByName(together).select(
        "stay_date",
        "room_type",
        "sellable",
        rn.alias("rn"),
        (safe_div(rn.cast("double"), F.col("sellable").cast("double")) * 100.0).alias("occupancy_pct"),
        F.greatest(rn - F.col("sellable"), F.lit(0)).cast("bigint").alias("oversold"),
    )


def pickup_forecast_backtest(otb: DataFrame, p: ReportParams, leads: list[int] | None = None) -> DataFrame:
    """``otb``: active nights of Y1..Y4.  Error of the additive pickup forecast on every day of Y1,
    made so many days ahead from the late pickup of the years before, and of the books alone."""
    leads = leads or BACKTEST_LEADS
    ahead = F.datediff("stay_date", "sale_date")
    # one row per stay date: everything below works on at most a few calendar years
    per_day = otb.groupBy("stay_date", "stay_year").agg(F.count(F.lit(1)).alias("final"), *[F.count(F.when(ahead >= n, 1)).alias(f"books_{n}") for n in leads])
    month_day = F.date_format("stay_date", "MM-dd").alias("month_day")
    earlier = per_day.filter(F.col("stay_year") < p.year(1)).groupBy(month_day).agg(*[F.sum(F.col("final") - F.col(f"books_{n}")).alias(f"late_{n}") for n in leads])
    # how many of the earlier years have the day (29 February may have none)
    years = days(otb.sparkSession, date(p.year(p.n_years - 1), 1, 1), date(p.year(2), 12, 31)).withColumnRenamed("day", "stay_date")
    years = years.groupBy(month_day).agg(F.count(F.lit(1)).alias("years"))
    scored = days(otb.sparkSession, date(p.year(1), 1, 1), date(p.year(1), 12, 31)).select(F.col("day").alias("stay_date")).select("stay_date", month_day)
    joined = scored.join(per_day, "stay_date", "left").join(earlier, "month_day", "left").join(years, "month_day", "left").na.fill(0)
    points = [F.struct(F.lit(n).alias("days_out"), F.col(f"books_{n}").alias("books"), F.col(f"late_{n}").alias("late")) for n in leads]
    rows = joined.select("final", "years", F.explode(F.array(*points)).alias("point")).select("final", "years", "point.*")
    forecast = F.col("books") + F.coalesce(safe_div(F.col("late").cast("double"), F.col("years")), F.lit(0.0))
    total = F.sum("final")
    return rows.groupBy("days_out").agg(
        F.count(F.lit(1)).alias("days"),
        total.alias("actual_rn"),
        safe_div(F.sum(F.abs(F.col("books") - F.col("final"))).cast("double"), total).alias("books_error"),
        safe_div(F.sum(F.abs(forecast - F.col("final"))), total).alias("forecast_error"),
    )


BUDGET_OUTLOOK_SQL = OTB_FACT_SQL + """
, m AS (SELECT market FROM otb WHERE stay_year IN (2025, 2026) AND market IS NOT NULL UNION SELECT market FROM market_budget WHERE budget_year = 2026),
o AS (
  SELECT market, COALESCE((SELECT SUM(revenue) FROM otb WHERE otb.market = m.market AND stay_year = 2026 AND sale_date <= DATE '2026-06-15'), 0) AS revenue_otb,
         COALESCE((SELECT SUM(revenue) FROM otb WHERE otb.market = m.market AND stay_year = 2025 AND sale_date > DATE '2025-06-15'), 0) AS late_revenue
  FROM m)
SELECT o.*, revenue_otb + late_revenue AS outlook, bud_revenue, revenue_otb + late_revenue - CAST(bud_revenue AS DOUBLE) AS gap,
       (revenue_otb + late_revenue) / NULLIF(CAST(bud_revenue AS DOUBLE), 0) * 100 AS reach_pct
FROM o LEFT JOIN (SELECT DISTINCT market, bud_revenue FROM market_budget WHERE budget_year = 2026) b ON b.market = o.market
"""

SELLABLE_OCCUPANCY_SQL = OTB_FACT_SQL + """
, d AS (SELECT CAST(r AS DATE) AS stay_date FROM range(DATE '2026-01-01', DATE '2027-01-01', INTERVAL 1 DAY) t(r)),
s AS (
  SELECT d.stay_date, t.code AS room_type, GREATEST(t.capacity - COALESCE(SUM(COALESCE(c.rooms, t.capacity)) FILTER (WHERE c.closure_id IS NOT NULL), 0), 0) AS sellable
  FROM d CROSS JOIN room_types t
  LEFT JOIN room_closures c ON c.room_type = t.code AND d.stay_date >= c.first_date AND (c.last_date IS NULL OR d.stay_date <= c.last_date)
  GROUP BY d.stay_date, t.code, t.capacity),
n AS (SELECT stay_date, room_type, COUNT(*) AS rn FROM cut WHERE stay_year = 2026 GROUP BY 1, 2),
u AS (
  SELECT s.stay_date, s.room_type, sellable, COALESCE(rn, 0) AS rn FROM s LEFT JOIN n ON n.stay_date = s.stay_date AND n.room_type = s.room_type
  UNION ALL
  SELECT stay_date, 'ALL', (SELECT SUM(sellable) FROM s WHERE s.stay_date = d.stay_date), COALESCE((SELECT SUM(rn) FROM n WHERE n.stay_date = d.stay_date), 0) FROM d)
SELECT *, rn / NULLIF(CAST(sellable AS DOUBLE), 0) * 100 AS occupancy_pct, GREATEST(rn - sellable, 0) AS oversold FROM u
"""

PICKUP_FORECAST_BACKTEST_SQL = OTB_FACT_SQL + """
, d AS (SELECT CAST(r AS DATE) AS day, n FROM range(DATE '2025-01-01', DATE '2026-01-01', INTERVAL 1 DAY) t(r), (VALUES (7), (14), (30), (60), (90), (180)) l(n)),
f AS (
  SELECT day, n, (SELECT COUNT(*) FROM otb WHERE stay_date = day) AS actual,
         (SELECT COUNT(*) FROM otb WHERE stay_date = day AND stay_date - sale_date >= n) AS books,
         (SELECT COUNT(*) FROM otb WHERE stay_year BETWEEN 2022 AND 2024 AND month(stay_date) = month(day) AND day(stay_date) = day(day) AND stay_date - sale_date < n) / 3.0 AS late
  FROM d)
SELECT n AS days_out, COUNT(*) AS days, SUM(actual) AS actual_rn, SUM(ABS(books - actual)) / NULLIF(CAST(SUM(actual) AS DOUBLE), 0) AS books_error,
       SUM(ABS(CAST(books + late AS DOUBLE) - actual)) / NULLIF(CAST(SUM(actual) AS DOUBLE), 0) AS forecast_error
FROM f GROUP BY n
"""
