"""Why revenue differs between years, and what the plain comparison leaves out.

``revenue_change_drivers`` splits the change against last year into room nights, local prices and the exchange
rate.  ``same_day_books_as_they_stood`` counts nights of earlier years that were cancelled only after the
same day, as this year's books still hold theirs.  ``revenue_with_filled_rates`` values nights
without an exchange rate at the last known one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylens.functions.columns import safe_div, utc_date
from staylens.operators.dims import checked_broadcast
from staylens.operators.otb import OTB_FACT_SQL
from staylens.params import ReportParams


def revenue_change_drivers(otb: DataFrame, p: ReportParams) -> DataFrame:
    """``otb``: on-the-books rows of Y0 and Y1.  Per stay month and market: nights and revenue of both
    years and the effects of volume, price and currency, which add up to the change of revenue."""
    sums = []
    for k in (0, 1):
        mine = F.col("stay_year") == p.year(k)
        sums += [F.count(F.when(mine, 1)).alias(f"n{k}"), F.coalesce(F.sum(F.when(mine, F.col("revenue"))), F.lit(0.0)).alias(f"r{k}"),
                 F.coalesce(F.sum(F.when(mine, F.col("net_amount"))).cast("double"), F.lit(0.0)).alias(f"l{k}")]
    n0, n1, r0, r1, l0, l1 = (F.col(c + str(k)) for c in "nrl" for k in (0, 1))
    compared, change = (n1 > 0) & (l1 > 0), r0 - r1
    effects = {
        "volume_effect": F.when(compared, (n0 - n1) * safe_div(r1, n1)).otherwise(change),
        "price_effect": F.when(compared, (l0 - n0 * safe_div(l1, n1)) * safe_div(r1, l1)).otherwise(F.lit(0.0)),
        "currency_effect": F.when(compared, r0 - l0 * safe_div(r1, l1)).otherwise(F.lit(0.0)),
    }
    return otb.where("revenue IS NOT NULL").groupBy("stay_month", "market").agg(*sums).select(
        "stay_month", "market", n0.alias("rn_y0"), n1.alias("rn_y1"), r0.alias("revenue_y0"), r1.alias("revenue_y1"), change.alias("revenue_change"),
        *[c.alias(name) for name, c in effects.items()])


def same_day_books_as_they_stood(nights: DataFrame, cancellations: DataFrame, p: ReportParams) -> DataFrame:
    """``nights``: the fact of nights of any status sold by their year's cutoff, with the status.  Nights and
    revenue per stay month and market as they stood on the same day, and those lost since."""
    log = cancellations.groupBy("reservation_id").agg(F.min("cancelled_at").alias("cancelled_at"))
    cutoff = F.lit(None).cast("date")
    for k in range(p.n_years):
        cutoff = F.when(F.col("stay_year") == p.year(k), F.lit(p.cutoff(k))).otherwise(cutoff)
    lost = F.col("status") != 1
    stood = nights.join(log, "reservation_id", "left").where(~lost | (utc_date("cancelled_at") > cutoff))
    return stood.groupBy("stay_year", "stay_month", "market").agg(
        F.count(F.lit(1)).alias("rn"), F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"),
        F.count(F.when(lost, 1)).alias("lost_rn"), F.coalesce(F.sum(F.when(lost, F.col("revenue"))), F.lit(0.0)).alias("lost_revenue"))


def last_known_rates(rates: DataFrame) -> DataFrame:
    """For every ``day`` after the first usable rate the latest usable one before it; the last row stands for all
    later days.  ``rates`` has one row per date of one currency."""
    next_day = F.date_add("rate_date", 1)
    following = F.lead("rate_date").over(Window.orderBy("rate_date"))  # one row per calendar day
    usable = rates.where("rate != 0").select("rate", next_day.alias("first"), F.coalesce(following, next_day).alias("last"))
    days = F.sequence("first", "last")
    return usable.select(F.col("rate").alias("last_rate"), F.explode(days).alias("day"))


def revenue_with_filled_rates(otb: DataFrame, rates: DataFrame, p: ReportParams) -> DataFrame:
    """``otb``: on-the-books rows of Y0..Y4.  Per stay month: nights, those without a rate and those filled,
    and revenue in total and per guest-night without and with the filled values."""
    known = last_known_rates(rates)
    last = known.agg(F.max("day").alias("last_day"))
    own_day = F.when(F.col("market") == p.home_market, F.col("sale_date")).otherwise(F.col("stay_date"))
    missing = F.col("revenue").isNull()
    rows = otb.crossJoin(F.broadcast(last)).withColumn("day", F.when(missing, F.least(own_day, F.col("last_day"))))  # a single row
    rows = rows.join(checked_broadcast(known), "day", "left")
    filled = F.when(missing, F.col("net_amount").cast("double") / F.col("last_rate"))
    sums = rows.groupBy("stay_year", "stay_month").agg(
        F.count(F.lit(1)).alias("rn"), F.count(F.when(missing, 1)).alias("rn_without_rate"), F.count(filled).alias("rn_filled"),
        F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"), F.coalesce(F.sum(F.coalesce("revenue", filled)), F.lit(0.0)).alias("filled_revenue"),
        F.sum("guests").alias("guests"))
    return sums.select("*", safe_div(F.col("revenue"), F.col("guests")).alias("adb"), safe_div(F.col("filled_revenue"), F.col("guests")).alias("filled_adb")).drop("guests")


REVENUE_CHANGE_DRIVERS_SQL = OTB_FACT_SQL + """
, s AS (
  SELECT stay_month, market,
         COUNT(*) FILTER (WHERE stay_year = 2026) AS n0, COUNT(*) FILTER (WHERE stay_year = 2025) AS n1,
         COALESCE(SUM(revenue) FILTER (WHERE stay_year = 2026), 0) AS r0, COALESCE(SUM(revenue) FILTER (WHERE stay_year = 2025), 0) AS r1,
         CAST(COALESCE(SUM(net_amount) FILTER (WHERE stay_year = 2026), 0) AS DOUBLE) AS l0,
         CAST(COALESCE(SUM(net_amount) FILTER (WHERE stay_year = 2025), 0) AS DOUBLE) AS l1
  FROM cut WHERE stay_year >= 2025 AND revenue IS NOT NULL GROUP BY ALL)
SELECT stay_month, market, n0, n1, r0, r1, r0 - r1,
       CASE WHEN n1 = 0 OR l1 <= 0 THEN r0 - r1 ELSE (n0 - n1) * r1 / n1 END,
       CASE WHEN n1 = 0 OR l1 <= 0 THEN 0 ELSE (l0 - n0 * l1 / n1) * r1 / l1 END,
       CASE WHEN n1 = 0 OR l1 <= 0 THEN 0 ELSE r0 - l0 * r1 / l1 END
FROM s
"""

SAME_DAY_BOOKS_AS_THEY_STOOD_SQL = """
WITH gone AS (SELECT DISTINCT reservation_id, CAST(timezone('UTC', cancelled_at) AS DATE) AS day FROM cancellations),
n AS (
  SELECT n.*, CAST(timezone('UTC', sale_time) AS DATE) AS sale_date, year(stay_date) AS y, make_date(year(stay_date), 6, 15) AS same_day
  FROM (SELECT DISTINCT * FROM room_nights) n WHERE year(stay_date) BETWEEN 2022 AND 2026),
v AS (
  SELECT n.*, CAST(net_amount AS DOUBLE) / NULLIF(r.rate, 0) AS revenue
  FROM n LEFT JOIN (SELECT DISTINCT rate_date, rate FROM exchange_rates WHERE currency_id = 1013) r
    ON r.rate_date = CASE WHEN market = 'Local' THEN sale_date ELSE stay_date END
  WHERE sale_date <= same_day AND (status = 1 OR EXISTS (SELECT 1 FROM gone g WHERE g.reservation_id = n.reservation_id AND g.day > same_day)))
SELECT y, month(stay_date), market, COUNT(*), COALESCE(SUM(revenue), 0), COUNT(*) FILTER (WHERE status <> 1), COALESCE(SUM(revenue) FILTER (WHERE status <> 1), 0)
FROM v GROUP BY ALL
"""

REVENUE_WITH_FILLED_RATES_SQL = OTB_FACT_SQL + """
, f AS (
  SELECT cut.*, CASE WHEN revenue IS NULL THEN CAST(net_amount AS DOUBLE) / (
      SELECT arg_max(rate, rate_date) FROM rates WHERE rate <> 0 AND rate_date < CASE WHEN market = 'Local' THEN sale_date ELSE stay_date END) END AS filled
  FROM cut)
SELECT stay_year, stay_month, COUNT(*), COUNT(*) FILTER (WHERE revenue IS NULL), COUNT(filled), COALESCE(SUM(revenue), 0),
       COALESCE(SUM(COALESCE(revenue, filled)), 0), COALESCE(SUM(revenue), 0) / NULLIF(SUM(guests), 0),
       COALESCE(SUM(COALESCE(revenue, filled)), 0) / NULLIF(SUM(guests), 0)
FROM f GROUP BY ALL
"""
