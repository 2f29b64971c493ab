"""Booking curves: how the books of a stay month or day fill up over sale dates.

None of these multiply rows by snapshot days.  Each night is aggregated once at the grain
(stay period, sale day or lead bucket) and the curve is a running sum over that small
aggregate, computed with a window partitioned by the stay period (at most a few hundred
rows per partition).
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylens.functions.columns import sold_on_or_before, stay_in_years
from staylens.operators.grid import days
from staylens.operators.otb import OTB_FACT_SQL
from staylens.params import ReportParams, utc_midnight
from staylens.plans.daily import month_day

DEFAULT_DAYS_OUT = [0, 7, 14, 30, 60, 90, 120, 180, 270, 365]


def otb_pace_curve(otb: DataFrame, p: ReportParams, days_out: list[int] | None = None) -> DataFrame:
    """``otb``: active rows of Y4..Y0 (no sale cut).

    A night sold ``lead`` days before its month starts is on the books at every days_out <=
    lead.  Nights are bucketed to the largest such days_out, counted per bucket, and the
    curve is the running sum from the largest days_out down.
    """
    points = sorted(set(days_out or DEFAULT_DAYS_OUT), reverse=True)
    month_start = F.trunc("stay_date", "month")
    lead = F.datediff(month_start, F.col("sale_date"))
    bucket = None
    for d in points:
        bucket = F.when(lead >= d, F.lit(d)) if bucket is None else bucket.when(lead >= d, F.lit(d))
    per_bucket = (
        otb.select("stay_year", "stay_month", bucket.alias("days_out"), "revenue")
        .filter(F.col("days_out").isNotNull())
        .groupBy("stay_year", "stay_month", "days_out")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("revenue").alias("rev"))
    )
    spark = otb.sparkSession
    years = sorted(p.years)
    grid = spark.range(len(years) * 12).select(
        F.element_at(F.array(*[F.lit(y) for y in years]), (F.col("id") / 12).cast("int") + 1).alias("stay_year"),
        (F.col("id") % 12 + 1).cast("int").alias("stay_month"),
        F.explode(F.array(*[F.lit(d) for d in points])).alias("days_out"),
    )
    # at most one row per grid cell (years x 12 x lead points): a bounded broadcast
    dense = grid.join(F.broadcast(per_bucket), ["stay_year", "stay_month", "days_out"], "left")
    running = Window.partitionBy("stay_year", "stay_month").orderBy(F.desc("days_out")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    first_day = F.make_date(F.col("stay_year"), F.col("stay_month"), F.lit(1))
    return dense.select(
        "stay_year",
        "stay_month",
        F.col("days_out").cast("int").alias("days_out"),
        F.date_sub(first_day, F.col("days_out")).alias("point_date"),
        F.sum(F.coalesce(F.col("n"), F.lit(0))).over(running).cast("bigint").alias("rn"),
        F.coalesce(F.sum("rev").over(running), F.lit(0.0)).alias("revenue"),
    )


def history_rows(p: ReportParams, days: int = 365):
    """Raw predicate for the history: sold by the as-of date, stay month not over before day one."""
    first = p.as_of - timedelta(days=days - 1)
    return (F.col("stay_date") >= F.lit(first.replace(day=1))) & sold_on_or_before(p.as_of)


def otb_history(otb: DataFrame, p: ReportParams, days: int = 365) -> DataFrame:
    """``otb``: active rows with ``history_rows``.  Sales before the first snapshot day are
    clamped to it (they are on the books at every snapshot), giving daily increments per stay
    month; the books are their running sum over the snapshot days of that month."""
    first = p.as_of - timedelta(days=days - 1)
    day = F.greatest(F.col("sale_date"), F.lit(first))
    inc = otb.groupBy("stay_year", "stay_month", day.alias("snapshot_date")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("revenue").alias("rev")
    )
    # Each stay month's increments (at most ``days`` entries) are gathered into one map and
    # exploded over that month's snapshot days: a dense series without a second pass.
    per_month = inc.groupBy("stay_year", "stay_month").agg(
        F.map_from_entries(F.collect_list(F.struct("snapshot_date", F.struct("n", "rev")))).alias("by_day")
    )
    month_end = F.last_day(F.make_date(F.col("stay_year"), F.col("stay_month"), F.lit(1)))
    dense = per_month.select(
        "stay_year",
        "stay_month",
        "by_day",
        F.explode(F.sequence(F.lit(first), F.least(F.lit(p.as_of), month_end))).alias("snapshot_date"),
    )
    v = F.element_at(F.col("by_day"), F.col("snapshot_date"))
    running = Window.partitionBy("stay_year", "stay_month").orderBy("snapshot_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    out = dense.select(
        "snapshot_date",
        "stay_year",
        "stay_month",
        F.sum(F.coalesce(v["n"], F.lit(0))).over(running).cast("bigint").alias("rn"),
        F.coalesce(F.sum(v["rev"]).over(running), F.lit(0.0)).alias("revenue"),
    )
    return out.filter(F.col("rn") > 0)


def daily_pickup_rows(p: ReportParams, days: int = 30):
    """Raw predicate: sold in the last ``days`` days up to the as-of date."""
    first = p.as_of - timedelta(days=days - 1)
    return (F.col("sale_time") >= F.lit(utc_midnight(first))) & sold_on_or_before(p.as_of)


def daily_pickup(otb: DataFrame) -> DataFrame:
    """Per (sale date, stay month): nights, distinct reservations and revenue."""
    return otb.groupBy("sale_date", "stay_year", "stay_month").agg(
        F.count(F.lit(1)).alias("rn"),
        F.count_distinct("reservation_id").alias("reservations"),
        F.sum("revenue").alias("revenue"),
    )


def forecast_rows(p: ReportParams, history_years: int = 3):
    """Raw predicate: the rest of Y0 and the same span of the history years."""
    terms = stay_in_years([p.year(0)]) & (F.col("stay_date") >= F.lit(p.as_of))
    for k in range(1, history_years + 1):
        y = p.year(k)
        start = date(y, p.as_of.month, min(p.as_of.day, 28)) - timedelta(days=1)
        terms = terms | (stay_in_years([y]) & (F.col("stay_date") >= F.lit(start)))
    return terms


def pickup_forecast_additive(otb: DataFrame, p: ReportParams, history_years: int = 3) -> DataFrame:
    """``otb``: active rows of ``forecast_rows`` (no sale cut).

    Earlier years are matched to the current year by month and day; a history year counts
    for a day only when that day exists in it (29 February only in leap years).
    """
    y0 = p.year(0)
    hist = [p.year(k) for k in range(1, history_years + 1)]
    cut = None
    for k in range(1, history_years + 1):
        term = (F.col("stay_year") == F.lit(p.year(k))) & (F.col("sale_date") <= F.lit(p.cutoff(k)))
        cut = term if cut is None else cut | term
    is_hist = F.col("stay_year").isin(hist)
    per_md = otb.groupBy(month_day().alias("md")).agg(
        F.count(F.when((F.col("stay_year") == F.lit(y0)) & (F.col("sale_date") <= F.lit(p.as_of)), 1)).alias("otb_rn"),
        F.count(F.when(is_hist, 1)).alias("final_hist"),
        F.count(F.when(is_hist & cut, 1)).alias("otb_hist"),
    )
    cal = days(otb.sparkSession, p.as_of, date(y0, 12, 31)).select(F.col("day").alias("stay_date"), month_day("day").alias("md"))
    leap_hist = sum(1 for y in hist if _is_leap(y))
    years_with_day = F.when(F.col("md") == F.lit("02-29"), F.lit(leap_hist)).otherwise(F.lit(len(hist)))
    # at most 366 rows (one per calendar day): a bounded broadcast
    out = cal.join(F.broadcast(per_md), "md", "left")
    late = (F.coalesce(F.col("final_hist"), F.lit(0)) - F.coalesce(F.col("otb_hist"), F.lit(0))).cast("double")
    pickup = F.when(years_with_day == 0, F.lit(0.0)).otherwise(late / years_with_day)
    otb_rn = F.coalesce(F.col("otb_rn"), F.lit(0)).cast("bigint")
    return out.select("stay_date", otb_rn.alias("otb_rn"), pickup.alias("pickup"), (otb_rn + pickup).alias("forecast_rn"))


def _is_leap(y: int) -> bool:
    return y % 4 == 0 and (y % 100 != 0 or y % 400 == 0)


OTB_PACE_CURVE_SQL = OTB_FACT_SQL + """
, pts AS (SELECT * FROM (VALUES (0), (7), (14), (30), (60), (90), (120), (180), (270), (365)) t(days_out)),
yrs AS (SELECT * FROM (VALUES (2022), (2023), (2024), (2025), (2026)) t(stay_year)),
g AS (SELECT y.stay_year, m.stay_month, p.days_out,
             CAST(make_date(y.stay_year, m.stay_month, 1) - p.days_out AS DATE) AS point_date
      FROM yrs y CROSS JOIN range(1, 13) m(stay_month) CROSS JOIN pts p)
SELECT g.stay_year, g.stay_month, g.days_out, g.point_date, COUNT(o.stay_date) AS rn, COALESCE(SUM(o.revenue), 0) AS revenue
FROM g LEFT JOIN otb o ON o.stay_year = g.stay_year AND o.stay_month = g.stay_month AND o.sale_date <= g.point_date
GROUP BY ALL
"""

OTB_HISTORY_SQL = OTB_FACT_SQL + """
, snaps AS (SELECT CAST(d AS DATE) AS s FROM range(DATE '2025-06-16', DATE '2026-06-16', INTERVAL 1 DAY) t(d)),
ms AS (SELECT DISTINCT stay_year, stay_month FROM otb)
SELECT s.s AS snapshot_date, ms.stay_year, ms.stay_month, COUNT(*) AS rn, COALESCE(SUM(o.revenue), 0) AS revenue
FROM snaps s JOIN ms ON last_day(make_date(ms.stay_year, ms.stay_month, 1)) >= s.s
JOIN otb o ON o.stay_year = ms.stay_year AND o.stay_month = ms.stay_month AND o.sale_date <= s.s
GROUP BY ALL
"""

DAILY_PICKUP_SQL = OTB_FACT_SQL + """
SELECT sale_date, stay_year, stay_month, COUNT(*) AS rn, COUNT(DISTINCT reservation_id) AS reservations, SUM(revenue) AS revenue
FROM otb WHERE sale_date BETWEEN DATE '2026-06-15' - INTERVAL 29 DAY AND DATE '2026-06-15'
GROUP BY ALL
"""

PICKUP_FORECAST_ADDITIVE_SQL = OTB_FACT_SQL + """
, cal AS (SELECT CAST(d AS DATE) AS stay_date FROM range(DATE '2026-06-15', DATE '2027-01-01', INTERVAL 1 DAY) t(d)),
cur AS (SELECT stay_date, COUNT(*) AS n FROM otb WHERE stay_year = 2026 AND sale_date <= DATE '2026-06-15' GROUP BY 1),
h AS (SELECT k, y, cutoff FROM (VALUES (1, 2025, DATE '2025-06-15'), (2, 2024, DATE '2024-06-15'), (3, 2023, DATE '2023-06-15')) t(k, y, cutoff)),
hd AS (SELECT cal.stay_date, h.k, h.y, h.cutoff,
              make_date(h.y, month(cal.stay_date), day(cal.stay_date)) AS dk
       FROM cal CROSS JOIN h
       WHERE NOT (month(cal.stay_date) = 2 AND day(cal.stay_date) = 29
                  AND NOT ((h.y % 4 = 0 AND h.y % 100 <> 0) OR h.y % 400 = 0))),
fk AS (SELECT hd.stay_date, hd.k, COUNT(o.stay_date) AS final_k, COUNT(o.stay_date) FILTER (WHERE o.sale_date <= hd.cutoff) AS otb_k
       FROM hd LEFT JOIN otb o ON o.stay_date = hd.dk GROUP BY 1, 2),
pk AS (SELECT stay_date, AVG(final_k - otb_k) AS pickup FROM fk GROUP BY 1)
SELECT cal.stay_date, COALESCE(cur.n, 0) AS otb_rn, COALESCE(pk.pickup, 0) AS pickup,
       COALESCE(cur.n, 0) + COALESCE(pk.pickup, 0) AS forecast_rn
FROM cal LEFT JOIN cur USING (stay_date) LEFT JOIN pk USING (stay_date)
"""
