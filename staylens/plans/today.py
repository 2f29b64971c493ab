"""Reports on what was sold on the as-of date itself, for stays in the current year.

The row predicate (stay year Y0, sale time inside the as-of day) is applied at the scan, so
these reports only shuffle the handful of nights sold that day.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.functions.columns import round_half_away, safe_div, stay_in_years
from staylens.operators.otb import OTB_FACT_SQL, count_nights, sum_of
from staylens.params import ReportParams, utc_midnight


def sold_on_as_of(p: ReportParams) -> Column:
    """Nights of stay year Y0 sold on the as-of day (UTC), on raw extract columns."""
    start = utc_midnight(p.as_of)
    end = utc_midnight(p.as_of + timedelta(days=1))
    return (
        stay_in_years([p.year(0)])
        & (F.col("sale_time") >= F.lit(start))
        & (F.col("sale_time") < F.lit(end))
    )


def today_metrics(otb: DataFrame) -> DataFrame:
    """Exactly one row, also when nothing was sold."""
    return otb.agg(
        F.count_distinct("reservation_id").alias("reservations"),
        count_nights(otb).alias("room_nights"),
        F.coalesce(round_half_away(sum_of("revenue")), F.lit(0.0)).alias("revenue"),
    )


def today_agent_rn(otb: DataFrame) -> DataFrame:
    """Per agent as stored (NULL = direct), the most nights first: nights and rounded revenue."""
    per_agent = otb.groupBy("agent").agg(
        count_nights(otb).alias("rn_count"),
        round_half_away(sum_of("revenue")).alias("revenue"),
    )
    return per_agent.orderBy(F.desc("rn_count"), "agent")


def today_rn_by_month(otb: DataFrame) -> DataFrame:
    """Per stay month: nights, rounded revenue and revenue per guest-night."""
    return otb.groupBy("stay_month").agg(
        count_nights(otb).alias("total_rn"),
        round_half_away(sum_of("revenue")).alias("total_revenue"),
        round_half_away(safe_div(sum_of("revenue"), sum_of("guests")), 2).alias("adb"),
    )


_TODAY = OTB_FACT_SQL + """
, today AS (SELECT * FROM otb WHERE sale_date = DATE '2026-06-15' AND stay_year = 2026)
"""

TODAY_METRICS_SQL = _TODAY + """
SELECT COUNT(DISTINCT reservation_id) AS reservations, COUNT(*) AS room_nights,
       COALESCE(CAST(ROUND(CAST(SUM(revenue) AS DECIMAL(38,8)), 0) AS DOUBLE), 0) AS revenue
FROM today
"""

TODAY_AGENT_RN_SQL = _TODAY + """
SELECT agent, COUNT(*) AS rn_count, CAST(ROUND(CAST(SUM(revenue) AS DECIMAL(38,8)), 0) AS DOUBLE) AS revenue
FROM today GROUP BY agent
"""

TODAY_RN_BY_MONTH_SQL = _TODAY + """
SELECT stay_month, COUNT(*) AS total_rn,
       CAST(ROUND(CAST(SUM(revenue) AS DECIMAL(38,8)), 0) AS DOUBLE) AS total_revenue,
       CAST(ROUND(CAST(SUM(revenue) / NULLIF(SUM(guests), 0) AS DECIMAL(38,8)), 2) AS DOUBLE) AS adb
FROM today GROUP BY stay_month
"""
