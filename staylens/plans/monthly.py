"""Monthly on-the-books comparison over five stay years.

For each stay year Yk the nights sold on or before cutoff_k are summed per stay month, so the
current year is compared with earlier years at the same point of their booking cycle.  The
five per-year queries of a naive formulation become one scan with one pushed-down
predicate; the 60-cell result is made dense by a parameter-built grid.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.functions.columns import round_half_away, safe_div
from staylens.operators.grid import year_months
from staylens.operators.otb import OTB_FACT_SQL, count_nights, sum_of
from staylens.params import ReportParams


def monthly_otb(otb: DataFrame, p: ReportParams) -> DataFrame:
    """``otb`` already holds only the on-the-books rows of Y0..Y{n-1}."""
    agg = otb.groupBy("stay_year", "stay_month").agg(
        count_nights(otb).alias("rn"),
        sum_of("revenue").alias("rev"),
        sum_of("guests").alias("pax"),
    )
    grid = year_months(otb.sparkSession, p.years)
    # one row per (year, month) of the grid at most: a bounded broadcast
    out = grid.join(F.broadcast(agg), ["stay_year", "stay_month"], "left")
    rev = F.coalesce(F.col("rev"), F.lit(0.0))
    return out.select(
        "stay_year",
        "stay_month",
        "month_label",
        F.coalesce(F.col("rn"), F.lit(0)).cast("bigint").alias("room_nights"),
        round_half_away(rev).alias("revenue"),
        F.coalesce(round_half_away(safe_div(rev, F.col("pax")), 2), F.lit(0.0)).alias("adb"),
    )


MONTHLY_OTB_SQL = OTB_FACT_SQL + """
, y AS (SELECT * FROM (VALUES (2022), (2023), (2024), (2025), (2026)) t(stay_year)),
m AS (SELECT * FROM (VALUES (1,'Jan'),(2,'Feb'),(3,'Mar'),(4,'Apr'),(5,'May'),(6,'Jun'),
                            (7,'Jul'),(8,'Aug'),(9,'Sep'),(10,'Oct'),(11,'Nov'),(12,'Dec')) t(stay_month, month_label)),
per_year AS (
  SELECT stay_year, stay_month, COUNT(*) AS rn, SUM(revenue) AS rev, SUM(guests) AS pax FROM cut GROUP BY 1, 2)
SELECT y.stay_year, m.stay_month, m.month_label,
       COALESCE(p.rn, 0) AS room_nights,
       CAST(ROUND(CAST(COALESCE(p.rev, 0) AS DECIMAL(38,8)), 0) AS DOUBLE) AS revenue,
       COALESCE(CAST(ROUND(CAST(COALESCE(p.rev, 0) / NULLIF(p.pax, 0) AS DECIMAL(38,8)), 2) AS DOUBLE), 0) AS adb
FROM y CROSS JOIN m LEFT JOIN per_year p ON p.stay_year = y.stay_year AND p.stay_month = m.stay_month
"""
