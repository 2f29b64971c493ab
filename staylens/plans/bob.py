"""Business-on-the-books reports: the flagship current-vs-last-year report and the
five-year (month, market, year) grain that feeds the yearly and market views.

The flagship report needs four grouping levels - (month, market), (month), (market) and
() - which a naive formulation computes with four scans.  Here it is one ``cube``: Spark
expands each row into its four grouping sets and aggregates them partially on the map side,
so only one small row per (set, month, market) and task is shuffled.  ``grouping()`` tells a
total line apart from the data's own NULL market.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.functions.columns import round_half_away, safe_div
from staylens.operators.grid import GRAND_TOTAL_MONTH, MONTH_NAMES, report_months
from staylens.operators.otb import OTB_FACT_SQL, count_nights, sum_of
from staylens.params import ReportParams


def report_month_label(month_num: Column) -> Column:
    """Full English month name, 'GRAND TOTAL' for month 99."""
    names = F.array(*[F.lit(n) for n in MONTH_NAMES])
    return F.when(month_num == GRAND_TOTAL_MONTH, F.lit("GRAND TOTAL")).otherwise(F.element_at(names, month_num))


def _year_sums(p: ReportParams) -> list[Column]:
    out = []
    for k in (0, 1):
        is_k = F.col("stay_year") == F.lit(p.year(k))
        out += [
            F.sum(F.when(is_k, F.col("revenue"))).alias(f"r{k}"),
            F.sum(F.when(is_k, F.col("guests"))).alias(f"g{k}"),
            F.count(F.when(is_k, F.lit(1))).alias(f"n{k}"),
        ]
    return out


def _measures() -> list[Column]:
    z = F.lit(0.0)
    r0, r1 = F.coalesce(F.col("r0"), z), F.coalesce(F.col("r1"), z)
    g0, g1 = F.coalesce(F.col("g0"), z), F.coalesce(F.col("g1"), z)
    n0, n1 = F.coalesce(F.col("n0"), F.lit(0)), F.coalesce(F.col("n1"), F.lit(0))
    adb0, adb1 = safe_div(r0, g0), safe_div(r1, g1)
    return [
        round_half_away(r0).alias("revenue_y0"),
        round_half_away(r1).alias("revenue_y1"),
        round_half_away(r0 - r1).alias("revenue_diff"),
        round_half_away(safe_div(r0 - r1, r1) * 100.0, 2).alias("revenue_diff_pct"),
        round_half_away(adb0, 2).alias("adb_y0"),
        round_half_away(adb1, 2).alias("adb_y1"),
        round_half_away(adb0 - adb1, 2).alias("adb_diff"),
        n0.cast("bigint").alias("rn_y0"),
        n1.cast("bigint").alias("rn_y1"),
        (n0 - n1).cast("bigint").alias("rn_diff"),
        round_half_away(safe_div((n0 - n1).cast("double"), n1.cast("double")) * 100.0, 2).alias("rn_diff_pct"),
    ]


def bob_report(otb: DataFrame, p: ReportParams) -> DataFrame:
    """``otb``: on-the-books rows of Y0 and Y1 (each cut at its own cutoff).  Lines come by month and
    market, each month's total after its markets and the grand total last."""
    cube = otb.cube("stay_month", "market").agg(
        F.grouping("stay_month").alias("all_months"), F.grouping("market").alias("all_markets"), *_year_sums(p)
    )
    cube = cube.withColumn(
        "month_num",
        F.when(F.col("all_months") == 1, F.lit(GRAND_TOTAL_MONTH)).otherwise(F.col("stay_month")).cast("int"),
    )
    # One pass over the cube result: the 13-row month spine is full-outer joined to the
    # total lines only, so every month gets a total line and market lines pass through.
    spine = report_months(otb.sparkSession).withColumnRenamed("month_num", "spine_month")
    joined = cube.join(
        spine,
        (cube["month_num"] == spine["spine_month"]) & (cube["all_markets"] == 1),
        "full_outer",
    )
    is_total = F.col("spine_month").isNotNull()
    month_num = F.coalesce(F.col("spine_month"), F.col("month_num"))
    out = joined.select(
        month_num.alias("month_num"),
        report_month_label(month_num).alias("month_label"),
        F.when(is_total, F.lit(None).cast("string")).otherwise(F.col("market")).alias("market"),
        is_total.alias("is_total"),
        "r0", "g0", "n0", "r1", "g1", "n1",
    )
    return out.select("month_num", "month_label", "market", "is_total", *_measures()).orderBy("month_num", "is_total", F.asc_nulls_last("market"))


def bob_by_month_market_year(otb: DataFrame) -> DataFrame:
    """(stay_month, market, stay_year) grain of on-the-books rows; revenue not rounded."""
    return otb.groupBy("stay_month", "market", "stay_year").agg(
        sum_of("revenue").alias("bob_revenue"),
        sum_of("guests").alias("bob_pax"),
        count_nights(otb).alias("bob_rn"),
    )


def _sql_sums() -> str:
    parts = []
    for k, y in ((0, 2026), (1, 2025)):
        parts += [
            f"SUM(CASE WHEN stay_year = {y} THEN revenue END) AS r{k}",
            f"SUM(CASE WHEN stay_year = {y} THEN guests END) AS g{k}",
            f"COUNT(CASE WHEN stay_year = {y} THEN 1 END) AS n{k}",
        ]
    return ", ".join(parts)


BOB_REPORT_SQL = OTB_FACT_SQL + f"""
, base AS (SELECT * FROM cut WHERE stay_year IN (2025, 2026)),
lv AS (
  SELECT stay_month AS month_num, market, false AS is_total, {_sql_sums()} FROM base GROUP BY stay_month, market
  UNION ALL SELECT 99, market, false, {_sql_sums()} FROM base GROUP BY market
  UNION ALL SELECT stay_month, NULL, true, {_sql_sums()} FROM base GROUP BY stay_month
  UNION ALL SELECT 99, NULL, true, {_sql_sums()} FROM base),
mm AS (SELECT * FROM (VALUES (1,'January'),(2,'February'),(3,'March'),(4,'April'),(5,'May'),(6,'June'),
        (7,'July'),(8,'August'),(9,'September'),(10,'October'),(11,'November'),(12,'December'),
        (99,'GRAND TOTAL')) t(month_num, month_label)),
rws AS (
  SELECT mm.month_num, mm.month_label, lv.market, false AS is_total, r0, g0, n0, r1, g1, n1
  FROM lv JOIN mm ON lv.month_num = mm.month_num WHERE NOT lv.is_total
  UNION ALL
  SELECT mm.month_num, mm.month_label, NULL, true, r0, g0, n0, r1, g1, n1
  FROM mm LEFT JOIN lv ON lv.month_num = mm.month_num AND lv.is_total),
z AS (SELECT month_num, month_label, market, is_total,
             COALESCE(r0, 0) AS r0, COALESCE(r1, 0) AS r1, COALESCE(g0, 0) AS g0, COALESCE(g1, 0) AS g1,
             COALESCE(n0, 0) AS n0, COALESCE(n1, 0) AS n1 FROM rws)
SELECT month_num, month_label, market, is_total,
  CAST(ROUND(CAST(r0 AS DECIMAL(38,8)), 0) AS DOUBLE) AS revenue_y0,
  CAST(ROUND(CAST(r1 AS DECIMAL(38,8)), 0) AS DOUBLE) AS revenue_y1,
  CAST(ROUND(CAST(r0 - r1 AS DECIMAL(38,8)), 0) AS DOUBLE) AS revenue_diff,
  CAST(ROUND(CAST((r0 - r1) / NULLIF(r1, 0) * 100 AS DECIMAL(38,8)), 2) AS DOUBLE) AS revenue_diff_pct,
  CAST(ROUND(CAST(r0 / NULLIF(g0, 0) AS DECIMAL(38,8)), 2) AS DOUBLE) AS adb_y0,
  CAST(ROUND(CAST(r1 / NULLIF(g1, 0) AS DECIMAL(38,8)), 2) AS DOUBLE) AS adb_y1,
  CAST(ROUND(CAST(r0 / NULLIF(g0, 0) - r1 / NULLIF(g1, 0) AS DECIMAL(38,8)), 2) AS DOUBLE) AS adb_diff,
  n0 AS rn_y0, n1 AS rn_y1, n0 - n1 AS rn_diff,
  CAST(ROUND(CAST((n0 - n1) / NULLIF(n1, 0) * 100 AS DECIMAL(38,8)), 2) AS DOUBLE) AS rn_diff_pct
FROM z
"""

BOB_GRAIN_CTE = OTB_FACT_SQL + """
, bob AS (
  SELECT stay_month, market, stay_year, SUM(revenue) AS bob_revenue, SUM(guests) AS bob_pax, COUNT(*) AS bob_rn
  FROM cut GROUP BY stay_month, market, stay_year)
"""

BOB_BY_MONTH_MARKET_YEAR_SQL = BOB_GRAIN_CTE + "SELECT * FROM bob"
