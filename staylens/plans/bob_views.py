"""Views over the (month, market, year) on-the-books grain: yearly totals and KPIs, monthly
series over chosen markets, a one-month market breakdown, per-market year-over-year change
and market shares.

All inputs are the already aggregated grain (months x markets x years), so these are small
plans; the dense axes come from exploding a fixed array of years per market rather than from
joining two data sets without a key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylens.functions.columns import pct_change, safe_div
from staylens.operators.grid import year_months
from staylens.params import ReportParams
from staylens.plans.bob import BOB_GRAIN_CTE

METRICS = ["revenue", "rn", "adb"]


def _years_array(p: ReportParams):
    return F.array(*[F.lit(y) for y in sorted(p.years)])


def _years_df(spark, p: ReportParams) -> DataFrame:
    return spark.range(1).select(F.explode(_years_array(p)).alias("stay_year"))


def named_markets(bob: DataFrame) -> DataFrame:
    """Rows whose market is neither NULL nor the empty string."""
    return bob.filter(F.col("market").isNotNull() & (F.col("market") != F.lit("")))


def bob_year_totals(bob: DataFrame, p: ReportParams) -> DataFrame:
    """Dense five years: summed revenue, guests, nights; revenue per guest (0 when no guests)."""
    agg = bob.groupBy("stay_year").agg(
        F.sum(F.coalesce(F.col("bob_revenue"), F.lit(0.0))).alias("revenue"),
        F.sum("bob_pax").alias("guests"),
        F.sum("bob_rn").alias("rn"),
    )
    # at most one row per stay year: a bounded broadcast
    out = _years_df(bob.sparkSession, p).join(F.broadcast(agg), "stay_year", "left")
    rev = F.coalesce(F.col("revenue"), F.lit(0.0))
    guests = F.coalesce(F.col("guests"), F.lit(0.0))
    return out.select(
        "stay_year",
        rev.alias("revenue"),
        guests.alias("guests"),
        F.coalesce(F.col("rn"), F.lit(0)).cast("bigint").alias("rn"),
        F.coalesce(safe_div(rev, guests), F.lit(0.0)).alias("adb"),
    )


def bob_kpi_yoy(totals: DataFrame) -> DataFrame:
    """Per (year, metric): value and % change against the previous year (NULL when none or 0)."""
    long = totals.select(
        "stay_year",
        F.inline(
            F.array(
                F.struct(F.lit("revenue").alias("metric"), F.col("revenue").cast("double").alias("value")),
                F.struct(F.lit("rn").alias("metric"), F.col("rn").cast("double").alias("value")),
                F.struct(F.lit("adb").alias("metric"), F.col("adb").cast("double").alias("value")),
            )
        ),
    )
    prev = F.lag("value").over(Window.partitionBy("metric").orderBy("stay_year"))
    return long.select("stay_year", "metric", "value", pct_change(F.col("value"), prev).alias("yoy_pct"))


def bob_monthly_series(bob: DataFrame, p: ReportParams, markets: list[str] | None = None) -> DataFrame:
    """Dense (year, month) series over the chosen markets (NULL and empty markets never count)."""
    rows = named_markets(bob)
    if markets is not None:
        rows = rows.filter(F.col("market").isin(list(markets)))
    agg = rows.groupBy("stay_year", "stay_month").agg(
        F.sum(F.coalesce(F.col("bob_revenue"), F.lit(0.0))).alias("revenue"),
        F.sum("bob_rn").alias("rn"),
        F.sum("bob_pax").alias("pax"),
    )
    # one row per (year, month) of the grid at most: a bounded broadcast
    out = year_months(bob.sparkSession, sorted(p.years)).join(F.broadcast(agg), ["stay_year", "stay_month"], "left")
    rev = F.coalesce(F.col("revenue"), F.lit(0.0))
    return out.select(
        "stay_year",
        "stay_month",
        rev.alias("revenue"),
        F.coalesce(F.col("rn"), F.lit(0)).cast("bigint").alias("rn"),
        F.coalesce(safe_div(rev, F.col("pax")), F.lit(0.0)).alias("adb"),
    )


def _dense_market_years(cells: DataFrame, p: ReportParams) -> DataFrame:
    """Every (market, stay_year) of the markets in ``cells`` with that year's values or NULLs.

    ``cells`` holds (market, stay_year, revenue, rn, pax) for some years.  Each market's
    years are gathered into a map of at most n_years entries and exploded over the fixed year
    axis, so the grid needs no second pass over the data and no join.
    """
    per_market = cells.groupBy("market").agg(
        F.map_from_entries(
            F.collect_list(F.struct("stay_year", F.struct("revenue", "rn", "pax")))
        ).alias("by_year")
    )
    dense = per_market.select("market", "by_year", F.explode(_years_array(p)).alias("stay_year"))
    v = F.element_at(F.col("by_year"), F.col("stay_year"))
    return dense.select("market", "stay_year", v["revenue"].alias("revenue"), v["rn"].alias("rn"), v["pax"].alias("pax"))


def bob_market_breakdown(bob: DataFrame, p: ReportParams, month: int = 7) -> DataFrame:
    """Markets are those present in any month; values are for ``month`` (0 when absent)."""
    in_month = F.col("stay_month") == F.lit(month)
    cells = named_markets(bob).groupBy("market", "stay_year").agg(
        F.sum(F.when(in_month, F.coalesce(F.col("bob_revenue"), F.lit(0.0)))).alias("revenue"),
        F.sum(F.when(in_month, F.col("bob_rn"))).alias("rn"),
        F.sum(F.when(in_month, F.col("bob_pax"))).alias("pax"),
    )
    out = _dense_market_years(cells, p)
    rev = F.coalesce(F.col("revenue"), F.lit(0.0))
    pax = F.coalesce(F.col("pax"), F.lit(0.0))
    adb = F.when((pax == 0) | (rev == 0), F.lit(0.0)).otherwise(rev / pax)
    return out.select(
        "market", "stay_year", rev.alias("revenue"), F.coalesce(F.col("rn"), F.lit(0)).cast("bigint").alias("rn"), adb.alias("adb")
    )


def bob_yoy_by_market(bob: DataFrame, p: ReportParams) -> DataFrame:
    """Per (market, year, metric): % change against the previous year, 0 when the previous is 0."""
    per_year = named_markets(bob).groupBy("market", "stay_year").agg(
        F.sum(F.coalesce(F.col("bob_revenue"), F.lit(0.0))).alias("revenue"),
        F.sum("bob_rn").alias("rn"),
        F.sum("bob_pax").alias("pax"),
    )
    dense = _dense_market_years(per_year, p)
    rev = F.coalesce(F.col("revenue"), F.lit(0.0))
    pax = F.coalesce(F.col("pax"), F.lit(0.0))
    vals = dense.select(
        "market",
        "stay_year",
        rev.alias("revenue"),
        F.coalesce(F.col("rn"), F.lit(0)).cast("double").alias("rn"),
        F.coalesce(safe_div(rev, pax), F.lit(0.0)).alias("adb"),
    )
    long = vals.select(
        "market",
        "stay_year",
        F.inline(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("value")) for m in METRICS])),
    )
    prev = F.lag("value").over(Window.partitionBy("market", "metric").orderBy("stay_year"))
    with_prev = long.select("market", "stay_year", "metric", "value", prev.alias("prev"))
    pct = F.when(F.col("prev") == 0, F.lit(0.0)).otherwise((F.col("value") - F.col("prev")) / F.col("prev") * 100.0)
    return with_prev.filter(F.col("stay_year") > F.lit(min(p.years))).select("market", "stay_year", "metric", pct.alias("pct_change"))


def market_mix_share(bob: DataFrame) -> DataFrame:
    """Each market's share of its month's nights and revenue."""
    w = Window.partitionBy("stay_year", "stay_month")
    return bob.select(
        "stay_year",
        "stay_month",
        "market",
        safe_div(F.col("bob_rn").cast("double"), F.sum("bob_rn").over(w).cast("double")).alias("rn_share"),
        safe_div(F.col("bob_revenue"), F.sum("bob_revenue").over(w)).alias("revenue_share"),
    )


_BOB = BOB_GRAIN_CTE
_YEARS = ", yrs AS (SELECT * FROM (VALUES (2022), (2023), (2024), (2025), (2026)) t(stay_year))\n"

_TOTALS = _BOB + _YEARS + """
, a AS (SELECT stay_year, SUM(COALESCE(bob_revenue, 0)) AS revenue, SUM(bob_pax) AS guests, SUM(bob_rn) AS rn FROM bob GROUP BY 1),
t AS (SELECT y.stay_year, COALESCE(a.revenue, 0) AS revenue, COALESCE(a.guests, 0) AS guests, COALESCE(a.rn, 0) AS rn,
             COALESCE(COALESCE(a.revenue, 0) / NULLIF(COALESCE(a.guests, 0), 0), 0) AS adb
      FROM yrs y LEFT JOIN a USING (stay_year))
"""

BOB_YEAR_TOTALS_SQL = _TOTALS + "SELECT * FROM t"

BOB_KPI_YOY_SQL = _TOTALS + """
, l AS (SELECT stay_year, 'revenue' AS metric, revenue AS value FROM t UNION ALL
        SELECT stay_year, 'rn', CAST(rn AS DOUBLE) FROM t UNION ALL SELECT stay_year, 'adb', adb FROM t)
SELECT stay_year, metric, value,
       (value - lag(value) OVER (PARTITION BY metric ORDER BY stay_year))
         / NULLIF(lag(value) OVER (PARTITION BY metric ORDER BY stay_year), 0) * 100 AS yoy_pct
FROM l
"""

BOB_MONTHLY_SERIES_SQL = _BOB + _YEARS + """
, a AS (SELECT stay_year, stay_month, SUM(COALESCE(bob_revenue, 0)) AS revenue, SUM(bob_rn) AS rn, SUM(bob_pax) AS pax
        FROM bob WHERE market IS NOT NULL AND market <> '' GROUP BY 1, 2)
SELECT y.stay_year, m.stay_month, COALESCE(a.revenue, 0) AS revenue, COALESCE(a.rn, 0) AS rn,
       COALESCE(COALESCE(a.revenue, 0) / NULLIF(a.pax, 0), 0) AS adb
FROM yrs y CROSS JOIN range(1, 13) m(stay_month) LEFT JOIN a ON a.stay_year = y.stay_year AND a.stay_month = m.stay_month
"""

BOB_MARKET_BREAKDOWN_SQL = _BOB + _YEARS + """
, mk AS (SELECT DISTINCT market FROM bob WHERE market IS NOT NULL AND market <> ''),
a AS (SELECT market, stay_year, SUM(COALESCE(bob_revenue, 0)) AS revenue, SUM(bob_rn) AS rn, SUM(bob_pax) AS pax
      FROM bob WHERE stay_month = 7 GROUP BY 1, 2)
SELECT mk.market, y.stay_year, COALESCE(a.revenue, 0) AS revenue, COALESCE(a.rn, 0) AS rn,
       CASE WHEN COALESCE(a.pax, 0) = 0 OR COALESCE(a.revenue, 0) = 0 THEN 0 ELSE a.revenue / a.pax END AS adb
FROM mk CROSS JOIN yrs y LEFT JOIN a ON a.market = mk.market AND a.stay_year = y.stay_year
"""

BOB_YOY_BY_MARKET_SQL = _BOB + _YEARS + """
, mk AS (SELECT DISTINCT market FROM bob WHERE market IS NOT NULL AND market <> ''),
a AS (SELECT market, stay_year, SUM(COALESCE(bob_revenue, 0)) AS revenue, SUM(bob_rn) AS rn, SUM(bob_pax) AS pax
      FROM bob GROUP BY 1, 2),
v AS (SELECT mk.market, y.stay_year, COALESCE(a.revenue, 0) AS revenue, CAST(COALESCE(a.rn, 0) AS DOUBLE) AS rn,
             COALESCE(COALESCE(a.revenue, 0) / NULLIF(COALESCE(a.pax, 0), 0), 0) AS adb
      FROM mk CROSS JOIN yrs y LEFT JOIN a ON a.market = mk.market AND a.stay_year = y.stay_year),
l AS (SELECT market, stay_year, 'revenue' AS metric, revenue AS value FROM v UNION ALL
      SELECT market, stay_year, 'rn', rn FROM v UNION ALL SELECT market, stay_year, 'adb', adb FROM v),
c AS (SELECT cur.market, cur.stay_year, cur.metric, cur.value, prv.value AS prev
      FROM l cur JOIN l prv ON prv.market = cur.market AND prv.metric = cur.metric AND prv.stay_year = cur.stay_year - 1)
SELECT market, stay_year, metric, CASE WHEN prev = 0 THEN 0 ELSE (value - prev) / prev * 100 END AS pct_change FROM c
"""

MARKET_MIX_SHARE_SQL = _BOB + """
SELECT stay_year, stay_month, market,
       bob_rn / SUM(bob_rn) OVER (PARTITION BY stay_year, stay_month) AS rn_share,
       bob_revenue / NULLIF(SUM(bob_revenue) OVER (PARTITION BY stay_year, stay_month), 0) AS revenue_share
FROM bob
"""
