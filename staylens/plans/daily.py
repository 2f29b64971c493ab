"""Top source markets and the daily on-the-books reports focused on them.

The market ranking is a top-N over the per-market aggregate: ``orderBy(...).limit(n)``
plans as a distributed take-ordered (each task keeps its best n, the driver merges n per
task), never a single-partition window over all markets.  The ranked list has at most n
rows, which is the proven size bound that lets it be broadcast into the joins below.
The NULL market may hold a place in the ranking but matches no row in the joins, so a
report may show fewer than n markets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylens.operators.otb import OTB_FACT_SQL, count_nights
from staylens.params import ReportParams


def topn_markets(otb_y0: DataFrame, n: int = 15) -> DataFrame:
    """``otb_y0``: on-the-books rows of Y0.  Rank by room nights desc, market asc, NULL last."""
    per_market = otb_y0.groupBy("market").agg(count_nights(otb_y0).alias("total_rn"))
    order = [F.desc("total_rn"), F.asc_nulls_last("market")]
    top = per_market.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "market", "total_rn"
    )


def focus_markets(top: DataFrame) -> DataFrame:
    """Non-NULL markets of a top-N list with their totals, broadcast-ready (at most N rows)."""
    return F.broadcast(top.filter(F.col("market").isNotNull()).select("market", F.col("total_rn").alias("market_total")))


def today_rn_by_month_market(otb_today: DataFrame, top: DataFrame) -> DataFrame:
    """Nights sold on the as-of day per (month, ranked market), with the market total; by month, the
    largest market first."""
    rows = otb_today.join(focus_markets(top), "market")
    return rows.groupBy("stay_month", "market").agg(
        count_nights(rows).alias("rn"), F.first("market_total").alias("market_total")
    ).orderBy("stay_month", F.desc("market_total"), "market")


def daily_market_rn(otb_y0: DataFrame, top: DataFrame) -> DataFrame:
    """Current-year nights per (stay date, ranked market), with the market total; by date, the largest
    market first."""
    rows = otb_y0.join(focus_markets(top), "market")
    return rows.groupBy("stay_date", "market").agg(
        count_nights(rows).alias("rn_count"), F.first("market_total").alias("market_total")
    ).orderBy("stay_date", F.desc("market_total"), "market")


def month_day(c: str = "stay_date"):
    """'MM-DD' of a date column."""
    return F.date_format(F.col(c), "MM-dd")


def daily_markets(top: DataFrame) -> DataFrame:
    """Markets present in the current daily report: the non-NULL ranked markets (each has rows)."""
    return focus_markets(top).select("market")


def daily_market_rn_prior(otb_y1: DataFrame, markets: DataFrame) -> DataFrame:
    """Same markets as the current daily report (see ``daily_markets``)."""
    rows = otb_y1.join(F.broadcast(markets), "market", "left_semi")
    return rows.groupBy(month_day().alias("month_day"), "market").agg(count_nights(rows).alias("rn_count"))


def daily_rn_totals_prior(otb_prior: DataFrame, markets: DataFrame) -> DataFrame:
    """``otb_prior``: on-the-books rows of Y1..Y4, each at its own cutoff."""
    rows = otb_prior.join(F.broadcast(markets), "market", "left_semi")
    return rows.groupBy("stay_year", month_day().alias("month_day")).agg(count_nights(rows).alias("total_rn"))


_TOP = OTB_FACT_SQL + """
, y0 AS (SELECT * FROM cut WHERE stay_year = 2026),
ranked AS (
  SELECT CAST(row_number() OVER (ORDER BY COUNT(*) DESC, market ASC NULLS LAST) AS INTEGER) AS rank,
         market, COUNT(*) AS total_rn
  FROM y0 GROUP BY market),
top AS (SELECT * FROM ranked WHERE rank <= 15),
focus AS (SELECT market, total_rn AS market_total FROM top WHERE market IS NOT NULL),
daily AS (
  SELECT y0.stay_date, y0.market, COUNT(*) AS rn_count, MAX(f.market_total) AS market_total
  FROM y0 JOIN focus f ON f.market = y0.market GROUP BY y0.stay_date, y0.market)
"""

TOPN_MARKETS_SQL = _TOP + "SELECT rank, market, total_rn FROM top"

TODAY_RN_BY_MONTH_MARKET_SQL = _TOP + """
SELECT o.stay_month, o.market, COUNT(*) AS rn, MAX(f.market_total) AS market_total
FROM otb o JOIN focus f ON f.market = o.market
WHERE o.sale_date = DATE '2026-06-15' AND o.stay_year = 2026
GROUP BY o.stay_month, o.market
"""

DAILY_MARKET_RN_SQL = _TOP + "SELECT * FROM daily"

DAILY_MARKET_RN_PRIOR_SQL = _TOP + """
SELECT strftime(stay_date, '%m-%d') AS month_day, market, COUNT(*) AS rn_count
FROM cut WHERE stay_year = 2025 AND market IN (SELECT market FROM daily)
GROUP BY 1, 2
"""

DAILY_RN_TOTALS_PRIOR_SQL = _TOP + """
SELECT stay_year, strftime(stay_date, '%m-%d') AS month_day, COUNT(*) AS total_rn
FROM cut WHERE stay_year BETWEEN 2022 AND 2025 AND market IN (SELECT market FROM daily)
GROUP BY 1, 2
"""
