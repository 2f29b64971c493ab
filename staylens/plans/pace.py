"""Booking pace, annual revenue, agent ranking and per-market yearly totals.

Booking pace counts the nights picked up in two 15-day sale windows before the as-of date
and before the same day last year; the four windows are conditional counts over one scan
whose sale-time bounds are pushed to the parquet reader.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylens.functions.columns import round_half_away, sold_after, sold_on_or_before, stay_in_years
from staylens.operators.grid import months
from staylens.operators.otb import OTB_FACT_SQL, count_nights, sum_of
from staylens.params import ReportParams


def pace_rows(p: ReportParams) -> Column:
    """Raw-column predicate of the rows any pace window can count."""
    t0, t1 = p.as_of, p.cutoff(1)
    y0 = stay_in_years([p.year(0)]) & sold_after(t0 - timedelta(days=30))
    y1 = stay_in_years([p.year(1)]) & sold_after(t1 - timedelta(days=30)) & sold_on_or_before(t1)
    return stay_in_years([p.year(1), p.year(0)]) & (y0 | y1)


PACE_COUNTS = ["rn_16_30_y0", "rn_last_15_y0", "rn_16_30_y1", "rn_last_15_y1"]
CHANNELS = ["direct", "agent"]


def _pace_counts(otb: DataFrame, p: ReportParams) -> list[Column]:
    """Nights picked up in each of the four sale windows."""
    t0, t1 = p.as_of, p.cutoff(1)
    sd, sy = F.col("sale_date"), F.col("stay_year")

    def between(lo, hi):  # lo < sale_date <= hi
        return (sd > F.lit(lo)) & (sd <= F.lit(hi))

    y0, y1 = sy == F.lit(p.year(0)), sy == F.lit(p.year(1))
    windows = [
        y0 & between(t0 - timedelta(days=30), t0 - timedelta(days=15)),
        y0 & (sd > F.lit(t0 - timedelta(days=15))),
        y1 & between(t1 - timedelta(days=30), t1 - timedelta(days=15)),
        y1 & between(t1 - timedelta(days=15), t1),
    ]
    return [count_nights(otb, w).alias(c) for w, c in zip(windows, PACE_COUNTS, strict=True)]


def _pace_or_zero() -> list[Column]:
    return [F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in PACE_COUNTS]


def booking_pace(otb: DataFrame, p: ReportParams) -> DataFrame:
    """``otb``: rows of ``pace_rows``.  Dense 12 months, conditional counts per window."""
    agg = otb.groupBy("stay_month").agg(*_pace_counts(otb, p))
    # at most 12 rows (one per month): a bounded broadcast
    out = months(otb.sparkSession).join(F.broadcast(agg), "stay_month", "left")
    return out.select("stay_month", "month_label", *_pace_or_zero())


def channel_pace(otb: DataFrame, p: ReportParams) -> DataFrame:
    """``booking_pace`` split by direct bookings (no agent) and agents; dense 12 months each."""
    channel = F.when(F.col("agent").isNull(), F.lit("direct")).otherwise(F.lit("agent"))
    agg = otb.groupBy("stay_month", channel.alias("channel")).agg(*_pace_counts(otb, p))
    grid = months(otb.sparkSession).withColumn("channel", F.explode(F.array(*[F.lit(c) for c in CHANNELS])))
    # at most 24 rows: a bounded broadcast
    out = grid.join(F.broadcast(agg), ["stay_month", "channel"], "left")
    return out.select("stay_month", "month_label", "channel", *_pace_or_zero())


def market_pickup_rows(p: ReportParams, days: int = 30) -> Column:
    """Raw-column predicate: current-year stays sold in the last ``days`` days, and last
    year's stays sold in the same days before its cutoff."""
    t0, t1 = p.as_of, p.cutoff(1)
    y0 = stay_in_years([p.year(0)]) & sold_after(t0 - timedelta(days=days)) & sold_on_or_before(t0)
    y1 = stay_in_years([p.year(1)]) & sold_after(t1 - timedelta(days=days)) & sold_on_or_before(t1)
    return stay_in_years([p.year(1), p.year(0)]) & (y0 | y1)


def market_pickup(otb: DataFrame, p: ReportParams, short: int = 7, long: int = 30) -> DataFrame:
    """Per market: nights and revenue picked up in the last ``short`` and ``long`` sale days
    for current-year stays, and in the same windows before last year's cutoff."""
    t0, t1 = p.as_of, p.cutoff(1)
    sd, sy = F.col("sale_date"), F.col("stay_year")
    aggs = []
    for k, t in ((0, t0), (1, t1)):
        in_year = sy == F.lit(p.year(k))
        for n in (short, long):
            window = in_year & (sd > F.lit(t - timedelta(days=n))) & (sd <= F.lit(t))
            aggs += [
                F.count(F.when(window, 1)).alias(f"rn_{n}d_y{k}"),
                F.coalesce(F.sum(F.when(window, F.col("revenue"))), F.lit(0.0)).alias(f"revenue_{n}d_y{k}"),
            ]
    return otb.groupBy("market").agg(*aggs)


def annual_revenue(otb_y0: DataFrame) -> DataFrame:
    """One row: current-year revenue on the books, rounded (0 when none)."""
    return otb_y0.agg(F.coalesce(round_half_away(sum_of("revenue")), F.lit(0.0)).alias("total_revenue_y0"))


def clean_market(c: str = "market") -> Column:
    """Trimmed market; NULL, empty or blank becomes 'Other'; case kept."""
    return F.coalesce(F.nullif(F.trim(F.col(c)), F.lit("")), F.lit("Other"))


def agent_performance(otb: DataFrame, p: ReportParams) -> DataFrame:
    """``otb``: on-the-books rows of Y0 and Y1 with a non-NULL agent.

    One aggregation at (agent, market) grain; agent totals and the top-N are derived from
    that small result, which Spark computes once and reuses for both branches.
    """
    y0, y1 = F.col("stay_year") == F.lit(p.year(0)), F.col("stay_year") == F.lit(p.year(1))
    detail = otb.groupBy("agent", clean_market().alias("market")).agg(
        sum_of("revenue", y0).alias("r0"),
        sum_of("revenue", y1).alias("r1"),
    )
    totals = detail.groupBy("agent").agg(F.sum("r0").alias("total"))
    order = [F.desc_nulls_last("total"), F.asc("agent")]
    top = totals.orderBy(*order).limit(p.top_agents)
    ranked = top.select("agent", F.row_number().over(Window.orderBy(*order)).cast("int").alias("agent_order"))
    return detail.join(F.broadcast(ranked), "agent").select(
        "agent",
        "market",
        round_half_away(F.col("r0")).alias("revenue_y0"),
        round_half_away(F.col("r1")).alias("revenue_y1"),
        "agent_order",
    )


def market_yearly(otb: DataFrame, p: ReportParams) -> DataFrame:
    """``otb``: on-the-books rows of Y0..Y4 with a non-NULL market."""
    aggs = []
    for k in range(p.n_years):
        is_k = F.col("stay_year") == F.lit(p.year(k))
        aggs.append(F.coalesce(round_half_away(sum_of("revenue", is_k)), F.lit(0.0)).alias(f"revenue_y{k}"))
    for k in range(p.n_years):
        is_k = F.col("stay_year") == F.lit(p.year(k))
        aggs.append(count_nights(otb, is_k).alias(f"rn_y{k}"))
    return otb.groupBy("market").agg(*aggs)


BOOKING_PACE_SQL = OTB_FACT_SQL + """
, m AS (SELECT * FROM (VALUES (1,'Jan'),(2,'Feb'),(3,'Mar'),(4,'Apr'),(5,'May'),(6,'Jun'),
                            (7,'Jul'),(8,'Aug'),(9,'Sep'),(10,'Oct'),(11,'Nov'),(12,'Dec')) t(stay_month, month_label)),
a AS (SELECT stay_month, COUNT(*) AS n FROM otb WHERE stay_year = 2026
        AND sale_date > DATE '2026-06-15' - INTERVAL 30 DAY AND sale_date <= DATE '2026-06-15' - INTERVAL 15 DAY GROUP BY 1),
b AS (SELECT stay_month, COUNT(*) AS n FROM otb WHERE stay_year = 2026
        AND sale_date > DATE '2026-06-15' - INTERVAL 15 DAY GROUP BY 1),
c AS (SELECT stay_month, COUNT(*) AS n FROM otb WHERE stay_year = 2025
        AND sale_date > DATE '2025-06-15' - INTERVAL 30 DAY AND sale_date <= DATE '2025-06-15' - INTERVAL 15 DAY GROUP BY 1),
d AS (SELECT stay_month, COUNT(*) AS n FROM otb WHERE stay_year = 2025
        AND sale_date > DATE '2025-06-15' - INTERVAL 15 DAY AND sale_date <= DATE '2025-06-15' GROUP BY 1)
SELECT m.stay_month, m.month_label, COALESCE(a.n, 0) AS rn_16_30_y0, COALESCE(b.n, 0) AS rn_last_15_y0,
       COALESCE(c.n, 0) AS rn_16_30_y1, COALESCE(d.n, 0) AS rn_last_15_y1
FROM m LEFT JOIN a USING (stay_month) LEFT JOIN b USING (stay_month)
       LEFT JOIN c USING (stay_month) LEFT JOIN d USING (stay_month)
"""

CHANNEL_PACE_SQL = OTB_FACT_SQL + """
, c AS (SELECT *, CASE WHEN agent IS NULL THEN 'direct' ELSE 'agent' END AS channel FROM otb),
g AS (SELECT CAST(m AS INTEGER) AS stay_month, channel FROM range(1, 13) r(m), (VALUES ('direct'), ('agent')) h(channel))
SELECT g.stay_month, strftime(make_date(2026, g.stay_month, 1), '%b') AS month_label, g.channel,
       COUNT(*) FILTER (WHERE stay_year = 2026 AND sale_date > DATE '2026-05-16' AND sale_date <= DATE '2026-05-31') AS rn_16_30_y0,
       COUNT(*) FILTER (WHERE stay_year = 2026 AND sale_date > DATE '2026-05-31') AS rn_last_15_y0,
       COUNT(*) FILTER (WHERE stay_year = 2025 AND sale_date > DATE '2025-05-16' AND sale_date <= DATE '2025-05-31') AS rn_16_30_y1,
       COUNT(*) FILTER (WHERE stay_year = 2025 AND sale_date > DATE '2025-05-31' AND sale_date <= DATE '2025-06-15') AS rn_last_15_y1
FROM g LEFT JOIN c ON c.stay_month = g.stay_month AND c.channel = g.channel
GROUP BY ALL
"""

ANNUAL_REVENUE_SQL = OTB_FACT_SQL + """
SELECT COALESCE(CAST(ROUND(CAST(SUM(revenue) AS DECIMAL(38,8)), 0) AS DOUBLE), 0) AS total_revenue_y0
FROM cut WHERE stay_year = 2026
"""

AGENT_PERFORMANCE_SQL = OTB_FACT_SQL + """
, a AS (SELECT * FROM cut WHERE stay_year IN (2025, 2026) AND agent IS NOT NULL),
tot AS (SELECT agent, SUM(CASE WHEN stay_year = 2026 THEN revenue END) AS total FROM a GROUP BY agent),
rk AS (SELECT agent, CAST(row_number() OVER (ORDER BY total DESC NULLS LAST, agent ASC) AS INTEGER) AS agent_order FROM tot)
SELECT a.agent, COALESCE(NULLIF(TRIM(a.market, ' '), ''), 'Other') AS market,
       CAST(ROUND(CAST(SUM(CASE WHEN stay_year = 2026 THEN revenue END) AS DECIMAL(38,8)), 0) AS DOUBLE) AS revenue_y0,
       CAST(ROUND(CAST(SUM(CASE WHEN stay_year = 2025 THEN revenue END) AS DECIMAL(38,8)), 0) AS DOUBLE) AS revenue_y1,
       MAX(rk.agent_order) AS agent_order
FROM a JOIN rk ON rk.agent = a.agent AND rk.agent_order <= 20
GROUP BY a.agent, 2
"""


def _market_yearly_sql() -> str:
    rev = ", ".join(
        f"COALESCE(CAST(ROUND(CAST(SUM(CASE WHEN stay_year = {2026 - k} THEN revenue END) AS DECIMAL(38,8)), 0) AS DOUBLE), 0) AS revenue_y{k}"
        for k in range(5)
    )
    rn = ", ".join(f"COUNT(CASE WHEN stay_year = {2026 - k} THEN 1 END) AS rn_y{k}" for k in range(5))
    return OTB_FACT_SQL + f"SELECT market, {rev}, {rn} FROM cut WHERE market IS NOT NULL GROUP BY market"


MARKET_YEARLY_SQL = _market_yearly_sql()


def _market_pickup_sql() -> str:
    cols = []
    for k, (y, t) in enumerate(((2026, "2026-06-15"), (2025, "2025-06-15"))):
        for n in (7, 30):
            w = f"stay_year = {y} AND sale_date > DATE '{t}' - INTERVAL {n} DAY AND sale_date <= DATE '{t}'"
            cols.append(f"COUNT(*) FILTER (WHERE {w}) AS rn_{n}d_y{k}")
            cols.append(f"COALESCE(SUM(revenue) FILTER (WHERE {w}), 0) AS revenue_{n}d_y{k}")
    where = ("(stay_year = 2026 AND sale_date > DATE '2026-06-15' - INTERVAL 30 DAY AND sale_date <= DATE '2026-06-15') "
             "OR (stay_year = 2025 AND sale_date > DATE '2025-06-15' - INTERVAL 30 DAY AND sale_date <= DATE '2025-06-15')")
    return OTB_FACT_SQL + f"SELECT market, {', '.join(cols)} FROM otb WHERE {where} GROUP BY market"


MARKET_PICKUP_SQL = _market_pickup_sql()
