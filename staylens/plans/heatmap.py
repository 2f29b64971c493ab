"""The forward heat map: room nights and revenue per guest-night of future stays by stay
month, market and room type, and the measures a revenue team reads off it.

One scan builds every grouping level.  Each night is counted under its listed room type and
under the all-rooms line by exploding a two-element array (no second scan, no union), and
one ``groupingSets`` aggregation produces the (month, market, type), (month, type) and
(type) levels with map-side partial aggregation.  Nights whose room-type code is not in the
dictionary feed only the all-rooms line.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylens.functions.columns import clamp01, days_in_month, round_half_away, safe_div, stay_in_years
from staylens.operators.dims import checked_broadcast
from staylens.operators.otb import OTB_FACT_SQL, count_nights, sum_of
from staylens.params import ReportParams

ALL_ROOMS = "ALL"
CELL_KEY = ["month_key", "market", "is_market_total", "room_type"]


def forward_rows(p: ReportParams) -> Column:
    """Raw-column predicate: stays on or after the as-of date within Y1..Y0."""
    return stay_in_years([p.year(1), p.year(0)]) & (F.col("stay_date") >= F.lit(p.as_of))


def with_room_type_id(otb: DataFrame, room_types: DataFrame) -> DataFrame:
    """Add ``room_type_id`` of the exactly matching dictionary code (NULL when unlisted)."""
    dictionary = room_types.select(F.col("code").alias("_code"), "room_type_id")
    return otb.join(checked_broadcast(dictionary), otb["room_type"] == F.col("_code"), "left").drop("_code")


def heatmap_groups(otb: DataFrame, room_types: DataFrame) -> DataFrame:
    """All grouping levels with rn and price, before the cell filter.

    Columns: month_key, market, is_market_total, is_month_total, room_type, rn, price.
    """
    typed = with_room_type_id(otb, room_types)
    exploded = typed.select(
        F.date_format("stay_date", "yyyy-MM").alias("month_key"),
        "market",
        F.explode(F.filter(F.array(F.col("room_type_id"), F.lit(ALL_ROOMS)), lambda x: x.isNotNull())).alias(
            "room_type"
        ),
        "revenue",
        "guests",
        *[c for c in ["nights"] if c in otb.columns],
    )
    g = exploded.groupingSets(
        [["month_key", "market", "room_type"], ["month_key", "room_type"], ["room_type"]],
        "month_key",
        "market",
        "room_type",
    ).agg(
        F.grouping("month_key").alias("gm"),
        F.grouping("market").alias("gk"),
        count_nights(exploded).alias("rn"),
        sum_of("revenue").alias("rev"),
        sum_of("guests").alias("pax"),
    )
    return g.select(
        "month_key",
        "market",
        (F.col("gk") == 1).alias("is_market_total"),
        (F.col("gm") == 1).alias("is_month_total"),
        "room_type",
        "rn",
        round_half_away(safe_div(F.col("rev"), F.col("pax")), 2).alias("price"),
    )


def cell_filter(price: Column, rn: Column) -> Column:
    """A cell is shown when its price is known and nights or price are positive."""
    return price.isNotNull() & ((rn > 0) | (price > 0))


def rn_heatmap_cells(groups: DataFrame) -> DataFrame:
    """Market and all-markets cells that pass the cell filter."""
    cells = groups.filter(~F.col("is_month_total") & cell_filter(F.col("price"), F.col("rn")))
    return cells.select(*CELL_KEY, "rn", "price")


def room_type_ids(room_types: DataFrame) -> list[str]:
    """Dictionary ids in display order; the dictionary is a handful of rows and defines columns."""
    rows = room_types.orderBy("sort_order", "room_type_id").select("room_type_id").collect()
    return [r["room_type_id"] for r in rows]


def rn_heatmap_wide(groups: DataFrame, ids: list[str]) -> DataFrame:
    """Pivot of the grouping levels: an (rn, price) column pair per listed room type and all rooms."""
    keys = ["month_key", "market", "is_market_total", "is_month_total"]
    values = ids + [ALL_ROOMS]
    wide = groups.groupBy(*keys).pivot("room_type", values).agg(F.first("rn").alias("rn"), F.first("price").alias("price"))
    cols = []
    for v in values:
        name = v.lower()
        cols += [F.col(f"{v}_rn").cast("bigint").alias(f"rn_{name}"), F.col(f"{v}_price").alias(f"price_{name}")]
    return wide.select(*keys, *cols)


def unpivot_heatmap_wide(wide: DataFrame, ids: list[str]) -> DataFrame:
    """Long cells back from the pivot, filtered like the cell report."""
    rows = wide.filter(~F.col("is_month_total"))
    entries = [
        F.struct(F.lit(v.upper()).alias("room_type"), F.col(f"rn_{v.lower()}").alias("rn"), F.col(f"price_{v.lower()}").alias("price"))
        for v in ids + [ALL_ROOMS]
    ]
    long = rows.select("month_key", "market", "is_market_total", F.inline(F.array(*entries)))
    return long.filter(cell_filter(F.col("price"), F.col("rn"))).select(*CELL_KEY, "rn", "price")


def rn_period_total(otb: DataFrame) -> DataFrame:
    """One key-value row; no row at all when there is no forward night."""
    total = otb.agg(count_nights(otb).alias("value"))
    return total.filter(F.col("value") > 0).select(F.lit("year_total_rn").alias("key"), "value")


def cell_capacity(room_types: DataFrame) -> DataFrame:
    """Rooms per room-type id plus the all-rooms line (sum of all capacities)."""
    per_type = room_types.select("room_type_id", F.col("capacity").cast("bigint").alias("capacity"))
    total = room_types.agg(F.sum("capacity").cast("bigint").alias("capacity")).select(
        F.lit(ALL_ROOMS).alias("room_type_id"), "capacity"
    )
    return per_type.unionByName(total)


def month_start(month_key: str = "month_key") -> Column:
    """First day of the month of a 'YYYY-MM' key."""
    return F.to_date(F.concat(F.col(month_key), F.lit("-01")))


def occupancy_by_cell(cells: DataFrame, room_types: DataFrame) -> DataFrame:
    """Occupancy % of each cell against rooms of the type (all rooms for ALL) times days."""
    cap = checked_broadcast(cell_capacity(room_types))
    joined = cells.join(cap, cells["room_type"] == cap["room_type_id"], "left")
    days = days_in_month(month_start())
    return joined.select(
        *CELL_KEY, "rn", (safe_div(F.col("rn").cast("double"), F.col("capacity") * days) * 100.0).alias("occupancy_pct")
    )


def estimated_revenue(cells: DataFrame) -> DataFrame:
    """Nights times the cell price, per cell."""
    return cells.select(*CELL_KEY, (F.col("rn") * F.col("price")).alias("est_revenue"))


def heat_intensity(cells: DataFrame) -> DataFrame:
    """Nights relative to the busiest listed room type of the same month and market."""
    rows = cells.filter(~F.col("is_market_total") & (F.col("room_type") != ALL_ROOMS))
    max_rn = F.max("rn").over(Window.partitionBy("month_key", "market"))
    return rows.select(
        "month_key",
        "market",
        "room_type",
        "rn",
        F.coalesce(clamp01(safe_div(F.col("rn").cast("double"), max_rn.cast("double"))), F.lit(0.0)).alias("intensity"),
    )


def _weighted(price: Column, rn: Column):
    """(sum of price*rn, sum of rn) over cells with a positive price."""
    pos = price > 0
    return F.sum(F.when(pos, price * rn)), F.sum(F.when(pos, rn))


def month_room_total(cells: DataFrame, markets: DataFrame) -> DataFrame:
    """``markets``: one column ``market`` of the listed markets (compared exactly)."""
    rows = cells.filter(~F.col("is_market_total")).join(checked_broadcast(markets.distinct()), "market", "left_semi")
    num, den = _weighted(F.col("price"), F.col("rn"))
    return rows.groupBy("month_key", "room_type").agg(
        F.sum("rn").cast("bigint").alias("rn"), safe_div(num, den.cast("double")).alias("price")
    )


def market_room_period_total(cells: DataFrame) -> DataFrame:
    """Per (market, room type) over all months: nights and night-weighted price, rounded."""
    rows = cells.filter(~F.col("is_market_total"))
    num, den = _weighted(F.col("price"), F.col("rn"))
    agg = rows.groupBy("market", "room_type").agg(
        F.sum("rn").cast("bigint").alias("rn"),
        F.coalesce(round_half_away(safe_div(num, den.cast("double"))), F.lit(0.0)).alias("price"),
    )
    return agg.filter(F.col("rn") > 0)


def nights_in_months(cells: DataFrame) -> DataFrame:
    """Total calendar days of the distinct months present in the cells, one row."""
    present = cells.select("month_key").distinct()
    return present.agg(F.coalesce(F.sum(days_in_month(month_start())), F.lit(0)).cast("bigint").alias("nights_open"))


def period_occupancy(period_total: DataFrame, room_types: DataFrame, nights_open: DataFrame | int) -> DataFrame:
    """One row from three one-row inputs, combined by a union and a sum (no join needed)."""
    spark = period_total.sparkSession
    if isinstance(nights_open, int):
        nights_open = spark.range(1).select(F.lit(nights_open).cast("bigint").alias("nights_open"))
    z = F.lit(0).cast("bigint")
    parts = (
        period_total.select(F.col("value").cast("bigint").alias("total_rn"), z.alias("capacity"), z.alias("nights_open"))
        .unionByName(room_types.select(z.alias("total_rn"), F.col("capacity").cast("bigint").alias("capacity"), z.alias("nights_open")))
        .unionByName(nights_open.select(z.alias("total_rn"), z.alias("capacity"), F.col("nights_open").cast("bigint")))
    )
    s = parts.agg(
        F.coalesce(F.sum("total_rn"), z).alias("total_rn"),
        F.coalesce(F.sum("capacity"), z).alias("capacity"),
        F.coalesce(F.sum("nights_open"), z).alias("nights_open"),
    )
    occ = safe_div(F.col("total_rn").cast("double"), (F.col("capacity") * F.col("nights_open")).cast("double")) * 100.0
    return s.select(
        "total_rn", "capacity", "nights_open", F.when(F.col("nights_open") == 0, F.lit(None)).otherwise(occ).alias("occupancy_pct")
    )


def ordered_markets(cells: DataFrame, listed: DataFrame) -> DataFrame:
    """``listed``: (market, position) in business order.  Present markets not listed are left out."""
    present = cells.filter(~F.col("is_market_total")).select("market").distinct()
    kept = listed.join(present, "market", "left_semi")
    ranked = kept.select(
        "market", F.lit(False).alias("is_total"), F.row_number().over(Window.orderBy("position")).cast("int").alias("ordinal")
    )
    total = kept.agg((F.count(F.lit(1)) + 1).cast("int").alias("ordinal")).select(
        F.lit(None).cast("string").alias("market"), F.lit(True).alias("is_total"), "ordinal"
    )
    return ranked.unionByName(total)


def listed_markets(spark, markets: list[str]) -> DataFrame:
    """A market list as (market, position) rows."""
    return spark.createDataFrame([(m, i) for i, m in enumerate(markets)], "market string, position int")


def budget_markets(market_budget: DataFrame) -> DataFrame:
    """Default market list: distinct budget markets in ascending byte order, with positions."""
    d = market_budget.select("market").distinct()
    return d.select("market", F.row_number().over(Window.orderBy("market")).cast("int").alias("position"))


_GROUPS = OTB_FACT_SQL + """
, fwd AS (SELECT o.*, rt.room_type_id FROM otb o LEFT JOIN room_types rt ON rt.code = o.room_type
          WHERE o.stay_date >= DATE '2026-06-15' AND o.stay_year IN (2025, 2026)),
ex AS (SELECT strftime(stay_date, '%Y-%m') AS month_key, market, room_type_id AS room_type, revenue, guests
       FROM fwd WHERE room_type_id IS NOT NULL
       UNION ALL
       SELECT strftime(stay_date, '%Y-%m'), market, 'ALL', revenue, guests FROM fwd),
grp AS (
  SELECT month_key, market, false AS is_market_total, false AS is_month_total, room_type,
         COUNT(*) AS rn, SUM(revenue) AS rev, SUM(guests) AS pax FROM ex GROUP BY month_key, market, room_type
  UNION ALL
  SELECT month_key, NULL, true, false, room_type, COUNT(*), SUM(revenue), SUM(guests) FROM ex GROUP BY month_key, room_type
  UNION ALL
  SELECT NULL, NULL, true, true, room_type, COUNT(*), SUM(revenue), SUM(guests) FROM ex GROUP BY room_type),
g AS (SELECT month_key, market, is_market_total, is_month_total, room_type, rn,
             CAST(ROUND(CAST(rev / NULLIF(pax, 0) AS DECIMAL(38,8)), 2) AS DOUBLE) AS price FROM grp),
cells AS (SELECT month_key, market, is_market_total, room_type, rn, price FROM g
          WHERE NOT is_month_total AND price IS NOT NULL AND (rn > 0 OR price > 0))
"""

RN_HEATMAP_CELLS_SQL = _GROUPS + "SELECT * FROM cells"


def _wide_sql() -> str:
    ids = ["GARDEN_BUNGALOW", "LAND_VIEW", "SEA_VIEW", "FAMILY_BUNGALOW", "FAMILY_ROOM", "SUITE", "ALL"]
    cols = ", ".join(
        f"MAX(CASE WHEN room_type = '{i}' THEN rn END) AS rn_{i.lower()}, "
        f"MAX(CASE WHEN room_type = '{i}' THEN price END) AS price_{i.lower()}"
        for i in ids
    )
    return _GROUPS + f"SELECT month_key, market, is_market_total, is_month_total, {cols} FROM g GROUP BY ALL"


RN_HEATMAP_WIDE_SQL = _wide_sql()
UNPIVOT_HEATMAP_WIDE_SQL = RN_HEATMAP_CELLS_SQL

RN_PERIOD_TOTAL_SQL = OTB_FACT_SQL + """
SELECT 'year_total_rn' AS key, COUNT(*) AS value FROM otb
WHERE stay_date >= DATE '2026-06-15' AND stay_year IN (2025, 2026) HAVING COUNT(*) > 0
"""

OCCUPANCY_BY_CELL_SQL = _GROUPS + """
, cap AS (SELECT room_type_id, capacity FROM room_types UNION ALL SELECT 'ALL', SUM(capacity) FROM room_types)
SELECT c.month_key, c.market, c.is_market_total, c.room_type, c.rn,
       c.rn / (cap.capacity * dayofmonth(last_day(CAST(c.month_key || '-01' AS DATE)))) * 100 AS occupancy_pct
FROM cells c LEFT JOIN cap ON cap.room_type_id = c.room_type
"""

ESTIMATED_REVENUE_SQL = _GROUPS + """
SELECT month_key, market, is_market_total, room_type, rn * price AS est_revenue FROM cells
"""

HEAT_INTENSITY_SQL = _GROUPS + """
, r AS (SELECT * FROM cells WHERE NOT is_market_total AND room_type <> 'ALL'),
mx AS (SELECT month_key, market, MAX(rn) AS max_rn FROM r GROUP BY month_key, market)
SELECT r.month_key, r.market, r.room_type, r.rn,
       CASE WHEN mx.max_rn = 0 THEN 0.0 ELSE LEAST(GREATEST(r.rn / mx.max_rn, 0), 1) END AS intensity
FROM r JOIN mx ON mx.month_key = r.month_key AND mx.market IS NOT DISTINCT FROM r.market
"""

MONTH_ROOM_TOTAL_SQL = _GROUPS + """
SELECT month_key, room_type, SUM(rn) AS rn,
       SUM(CASE WHEN price > 0 THEN price * rn END) / NULLIF(SUM(CASE WHEN price > 0 THEN rn END), 0) AS price
FROM cells WHERE NOT is_market_total AND market IN (SELECT DISTINCT market FROM market_budget)
GROUP BY month_key, room_type
"""

MARKET_ROOM_PERIOD_TOTAL_SQL = _GROUPS + """
SELECT market, room_type, SUM(rn) AS rn,
       COALESCE(CAST(ROUND(CAST(SUM(CASE WHEN price > 0 THEN price * rn END)
                / NULLIF(SUM(CASE WHEN price > 0 THEN rn END), 0) AS DECIMAL(38,8)), 0) AS DOUBLE), 0) AS price
FROM cells WHERE NOT is_market_total
GROUP BY market, room_type HAVING SUM(rn) > 0
"""

PERIOD_OCCUPANCY_SQL = _GROUPS + """
, t AS (SELECT COUNT(*) AS total_rn FROM otb WHERE stay_date >= DATE '2026-06-15' AND stay_year IN (2025, 2026)),
c AS (SELECT SUM(capacity) AS capacity FROM room_types),
n AS (SELECT COALESCE(SUM(dayofmonth(last_day(CAST(month_key || '-01' AS DATE)))), 0) AS nights_open
      FROM (SELECT DISTINCT month_key FROM cells))
SELECT t.total_rn, c.capacity, n.nights_open,
       CASE WHEN n.nights_open = 0 THEN NULL ELSE t.total_rn / (c.capacity * n.nights_open) * 100 END AS occupancy_pct
FROM t, c, n
"""

ORDERED_MARKETS_SQL = _GROUPS + """
, listed AS (SELECT market, row_number() OVER (ORDER BY market) AS position
             FROM (SELECT DISTINCT market FROM market_budget)),
kept AS (SELECT * FROM listed WHERE market IN (SELECT market FROM cells WHERE NOT is_market_total))
SELECT market, false AS is_total, CAST(row_number() OVER (ORDER BY position) AS INTEGER) AS ordinal FROM kept
UNION ALL
SELECT NULL, true, CAST(COUNT(*) + 1 AS INTEGER) FROM kept
"""
