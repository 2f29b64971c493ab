"""The on-the-books (OTB) fact shared by every report.

One row per active night (status = 1) of the room-night extract, repeated extract rows
counted once, with

* ``sale_date``  UTC date of ``sale_time``
* ``revenue``    net amount in the reporting currency: divided by the rate of the sale date
                 for the home market (exact spelling), of the stay date otherwise; NULL when
                 the rate is missing or 0 (the night still counts as a room night)
* ``guests``     adults + children / 2 (NULL when adults is NULL)
* ``los``        departure - arrival in days (0 for day use, negative when inconsistent)

Reports pass their row predicate (stay-year range, sale cut) as ``where``; it is applied to
the raw columns *before* repeated rows are removed, so it reaches the parquet scan and the
de-duplicating shuffle only moves the rows and columns the report needs.  Removing copies
before or after a row filter gives the same result because copies are identical.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.functions.columns import sold_on_or_before, stay_in_years, utc_date
from staylens.params import ReportParams
from staylens.sources.rates import join_rate, rate_dimension

NIGHT_KEY = ["reservation_id", "stay_date"]

OTB_COLUMNS = [
    "reservation_id",
    "stay_date",
    "sale_date",
    "market",
    "agent",
    "room_type",
    "arrival_date",
    "departure_date",
    "los",
    "adults",
    "children",
    "net_amount",
    "revenue",
    "guests",
    "stay_year",
    "stay_month",
]


def distinct_nights(
    room_nights: DataFrame, where: Column | None = None, active_only: bool = True, already_distinct: bool = False
) -> DataFrame:
    """Extract rows, filtered, with repeated (reservation_id, stay_date) copies kept once.

    ``already_distinct`` marks an input that holds each night once (an ingested extract); it is
    then only filtered, without the copy-removing shuffle."""
    df = room_nights
    if active_only:
        df = df.filter(F.col("status") == F.lit(1))
    if where is not None:
        df = df.filter(where)
    return df if already_distinct else df.dropDuplicates(NIGHT_KEY)


def clustered_nights(nights: DataFrame, already_distinct: bool = False) -> DataFrame:
    """Each night once, with its stay year, in partitions that cover few stay dates each.

    Copies of a night lie in the same range, so the shuffle that clusters the rows also brings them together.
    Ranges of (stay date, reservation) balance tasks by sampled row counts and split even one hot date.
    The rows are sorted by stay year first, as files in folders by year need them.
    """
    order = ["stay_year", "stay_date", "reservation_id"]
    rows = nights.withColumn("stay_year", F.year("stay_date"))
    rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    return rows if already_distinct else rows.dropDuplicates(order)


def on_books(p: ReportParams, ks) -> Column:
    """Rows of stay year Yk sold on or before cutoff_k, for every k in ``ks``.

    Written as an outer stay-date range plus one (range AND sale cut) term per year, all on
    raw columns, so both the date bounds and the sale-time bounds are pushed to parquet.
    """
    ks = list(ks)
    outer = stay_in_years([p.year(k) for k in ks])
    per_year = None
    for k in ks:
        term = stay_in_years([p.year(k)]) & sold_on_or_before(p.cutoff(k))
        per_year = term if per_year is None else per_year | term
    return outer & per_year


def enrich(
    nights: DataFrame, rates: DataFrame, rate_rows: int, p: ReportParams, keep_sale_time: bool = False, keep_status: bool = False
) -> DataFrame:
    """Add sale date, revenue in reporting currency, guests, length of stay and calendar keys.

    ``keep_sale_time`` keeps the raw sale instant as a last column, so a stored fact can be
    filtered with the same raw-column predicates the reports use on the extract; ``keep_status``
    keeps the status, for reports on cancelled nights.

    A stay year that the nights already have is passed on as it is: nights sorted by it
    are then written to folders by year without being sorted again.
    """
    with_keys = nights.withColumn("sale_date", utc_date("sale_time")).withColumn(
        "_rate_date",
        F.when(F.col("market") == F.lit(p.home_market), F.col("sale_date")).otherwise(F.col("stay_date")),
    )
    joined = join_rate(with_keys, rates, rate_rows, "_rate_date")
    return joined.select(
        "reservation_id",
        "stay_date",
        "sale_date",
        "market",
        "agent",
        "room_type",
        "arrival_date",
        "departure_date",
        F.datediff("departure_date", "arrival_date").alias("los"),
        "adults",
        "children",
        "net_amount",
        (F.col("net_amount").cast("double") / F.nullif(F.col("rate"), F.lit(0.0))).alias("revenue"),
        (F.col("adults") + F.coalesce(F.col("children"), F.lit(0)) / F.lit(2.0)).alias("guests"),
        F.col("stay_year") if "stay_year" in nights.columns else F.year("stay_date").alias("stay_year"),
        F.month("stay_date").alias("stay_month"),
        *(["sale_time"] if keep_sale_time else []),
        *(["status"] if keep_status else []),
    )


def otb_fact(
    room_nights: DataFrame,
    exchange_rates: DataFrame,
    p: ReportParams,
    where: Column | None = None,
    active_only: bool = True,
    keep_sale_time: bool = False,
    rates: tuple[DataFrame, int] | None = None,
    already_distinct: bool = False,
) -> DataFrame:
    """The enriched fact; ``where`` is a predicate on raw extract columns.  ``rates`` is an
    already checked (dimension, row count) pair; without it the rates are checked here."""
    rates, rate_rows = rates or rate_dimension(exchange_rates, p.currency_id)
    nights = distinct_nights(room_nights, where, active_only, already_distinct)
    return enrich(nights, rates, rate_rows, p, keep_sale_time)


def count_nights(otb: DataFrame, where: Column | None = None) -> Column:
    """Number of nights in an aggregation, of those that meet ``where``.  Rows of the fact are one night
    each; those of sums made of it (see ``plans.books``) say in ``nights`` how many they stand for."""
    if "nights" not in otb.columns:
        return F.count(F.lit(1) if where is None else F.when(where, 1))
    nights = F.col("nights") if where is None else F.when(where, F.col("nights"))
    return F.coalesce(F.sum(nights), F.lit(0))


def sum_of(c: str, where: Column | None = None) -> Column:
    """Sum of ``revenue`` or ``guests``, NULL when there is none; exact for sums made of the fact."""
    return F.sum(F.col(c) if where is None else F.when(where, F.col(c))).cast("double")


def rows_without_rate(otb: DataFrame) -> DataFrame:
    """Quality counter: active nights whose revenue is NULL for lack of a usable rate."""
    return otb.agg(
        F.count(F.lit(1)).alias("active"),
        F.count(F.when(F.col("revenue").isNull(), 1)).alias("active_without_rate"),
    )


# DuckDB text of the same fact for the default parameters, the shared prefix of the SQL the
# tests compare each report with: two rate joins (one per date role) instead of one keyed join.
OTB_FACT_SQL = """
WITH rn AS (SELECT DISTINCT * FROM room_nights),
rates AS (SELECT DISTINCT rate_date, rate FROM exchange_rates WHERE currency_id = 1013),
otb AS (
  SELECT n.reservation_id, n.stay_date, CAST(timezone('UTC', n.sale_time) AS DATE) AS sale_date,
         n.market, n.agent, n.room_type, n.arrival_date, n.departure_date,
         CAST(n.departure_date - n.arrival_date AS INTEGER) AS los, n.adults, n.children, n.net_amount,
         CAST(n.net_amount AS DOUBLE) / NULLIF(CASE WHEN n.market = 'Local' THEN xs.rate ELSE xd.rate END, 0) AS revenue,
         n.adults + COALESCE(n.children, 0) / 2.0 AS guests,
         CAST(year(n.stay_date) AS INTEGER) AS stay_year, CAST(month(n.stay_date) AS INTEGER) AS stay_month
  FROM rn n
  LEFT JOIN rates xs ON xs.rate_date = CAST(timezone('UTC', n.sale_time) AS DATE)
  LEFT JOIN rates xd ON xd.rate_date = n.stay_date
  WHERE n.status = 1),
cut AS (
  SELECT * FROM otb
  WHERE (stay_year = 2026 AND sale_date <= DATE '2026-06-15')
     OR (stay_year = 2025 AND sale_date <= DATE '2025-06-15')
     OR (stay_year = 2024 AND sale_date <= DATE '2024-06-15')
     OR (stay_year = 2023 AND sale_date <= DATE '2023-06-15')
     OR (stay_year = 2022 AND sale_date <= DATE '2022-06-15'))
"""

BUILD_OTB_FACT_SQL = OTB_FACT_SQL + "SELECT * FROM otb"
