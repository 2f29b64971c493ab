"""Reports on the raw extract itself: lead times, stay lengths, cancellations, spelling
variants, rebuilt stays, data quality, room-type normalisation and approximate sketches.

These read room nights of every status (or only active ones) with repeated copies removed by
the key shuffle of ``distinct_nights``; distinct counts of reservations are grouped with the
reservation id inside the shuffle key, so a market or agent holding a large share of all rows
does not land in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.functions.columns import utc_date
from staylens.operators.dims import checked_broadcast
from staylens.operators.otb import NIGHT_KEY
from staylens.params import ReportParams
from staylens.sources.rates import join_rate

# Lead-time bands in days between booking and arrival, as (label, lowest lead) in order.
LEAD_BANDS = [("0-7", 0), ("8-30", 8), ("31-60", 31), ("61-90", 61), ("91-180", 91), ("181+", 181)]


def lead_band(lead: Column) -> Column:
    """Lead-time band label of a lead in days ('negative' below zero)."""
    band = F.when(lead < 0, F.lit("negative"))
    for label, low in reversed(LEAD_BANDS):
        band = band.when(lead >= low, F.lit(label))
    return band


def booking_lead_time_profile(nights: DataFrame) -> DataFrame:
    """``nights``: distinct active extract rows."""
    lead = F.datediff(F.col("arrival_date"), utc_date("sale_time"))
    rows = nights.select("reservation_id", "market", F.year("arrival_date").alias("arrival_year"), lead_band(lead).alias("band"))
    return rows.groupBy("market", "arrival_year", "band").agg(
        F.count_distinct("reservation_id").alias("reservations"), F.count(F.lit(1)).alias("room_nights")
    )


def los_distribution(nights: DataFrame) -> DataFrame:
    """``nights``: distinct active extract rows."""
    rows = nights.select(
        "reservation_id",
        "market",
        F.year("arrival_date").alias("arrival_year"),
        F.datediff("departure_date", "arrival_date").alias("los"),
    )
    return rows.groupBy("arrival_year", "market", "los").agg(
        F.count_distinct("reservation_id").alias("reservations"), F.count(F.lit(1)).alias("nights")
    )


def cancellation_share(nights: DataFrame) -> DataFrame:
    """``nights``: distinct extract rows of every status."""
    agg = nights.groupBy(F.year("stay_date").alias("stay_year"), F.month("stay_date").alias("stay_month"), "market").agg(
        F.count(F.lit(1)).alias("booked"), F.count(F.when(F.col("status") == 1, 1)).alias("active")
    )
    return agg.select(
        "stay_year",
        "stay_month",
        "market",
        "booked",
        "active",
        (F.col("booked") - F.col("active")).alias("inactive"),
        ((F.col("booked") - F.col("active")) / F.col("booked")).alias("inactive_share"),
    )


def canonical_market(c: str = "market") -> Column:
    """Upper-cased value without surrounding white space (Unicode aware); NULL when empty."""
    stripped = F.regexp_replace(F.col(c), r"(?U)^\s+|\s+$", "")
    return F.upper(F.nullif(stripped, F.lit("")))


def market_name_variants(nights: DataFrame) -> DataFrame:
    """``nights``: distinct extract rows of every status."""
    return nights.groupBy("market").agg(F.count(F.lit(1)).alias("rows")).select(
        "market", canonical_market().alias("canonical"), "rows"
    )


def reservation_stays(nights: DataFrame) -> DataFrame:
    """``nights``: distinct extract rows of every status; one row per reservation."""
    agg = nights.groupBy("reservation_id").agg(
        F.min("arrival_date").alias("arrival_date"),
        F.max("departure_date").alias("departure_date"),
        F.count(F.lit(1)).alias("nights"),
        F.min("stay_date").alias("first_night"),
        F.max("stay_date").alias("last_night"),
    )
    los = F.datediff("departure_date", "arrival_date")
    consistent = (
        (los >= 1)
        & (F.col("nights") == los)
        & (F.col("first_night") == F.col("arrival_date"))
        & (F.col("last_night") == F.date_sub("departure_date", 1))
    ) | ((los == 0) & (F.col("nights") == 1) & (F.col("first_night") == F.col("arrival_date")))
    return agg.select(
        "reservation_id",
        "arrival_date",
        "departure_date",
        los.alias("los"),
        "nights",
        "first_night",
        "last_night",
        F.coalesce(consistent, F.lit(False)).alias("consistent"),
    )


def normalise_room_type(nights: DataFrame, room_types: DataFrame) -> DataFrame:
    """Per distinct spelling: exact code match first, else a case-insensitive match on the
    code or the id (blanks kept), preferring the dictionary's display order."""
    spellings = nights.groupBy("room_type").agg(F.count(F.lit(1)).alias("rows"))
    exact = checked_broadcast(room_types.select(F.col("code").alias("room_type"), F.col("room_type_id").alias("exact_id")))
    by_upper = room_types.select(F.upper("code").alias("key"), "room_type_id", "sort_order").unionByName(
        room_types.select(F.upper("room_type_id").alias("key"), "room_type_id", "sort_order")
    )
    by_upper = by_upper.groupBy("key").agg(F.min_by("room_type_id", "sort_order").alias("upper_id"))
    joined = spellings.join(exact, "room_type", "left").join(
        checked_broadcast(by_upper), F.upper(F.col("room_type")) == F.col("key"), "left"
    )
    return joined.select("room_type", F.coalesce("exact_id", "upper_id").alias("room_type_id"), "rows")


def data_quality_summary(raw: DataFrame, rates: DataFrame, rate_rows: int, room_types: DataFrame, p: ReportParams) -> DataFrame:
    """Counts per stay year.  One shuffle on the night key counts the copies of each night;
    everything else is computed on the distinct nights and summed per year."""
    per_night = raw.groupBy(*NIGHT_KEY).agg(
        F.count(F.lit(1)).alias("copies"),
        F.first("sale_time").alias("sale_time"),
        F.first("market").alias("market"),
        F.first("room_type").alias("room_type"),
        F.first("arrival_date").alias("arrival_date"),
        F.first("departure_date").alias("departure_date"),
        F.first("adults").alias("adults"),
        F.first("status").alias("status"),
    )
    keyed = per_night.withColumn(
        "_rate_date",
        F.when(F.col("market") == F.lit(p.home_market), utc_date("sale_time")).otherwise(F.col("stay_date")),
    )
    with_rate = join_rate(keyed, rates, rate_rows, "_rate_date")
    codes = checked_broadcast(room_types.select(F.col("code").alias("_code")).distinct())
    full = with_rate.join(codes, F.col("room_type") == F.col("_code"), "left")
    active = F.col("status") == 1
    trimmed = F.trim(F.col("market"))
    blank = F.col("market").isNotNull() & (trimmed == F.lit(""))
    return full.groupBy(F.year("stay_date").alias("stay_year")).agg(
        F.sum("copies").alias("rows"),
        F.sum(F.col("copies") - 1).alias("repeated_rows"),
        F.count(F.when(active, 1)).alias("active"),
        F.count(F.when(active & (F.col("rate").isNull() | (F.col("rate") == 0)), 1)).alias("active_without_rate"),
        F.count(F.when(F.col("market").isNull(), 1)).alias("null_market"),
        F.count(F.when(blank, 1)).alias("blank_market"),
        F.count(F.when((F.col("market") != trimmed) & ~blank, 1)).alias("padded_market"),
        F.count(F.when(F.col("_code").isNull(), 1)).alias("unlisted_room_type"),
        F.count(F.when(F.col("departure_date") < F.col("arrival_date"), 1)).alias("bad_stay"),
        F.count(F.when(F.col("adults").isNull(), 1)).alias("null_adults"),
    )


def approx_reservations_by_stay_month(nights: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct reservations (relative standard deviation ``rsd``) and exact rows."""
    return nights.groupBy(F.year("stay_date").alias("stay_year"), F.month("stay_date").alias("stay_month")).agg(
        F.approx_count_distinct("reservation_id", rsd).alias("reservations_approx"), F.count(F.lit(1)).alias("rn")
    )


QUANTILES = [0.25, 0.5, 0.75, 0.9]


def approx_revenue_quantiles_by_market(otb_y0: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Greenwald-Khanna quantile sketches per market (relative rank error 1/accuracy); each
    returned value is one of the group's revenues."""
    rows = otb_y0.filter(F.col("revenue").isNotNull())
    agg = rows.groupBy("market").agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("revenue", QUANTILES, accuracy).alias("q")
    )
    return agg.select("market", "n", *[F.col("q")[i].alias(f"p{int(q * 100)}") for i, q in enumerate(QUANTILES)])


_DISTINCT = "WITH rn AS (SELECT DISTINCT * FROM room_nights)\n"

BOOKING_LEAD_TIME_PROFILE_SQL = _DISTINCT + """
, l AS (SELECT reservation_id, market, CAST(year(arrival_date) AS INTEGER) AS arrival_year,
               arrival_date - CAST(timezone('UTC', sale_time) AS DATE) AS lead FROM rn WHERE status = 1)
SELECT market, arrival_year,
       CASE WHEN lead < 0 THEN 'negative' WHEN lead <= 7 THEN '0-7' WHEN lead <= 30 THEN '8-30'
            WHEN lead <= 60 THEN '31-60' WHEN lead <= 90 THEN '61-90' WHEN lead <= 180 THEN '91-180' ELSE '181+' END AS band,
       COUNT(DISTINCT reservation_id) AS reservations, COUNT(*) AS room_nights
FROM l GROUP BY ALL
"""

LOS_DISTRIBUTION_SQL = _DISTINCT + """
SELECT CAST(year(arrival_date) AS INTEGER) AS arrival_year, market, CAST(departure_date - arrival_date AS INTEGER) AS los,
       COUNT(DISTINCT reservation_id) AS reservations, COUNT(*) AS nights
FROM rn WHERE status = 1 GROUP BY ALL
"""

CANCELLATION_SHARE_SQL = _DISTINCT + """
SELECT CAST(year(stay_date) AS INTEGER) AS stay_year, CAST(month(stay_date) AS INTEGER) AS stay_month, market,
       COUNT(*) AS booked, COUNT(*) FILTER (WHERE status = 1) AS active,
       COUNT(*) - COUNT(*) FILTER (WHERE status = 1) AS inactive,
       (COUNT(*) - COUNT(*) FILTER (WHERE status = 1)) / COUNT(*) AS inactive_share
FROM rn GROUP BY 1, 2, 3
"""

MARKET_NAME_VARIANTS_SQL = _DISTINCT + """
SELECT market, upper(NULLIF(regexp_replace(market, '^\\s+|\\s+$', '', 'g'), '')) AS canonical, COUNT(*) AS rows
FROM rn GROUP BY market
"""

RESERVATION_STAYS_SQL = _DISTINCT + """
, a AS (SELECT reservation_id, MIN(arrival_date) AS arrival_date, MAX(departure_date) AS departure_date,
               COUNT(*) AS nights, MIN(stay_date) AS first_night, MAX(stay_date) AS last_night
        FROM rn GROUP BY reservation_id)
SELECT reservation_id, arrival_date, departure_date, CAST(departure_date - arrival_date AS INTEGER) AS los, nights,
       first_night, last_night,
       COALESCE((departure_date - arrival_date >= 1 AND nights = departure_date - arrival_date
                 AND first_night = arrival_date AND last_night = departure_date - 1)
             OR (departure_date - arrival_date = 0 AND nights = 1 AND first_night = arrival_date), false) AS consistent
FROM a
"""

NORMALISE_ROOM_TYPE_SQL = _DISTINCT + """
, s AS (SELECT room_type, COUNT(*) AS rows FROM rn GROUP BY room_type),
u AS (SELECT key, arg_min(room_type_id, sort_order) AS upper_id FROM (
        SELECT upper(code) AS key, room_type_id, sort_order FROM room_types
        UNION ALL SELECT upper(room_type_id), room_type_id, sort_order FROM room_types) GROUP BY key)
SELECT s.room_type, COALESCE(e.room_type_id, u.upper_id) AS room_type_id, s.rows
FROM s LEFT JOIN room_types e ON e.code = s.room_type LEFT JOIN u ON u.key = upper(s.room_type)
"""

DATA_QUALITY_SUMMARY_SQL = """
WITH raw AS (SELECT CAST(year(stay_date) AS INTEGER) AS stay_year, COUNT(*) AS rows FROM room_nights GROUP BY 1),
rn AS (SELECT DISTINCT * FROM room_nights),
rates AS (SELECT DISTINCT rate_date, rate FROM exchange_rates WHERE currency_id = 1013),
d AS (SELECT n.*, CASE WHEN n.market = 'Local' THEN xs.rate ELSE xd.rate END AS rate,
             n.room_type IN (SELECT code FROM room_types) AS listed
      FROM rn n
      LEFT JOIN rates xs ON xs.rate_date = CAST(timezone('UTC', n.sale_time) AS DATE)
      LEFT JOIN rates xd ON xd.rate_date = n.stay_date),
q AS (SELECT CAST(year(stay_date) AS INTEGER) AS stay_year, COUNT(*) AS distinct_rows,
             COUNT(*) FILTER (WHERE status = 1) AS active,
             COUNT(*) FILTER (WHERE status = 1 AND (rate IS NULL OR rate = 0)) AS active_without_rate,
             COUNT(*) FILTER (WHERE market IS NULL) AS null_market,
             COUNT(*) FILTER (WHERE market IS NOT NULL AND trim(market, ' ') = '') AS blank_market,
             COUNT(*) FILTER (WHERE market <> trim(market, ' ') AND trim(market, ' ') <> '') AS padded_market,
             COUNT(*) FILTER (WHERE NOT listed) AS unlisted_room_type,
             COUNT(*) FILTER (WHERE departure_date < arrival_date) AS bad_stay,
             COUNT(*) FILTER (WHERE adults IS NULL) AS null_adults
      FROM d GROUP BY 1)
SELECT q.stay_year, raw.rows, raw.rows - q.distinct_rows AS repeated_rows, active, active_without_rate, null_market,
       blank_market, padded_market, unlisted_room_type, bad_stay, null_adults
FROM q JOIN raw USING (stay_year)
"""

DISTINCT_ROOM_NIGHTS_SQL = "SELECT DISTINCT * FROM room_nights"

DISTINCT_EXCHANGE_RATES_SQL = "SELECT DISTINCT rate_date, currency_id, rate FROM exchange_rates"
