"""The exchange-rate dimension of one reporting currency.

The dimension holds one row per rate date (a calendar, a few hundred rows per year).  It is
broadcast into the fact join only after its row count has been checked against
``BROADCAST_MAX_ROWS``; above that the join falls back to a shuffled join.  The same single
aggregation that counts the rows also proves the rates unique per date: repeated rows are
exact copies and collapse, two different rates for one date fail the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Upper bound on rate rows shipped to every executor (about 30 MB of (date, double) pairs).
BROADCAST_MAX_ROWS = 2_000_000


class ConflictingRates(ValueError):
    """Two different rates for one (rate_date, currency_id)."""


def distinct_rates(exchange_rates: DataFrame) -> DataFrame:
    """One row per (rate_date, currency_id) with min and max of its rates."""
    return exchange_rates.groupBy("rate_date", "currency_id").agg(
        F.min("rate").alias("rate"), F.max("rate").alias("rate_max"), F.count(F.lit(1)).alias("copies")
    )


def check_unique(rates: DataFrame) -> None:
    """Fail if ``distinct_rates`` found different rates for one date, in any currency."""
    if not rates.filter(F.col("rate") != F.col("rate_max")).isEmpty():
        raise ConflictingRates("exchange_rates holds different rates for one date and currency")


def rate_dimension(exchange_rates: DataFrame, currency_id: int) -> tuple[DataFrame, int]:
    """Rates of one currency keyed by date, checked unique; returns (dimension, row count)."""
    one = distinct_rates(exchange_rates.filter(F.col("currency_id") == F.lit(currency_id)))
    stats = one.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.when(F.col("rate") != F.col("rate_max"), 1).otherwise(0)).alias("conflicts"),
    ).first()
    n, conflicts = int(stats["n"]), int(stats["conflicts"] or 0)
    if conflicts:
        raise ConflictingRates(f"{conflicts} dates of currency {currency_id} carry more than one rate")
    return one.select("rate_date", "rate"), n


def join_rate(df: DataFrame, rates: DataFrame, rate_rows: int, key: str) -> DataFrame:
    """Left join the rate of date column ``key``; broadcast when the checked size allows."""
    side = F.broadcast(rates) if rate_rows <= BROADCAST_MAX_ROWS else rates
    return df.join(side, df[key] == side["rate_date"], "left").drop("rate_date")
