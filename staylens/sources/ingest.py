"""Ingestion of the raw extract and the rate table into stored, validated tables.

The room-night fact is stored partitioned by stay year, so every report that names its stay
years reads only those partitions.  Rows that would bias reports (stay ending before it
starts, no adults, room type outside the dictionary) are kept in the fact and also listed,
with the reason, in a quarantine table for the data owners.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.operators.dims import checked_broadcast
from staylens.operators.otb import clustered_nights
from staylens.sinks.publish import TableStore
from staylens.sources.rates import check_unique, distinct_rates
from staylens.sources.tables import ROOM_NIGHT_COLUMNS, read_declared, read_table


def quarantine(nights: DataFrame, room_types: DataFrame) -> DataFrame:
    """One row per (night, reason) for suspicious nights."""
    codes = checked_broadcast(room_types.select(F.col("code").alias("_code")).distinct())
    tagged = nights.join(codes, F.col("room_type") == F.col("_code"), "left")
    reasons = F.filter(
        F.array(
            F.when(F.col("departure_date") < F.col("arrival_date"), F.lit("departure_before_arrival")),
            F.when(F.col("adults").isNull(), F.lit("adults_missing")),
            F.when(F.col("_code").isNull(), F.lit("room_type_unlisted")),
        ),
        lambda r: r.isNotNull(),
    )
    return tagged.select(*ROOM_NIGHT_COLUMNS, F.explode(reasons).alias("reason"))


def ingest_room_nights(spark: SparkSession, data_dir: str, store: TableStore) -> DataFrame:
    """Validate, remove repeated copies, store the fact by stay year and its quarantine."""
    raw = read_declared(spark, data_dir, "room_nights")
    # one folder per stay year, rows ordered by stay date inside: reports prune folders and
    # skip row groups with their stay-date bounds
    store.publish("room_nights", clustered_nights(raw), partition_by=["stay_year"])
    stored = store.read("room_nights")
    store.publish("room_nights_quarantine", quarantine(stored.select(*ROOM_NIGHT_COLUMNS), read_table(spark, data_dir, "room_types")))
    return stored.select(*ROOM_NIGHT_COLUMNS)


def ingest_exchange_rates(spark: SparkSession, data_dir: str, store: TableStore) -> DataFrame:
    """Store one rate per (date, currency); conflicting rates fail the job before any write."""
    rates = distinct_rates(read_declared(spark, data_dir, "exchange_rates"))
    check_unique(rates)
    store.publish("exchange_rates", rates.select("rate_date", "currency_id", "rate"))
    return store.read("exchange_rates")
