"""Readers for the hotel tables.

Each table lives as ``<data_dir>/<name>.parquet`` (a file or a folder of parquet parts).
Readers return lazy DataFrames; filters and projections applied by the callers reach the
parquet scan through Catalyst.  The declared schemas below are the documented layout of the
extract and are enforced by the ingestion jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from staylens.sources.rates import rate_dimension

ROOM_NIGHTS_SCHEMA = StructType(
    [
        StructField("reservation_id", LongType()),
        StructField("stay_date", DateType()),
        StructField("sale_time", TimestampType()),
        StructField("market", StringType()),
        StructField("agent", StringType()),
        StructField("room_type", StringType()),
        StructField("arrival_date", DateType()),
        StructField("departure_date", DateType()),
        StructField("adults", IntegerType()),
        StructField("children", IntegerType()),
        StructField("net_amount", DecimalType(18, 2)),
        StructField("status", IntegerType()),
        StructField("updated_at", TimestampType()),
    ]
)

ROOM_NIGHT_COLUMNS = [f.name for f in ROOM_NIGHTS_SCHEMA.fields]

ROOM_NIGHT_CHANGES_SCHEMA = StructType(
    ROOM_NIGHTS_SCHEMA.fields[:2]
    + [StructField("op", StringType())]
    + ROOM_NIGHTS_SCHEMA.fields[2:]
    + [StructField("extracted_at", TimestampType())]
)

EXCHANGE_RATES_SCHEMA = StructType(
    [
        StructField("rate_date", DateType()),
        StructField("currency_id", IntegerType()),
        StructField("rate", DoubleType()),
    ]
)

ROOM_TYPES_SCHEMA = StructType(
    [
        StructField("code", StringType()),
        StructField("room_type_id", StringType()),
        StructField("label", StringType()),
        StructField("capacity", IntegerType()),
        StructField("sort_order", IntegerType()),
    ]
)

MARKET_BUDGET_SCHEMA = StructType(
    [
        StructField("market", StringType()),
        StructField("budget_year", IntegerType()),
        StructField("bud_revenue", DecimalType(18, 2)),
        StructField("bud_pax", DoubleType()),
        StructField("bud_adb", DecimalType(18, 2)),
    ]
)

ALOS_DOCUMENTS_SCHEMA = StructType(
    [
        StructField("doc_id", LongType()),
        StructField("published_at", TimestampType()),
        StructField("data", StringType()),
    ]
)

CANCELLATIONS_SCHEMA = StructType(
    [
        StructField("reservation_id", LongType()),
        StructField("cancelled_at", TimestampType()),
        StructField("reason", StringType()),
    ]
)

ROOM_CLOSURES_SCHEMA = StructType(
    [
        StructField("closure_id", LongType()),
        StructField("room_type", StringType()),
        StructField("first_date", DateType()),
        StructField("last_date", DateType()),
        StructField("rooms", IntegerType()),
        StructField("reason", StringType()),
    ]
)

SCHEMAS = {
    "room_nights": ROOM_NIGHTS_SCHEMA,
    "room_night_changes": ROOM_NIGHT_CHANGES_SCHEMA,
    "exchange_rates": EXCHANGE_RATES_SCHEMA,
    "room_types": ROOM_TYPES_SCHEMA,
    "market_budget": MARKET_BUDGET_SCHEMA,
    "alos_documents": ALOS_DOCUMENTS_SCHEMA,
    "cancellations": CANCELLATIONS_SCHEMA,
    "room_closures": ROOM_CLOSURES_SCHEMA,
}


class SchemaMismatch(ValueError):
    """Raised when a stored table does not have its declared columns and types."""


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_declared(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table and fail unless its stored schema equals the declared one.

    Only the file footer is read for the check; the data is then scanned with the declared
    schema so downstream plans never depend on inference.
    """
    declared = SCHEMAS[name]
    found = spark.read.parquet(table_path(data_dir, name)).schema
    got = [(f.name, f.dataType) for f in found.fields]
    want = [(f.name, f.dataType) for f in declared.fields]
    if got != want:
        raise SchemaMismatch(f"{name}: stored columns {got} differ from declared {want}")
    return spark.read.schema(declared).parquet(table_path(data_dir, name))


class HotelTables:
    """Lazy access to the tables of one data folder.

    ``rates(currency_id)`` returns the checked rate dimension and its row count, computed once
    per instance, so a job that builds several fact slices proves and counts the rates once.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._rates: dict[int, tuple[DataFrame, int]] = {}

    def rates(self, currency_id: int) -> tuple[DataFrame, int]:
        if currency_id not in self._rates:
            self._rates[currency_id] = rate_dimension(self.exchange_rates, currency_id)
        return self._rates[currency_id]

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.data_dir, name)
        raise AttributeError(name)
