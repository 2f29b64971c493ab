"""Small hand-built tables for unit tests (all values are made up for the tests)."""

from datetime import date, datetime, timezone
from decimal import Decimal

from staylens.sources.tables import EXCHANGE_RATES_SCHEMA, ROOM_NIGHTS_SCHEMA, ROOM_TYPES_SCHEMA


def ts(y, m, d, h=0, mi=0):
    return datetime(y, m, d, h, mi, tzinfo=timezone.utc)


def night(res, stay, sale, market="Germany", agent="Agent A", room="BGL", arr=None, dep=None, adults=2, children=None,
          net="100.00", status=1, updated=None):
    arr = arr or stay
    dep = dep or date.fromordinal(stay.toordinal() + 1)
    return (res, stay, sale, market, agent, room, arr, dep, adults, children, Decimal(net), status, updated or sale)


def nights_df(spark, rows):
    return spark.createDataFrame(rows, ROOM_NIGHTS_SCHEMA)


def rates_df(spark, rows):
    return spark.createDataFrame(rows, EXCHANGE_RATES_SCHEMA)


def room_types_df(spark):
    rows = [
        ("BGL", "GARDEN_BUNGALOW", "Garden bungalow", 240, 1),
        ("STL", "LAND_VIEW", "Standard land view", 60, 2),
        ("SUI", "SUITE", "Suite", 2, 3),
    ]
    return spark.createDataFrame(rows, ROOM_TYPES_SCHEMA)
