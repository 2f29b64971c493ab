"""Readers of published report tables, for views computed from what was published.

Dashboards and downstream views read the published tables rather than the extract: the
heat-map cells, the (month, market, year) grain, the key-value meta table and the one-row JSON
pivot document.  These readers return typed DataFrames that the DataFrame-level views in
``staylens.plans`` accept directly (for example ``heatmap.heat_intensity(heatmap_cells(store))``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.params import ReportParams
from staylens.plans import alos
from staylens.sinks.publish import TableStore


def heatmap_cells(store: TableStore) -> DataFrame:
    """The published forward heat-map cells."""
    return store.read("rn_heatmap_cells")


def bob_grain(store: TableStore) -> DataFrame:
    """The published (month, market, year) grain."""
    return store.read("bob_by_month_market_year")


def meta_value(store: TableStore, key: str = "year_total_rn") -> DataFrame:
    """The 0-or-1-row value of one key of the key-value table."""
    return store.read("rn_period_total").filter(F.col("key") == F.lit(key)).select("value")


def alos_document_rows(store: TableStore, p: ReportParams | None = None) -> DataFrame:
    """The published length-of-stay document as typed (market, year, month, alos, adb) rows."""
    wide_schema = store.read("alos_adb_wide").schema
    return alos.read_alos_document(store.read("alos_adb_document"), wide_schema, p or ReportParams())
