"""Scheduled refresh: rebuild the fact once and publish every report for one as-of date.

The enriched fact is built once per refresh and written to the table store partitioned by
stay year.  One pass over it makes the sums of the books (``plans.books``), and every report is made
of these: they are small, and exact whatever the partitioning, so a rerun gives the same tables.
All reports are published as one release, with the sums and the run status; a failing report is recorded as
failed and keeps its previous table in the release, while the others still run.

``staylens.corrections`` keeps such a release up to date from the change feed.
"""

from __future__ import annotations

import traceback
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from staylens import jobs
from staylens.operators.otb import OTB_COLUMNS, clustered_nights, otb_fact, rows_without_rate
from staylens.params import as_params
from staylens.plans import alos, books
from staylens.sinks.publish import Draft, TableStore, default_store
from staylens.sources.rates import check_unique, distinct_rates
from staylens.sources.tables import ROOM_NIGHT_COLUMNS, HotelTables

# part of the sums of the books that each report is made of
REPORT_PARTS = {
    "today_metrics": "today", "today_agent_rn": "today", "today_rn_by_month": "today", "today_rn_by_month_market": "books",
    "monthly_otb": "books", "bob_by_month_market_year": "books", "daily_market_rn": "books", "daily_market_rn_prior": "books",
    "daily_rn_totals_prior": "books", "annual_revenue": "books", "market_yearly": "books", "booking_pace": "pace",
    "agent_performance": "agents", "rn_heatmap_cells": "forward", "rn_period_total": "forward", "alos_adb_by_month": "stays",
    "alos_adb_wide": "stays",
}

# (report, job, keep the previous table when the new result is empty)
REPORTS = [
    ("today_metrics", jobs.today_metrics, False),
    ("monthly_otb", jobs.monthly_otb, False),
    ("rn_heatmap_cells", jobs.rn_heatmap_cells, True),
    ("rn_period_total", jobs.rn_period_total, True),
    ("alos_adb_by_month", jobs.alos_adb_by_month, False),
    ("alos_adb_wide", jobs.alos_adb_wide, False),
    ("bob_by_month_market_year", jobs.bob_by_month_market_year, False),
    ("today_agent_rn", jobs.today_agent_rn, True),
    ("today_rn_by_month", jobs.today_rn_by_month, True),
    ("today_rn_by_month_market", jobs.today_rn_by_month_market, True),
    ("daily_market_rn", jobs.daily_market_rn, False),
    ("daily_market_rn_prior", jobs.daily_market_rn_prior, False),
    ("daily_rn_totals_prior", jobs.daily_rn_totals_prior, False),
    ("booking_pace", jobs.booking_pace, False),
    ("annual_revenue", jobs.annual_revenue, False),
    ("agent_performance", jobs.agent_performance, False),
    ("market_yearly", jobs.market_yearly, False),
]

STATUS_SCHEMA = "report string, rows bigint, status string"


def build_fact_once(
    spark: SparkSession, data_dir: str, store: TableStore, as_of=None, nights: DataFrame | None = None
) -> DataFrame:
    """Build the enriched fact once, store it (stay-year folders, clustered by stay date) and
    return the stored table.  ``nights`` is an ingested extract holding each night once (see
    ``loads.ingest_room_nights``); without it the raw extract is read and de-duplicated."""
    p = as_params(as_of)
    t = HotelTables(spark, data_dir)
    check_unique(distinct_rates(t.exchange_rates))
    source = t.room_nights if nights is None else nights.select(*ROOM_NIGHT_COLUMNS)
    # files per stay year, rows ordered by stay date inside them: the reports' pushed
    # stay-date bounds then skip whole row groups
    clustered = clustered_nights(source.filter("status = 1"))
    fact = otb_fact(clustered, t.exchange_rates, p, keep_sale_time=True, already_distinct=True)
    # read back as written here, whatever another refresh publishes meanwhile
    draft = store.draft("otb_fact", fact, partition_by=["stay_year"])
    store.publish_draft(draft)
    stored = store.read_draft(draft)
    # refresh log: active nights, and those without a usable rate (they carry no revenue)
    store.publish("otb_fact_rate_coverage", rows_without_rate(stored))
    return stored


def store_otb_fact(spark: SparkSession, data_dir: str, as_of=None, store: TableStore | None = None) -> DataFrame:
    """Store the enriched fact for the reports, with the count of nights without a usable rate beside
    it, and return the stored rows."""
    return build_fact_once(spark, data_dir, store or default_store(spark), as_of).select(*OTB_COLUMNS)


def draft_report(spark: SparkSession, data_dir: str, as_of, sums: DataFrame, store: TableStore, name: str, job) -> list[Draft]:
    """Write a report made of the sums of the books, unpublished; the length-of-stay table comes with
    its document."""
    draft = store.draft(name, job(spark, data_dir, as_of, facts=books.part_rows(sums, REPORT_PARTS[name])))
    if name != "alos_adb_wide":
        return [draft]
    return [draft, store.draft("alos_adb_document", alos.alos_document(store.read_draft(draft)))]


def refresh_all_reports(
    spark: SparkSession,
    data_dir: str,
    as_of=None,
    store: TableStore | None = None,
    parallelism: int = 4,
    nights: DataFrame | None = None,
) -> DataFrame:
    """Build the fact and its sums once, then compute every report and publish all together.

    The reports are independent small jobs, so up to ``parallelism`` of them are submitted at once
    from a thread pool (Spark schedules concurrent jobs of one session side by side); each report's
    failure is caught and recorded on its own.  Without a fact every report is recorded as failed.
    """
    store = store or default_store(spark)
    drafts: list[Draft] = []

    def run(name: str, job, skip_if_empty: bool) -> tuple[str, int, str]:
        try:
            made = draft_report(spark, data_dir, as_of, sums, store, name, job)
        except Exception:
            traceback.print_exc()
            return name, 0, "failed"
        if made[0].rows or not skip_if_empty:
            drafts.extend(made)
        return name, made[0].rows, "ok"

    try:
        p = as_params(as_of)
        drafts.append(store.draft("book_sums", books.book_sums(build_fact_once(spark, data_dir, store, as_of, nights), p)))
        sums = store.read_draft(drafts[0])
    except Exception:
        traceback.print_exc()
        status = [(name, 0, "failed") for name, _, _ in REPORTS]
    else:
        with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
            status = list(pool.map(lambda report: run(*report), REPORTS))
    drafts.append(store.draft("refresh_status", spark.createDataFrame(status, STATUS_SCHEMA)))
    return store.publish_release(drafts).read("refresh_status")


def publish_report_table(spark: SparkSession, data_dir: str, as_of=None, store: TableStore | None = None) -> DataFrame:
    """Publish the agents-sold-today report (kept when empty) and return the target's rows."""
    store = store or default_store(spark)
    store.publish("today_agent_rn", jobs.today_agent_rn(spark, data_dir, as_of), skip_if_empty=True)
    return store.read("today_agent_rn")


def publish_alos_document(spark: SparkSession, data_dir: str, as_of=None, store: TableStore | None = None) -> DataFrame:
    """Publish the length-of-stay pivot as one JSON row and return it read back as long rows."""
    store = store or default_store(spark)
    p = as_params(as_of)
    wide = jobs.alos_adb_wide(spark, data_dir, as_of)
    store.publish("alos_adb_document", alos.alos_document(wide))
    return alos.read_alos_document(store.read("alos_adb_document"), wide.schema, p)
