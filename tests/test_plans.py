"""The physical plans keep the properties the reports are written for."""

import contextlib
import io
import os
import re
from datetime import date

from frames import night, nights_df, rates_df, ts

from staylens import jobs
from staylens.operators.otb import clustered_nights, otb_fact
from staylens.params import as_params


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def scan_of(text: str, table: str) -> str:
    """The formatted details block of the parquet scan of ``table``."""
    blocks = text.split("\n\n")
    return [b for b in blocks if "Scan parquet" in b and table in b][0]


def test_flagship_scans_fact_once_and_broadcasts_rates(spark, data_root):
    df = jobs.bob_report(spark, os.path.join(data_root, "sf0.001"))
    physical = plan(df)
    scans = [b for b in physical.split("\n\n") if "Scan parquet" in b and "room_nights.parquet" in b]
    assert len(scans) == 1
    assert "BroadcastHashJoin" in physical
    assert "Expand" in physical


def test_filters_reach_the_scan(spark, data_root):
    df = jobs.monthly_otb(spark, os.path.join(data_root, "sf0.001"))
    scan = scan_of(plan(df), "room_nights.parquet")
    assert "PushedFilters" in scan
    assert "GreaterThanOrEqual(stay_date,2022-01-01)" in scan
    assert "LessThan(stay_date,2027-01-01)" in scan
    assert "sale_time" in scan
    assert "EqualTo(status,1)" in scan


def test_projection_is_pruned(spark, data_root):
    df = jobs.booking_pace(spark, os.path.join(data_root, "sf0.001"))
    schema = [line for line in scan_of(plan(df), "room_nights.parquet").splitlines() if line.startswith("ReadSchema")][0]
    assert "agent" not in schema
    assert "updated_at" not in schema


def test_top_markets_is_a_distributed_take(spark, data_root):
    physical = plan(jobs.topn_markets(spark, os.path.join(data_root, "sf0.001")))
    assert "TakeOrderedAndProject" in physical


REPORTS = [
    "build_otb_fact", "today_metrics", "monthly_otb", "rn_heatmap_cells", "rn_heatmap_wide", "rn_period_total",
    "unpivot_heatmap_wide", "alos_adb_by_month", "alos_adb_wide", "bob_by_month_market_year", "today_agent_rn",
    "today_rn_by_month", "topn_markets", "today_rn_by_month_market", "daily_market_rn", "daily_market_rn_prior",
    "daily_rn_totals_prior", "booking_pace", "annual_revenue", "agent_performance", "market_yearly", "bob_report",
    "bob_year_totals", "bob_kpi_yoy", "bob_monthly_series", "bob_market_breakdown", "bob_yoy_by_market",
    "market_mix_share", "occupancy_by_cell", "estimated_revenue", "heat_intensity", "month_room_total",
    "market_room_period_total", "period_occupancy", "ordered_markets", "alos_adb_yoy", "alos_intensity",
    "budget_variance", "rate_coverage", "room_type_mix", "revpar_by_month", "direct_vs_agent_mix",
    "occupancy_calendar", "otb_pace_curve", "otb_history", "daily_pickup", "pickup_forecast_additive",
    "booking_lead_time_profile", "los_distribution", "cancellation_share", "market_name_variants",
    "reservation_stays", "normalise_room_type", "data_quality_summary", "approx_reservations_by_stay_month",
    "approx_revenue_quantiles_by_market", "rate_gaps", "weekday_mix", "market_pickup",
]


def test_no_pairwise_joins_and_few_fact_scans(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    for name in REPORTS:
        text = plan(getattr(jobs, name)(spark, d))
        head = text.split("\n\n")[0]
        assert "BroadcastNestedLoopJoin" not in head and "CartesianProduct" not in head, name
        scans = [b for b in text.split("\n\n") if "Scan parquet" in b and "room_nights.parquet" in b]
        assert len(scans) <= 2, (name, len(scans))


def test_fact_is_written_by_year_without_a_second_sort(spark):
    nights = nights_df(spark, [night(1, date(2026, 7, 1), ts(2026, 5, 1))])
    rates = rates_df(spark, [(date(2026, 7, 1), 1013, 4.0)])
    fact = otb_fact(clustered_nights(nights), rates, as_params(None), already_distinct=True)
    text = plan(fact.sortWithinPartitions("stay_year"))  # the order that folders by year ask for
    assert len(re.findall(r"^\(\d+\) Sort\b", text, re.M)) == 1
