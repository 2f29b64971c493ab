"""Reports on an as-of date with nothing sold that day and no stays in the current year."""

import inspect
import os
from datetime import date

import pytest

from staylens import jobs

EMPTY_AS_OF = date(2029, 6, 15)


@pytest.fixture(scope="module")
def d(data_root):
    return os.path.join(data_root, "sf0.001")


def test_one_row_reports_stay_one_row(spark, d):
    row = jobs.today_metrics(spark, d, EMPTY_AS_OF).collect()
    assert [tuple(r) for r in row] == [(0, 0, 0.0)]
    assert [tuple(r) for r in jobs.annual_revenue(spark, d, EMPTY_AS_OF).collect()] == [(0.0,)]


def test_empty_reports_have_no_rows(spark, d):
    for name in ["today_agent_rn", "today_rn_by_month", "today_rn_by_month_market", "rn_period_total", "rn_heatmap_cells", "topn_markets"]:
        assert getattr(jobs, name)(spark, d, EMPTY_AS_OF).count() == 0, name


def test_dense_reports_stay_dense(spark, d):
    monthly = jobs.monthly_otb(spark, d, EMPTY_AS_OF).toPandas()
    assert len(monthly) == 60
    assert (monthly[monthly["stay_year"] == 2029]["room_nights"] == 0).all()
    pace = jobs.booking_pace(spark, d, EMPTY_AS_OF).toPandas()
    assert len(pace) == 12 and (pace[["rn_16_30_y0", "rn_last_15_y0"]] == 0).all().all()
    report = jobs.bob_report(spark, d, EMPTY_AS_OF).toPandas()
    totals = report[report["is_total"]]
    assert len(totals) == 13 and (totals["rn_y0"] == 0).all() and totals["revenue_diff_pct"].isna().all()
    calendar = jobs.occupancy_calendar(spark, d, EMPTY_AS_OF).toPandas()
    assert len(calendar) == 365 and (calendar["rn_y0"] == 0).all()
    period = jobs.period_occupancy(spark, d, EMPTY_AS_OF).first()
    assert period["total_rn"] == 0 and period["nights_open"] == 0 and period["occupancy_pct"] is None


MODEL_JOBS = {"cancellation_risk_model", "cancellation_model_check", "final_rn_forecast_model", "forecast_backtest"}


def test_every_job_runs_on_a_leap_day(spark, d):
    as_of = date(2028, 2, 29)
    names = [
        n for n, f in vars(jobs).items()
        if callable(f) and not n.startswith("_") and getattr(f, "__module__", "") == "staylens.jobs"
        and "as_of" in inspect.signature(f).parameters and n != "fact" and n not in MODEL_JOBS
    ]
    assert len(names) > 50
    for name in names:
        getattr(jobs, name)(spark, d, as_of).write.format("noop").mode("overwrite").save()


def test_lists_come_in_reading_order(spark, d):
    lines = [(r.month_num, r.is_total, r.market is None, r.market or "") for r in jobs.bob_report(spark, d).collect()]
    assert lines == sorted(lines) and lines[-1][:2] == (99, True)
    agents = [r.rn_count for r in jobs.today_agent_rn(spark, d).collect()]
    assert agents == sorted(agents, reverse=True)
    days = [(r.stay_date, -r.market_total, r.market) for r in jobs.daily_market_rn(spark, d).collect()]
    assert days == sorted(days)
    months = [(r.stay_month, -r.market_total, r.market) for r in jobs.today_rn_by_month_market(spark, d).collect()]
    assert months == sorted(months)
