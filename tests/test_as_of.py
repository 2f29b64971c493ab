"""Reports at a month-end as-of date, checked against brute force over the enriched fact."""

import os
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import pandas as pd
import pytest

from staylens import jobs
from staylens.params import ReportParams

AS_OF = date(2025, 2, 28)


def half_up(x, places=0):
    q = Decimal(1).scaleb(-places)
    return float(Decimal(repr(float(x))).quantize(Decimal("0.00000001")).quantize(q, rounding=ROUND_HALF_UP))


def test_monthly_otb_at_month_end(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    p = ReportParams(as_of=AS_OF)
    assert p.cutoff(1) == date(2024, 2, 29)
    fact = jobs.build_otb_fact(spark, d, AS_OF).toPandas()
    got = jobs.monthly_otb(spark, d, AS_OF).toPandas().set_index(["stay_year", "stay_month"])
    assert len(got) == 60
    for k in range(5):
        y, cut = p.year(k), p.cutoff(k)
        rows = fact[(fact["stay_year"] == y) & (fact["sale_date"] <= cut)]
        for m in range(1, 13):
            cell = rows[rows["stay_month"] == m]
            g = got.loc[(y, m)]
            assert g["room_nights"] == len(cell)
            rev = cell["revenue"].sum(skipna=True)
            assert g["revenue"] == half_up(rev)
            pax = cell["guests"].sum(skipna=True)
            assert g["adb"] == (half_up(rev / pax, 2) if pax else 0.0)


def test_booking_pace_windows_at_month_end(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    p = ReportParams(as_of=AS_OF)
    fact = jobs.build_otb_fact(spark, d, AS_OF).toPandas()
    got = jobs.booking_pace(spark, d, AS_OF).toPandas().set_index("stay_month")
    t0, t1 = pd.Timestamp(AS_OF), pd.Timestamp(p.cutoff(1))
    sd = pd.to_datetime(fact["sale_date"])
    y0 = fact["stay_year"] == p.year(0)
    y1 = fact["stay_year"] == p.year(1)
    day = pd.Timedelta(days=1)
    windows = {
        "rn_16_30_y0": y0 & (sd > t0 - 30 * day) & (sd <= t0 - 15 * day),
        "rn_last_15_y0": y0 & (sd > t0 - 15 * day),
        "rn_16_30_y1": y1 & (sd > t1 - 30 * day) & (sd <= t1 - 15 * day),
        "rn_last_15_y1": y1 & (sd > t1 - 15 * day) & (sd <= t1),
    }
    for col, mask in windows.items():
        counts = fact[mask].groupby("stay_month").size()
        for m in range(1, 13):
            assert got.loc[m, col] == counts.get(m, 0), (col, m)
