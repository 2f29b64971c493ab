import os
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from frames import night, nights_df, ts

from staylens import jobs
from staylens.functions.columns import stay_in_years
from staylens.params import ReportParams
from staylens.plans import budget, models


def test_budget_phasing_meets_both_margins(spark, data_root):
    d = os.path.join(data_root, "odd")
    out = jobs.budget_phasing(spark, d).toPandas()
    budget = spark.read.parquet(d + "/market_budget.parquet").filter("budget_year = 2026 AND bud_revenue > 0").toPandas()
    budget = budget.drop_duplicates("market").set_index("market")["bud_revenue"].astype(float)
    rows = out.groupby("market")["phased_revenue"].sum()
    assert ((rows - budget.reindex(rows.index)).abs() / budget.reindex(rows.index)).max() < 1e-6
    cols = out.groupby("stay_month")["phased_revenue"].sum()
    target = budget.reindex(rows.index).sum() * out.groupby("stay_month")["seed"].sum() / out["seed"].sum()
    assert ((cols - target).abs() / target).max() < 1e-6
    ratio = out.assign(r=out["phased_revenue"] / out["seed"]).pivot(index="market", columns="stay_month", values="r")
    # x = a[m] * b[t] * s: the ratio table has rank one wherever both cells exist
    first = ratio.iloc[0]
    for _, row in ratio.iterrows():
        k = (row / first).dropna()
        assert (k.max() - k.min()) / k.mean() < 1e-6 or len(k) == 0


def test_forecast_beats_books_alone_on_held_out_year(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    p = ReportParams()
    otb = jobs.fact(spark, d, p, stay_in_years(p.years))
    err = models.forecast_holdout_error(otb, p).first()
    assert err["days"] > 150
    assert err["model_mae"] < 0.5 * err["books_only_mae"]


def test_cancellation_model_is_calibrated(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    check = models.cancellation_holdout(spark.read.parquet(d + "/room_nights.parquet"), ReportParams()).first()
    assert abs(check["mean_probability"] - check["base_rate"]) < 0.03
    scored = jobs.cancellation_risk_model(spark, d).toPandas()
    assert len(scored) > 0
    assert scored["cancel_probability"].between(0, 1).all()
    assert not pd.isna(scored["cancel_probability"]).any()


def test_cancellation_model_learns_a_small_agent(spark):
    """Made-up reservations: 60 agents of equal size, one smaller agent whose guests always cancel."""
    rows = []
    for i in range(600):
        agent, status = ("Small", 0) if i % 30 == 0 else (f"Agent {i % 60:02d}", 0 if i % 7 == 0 else 1)
        stay = date(2026, 1, 1) + timedelta(days=i % 90)
        rows.append(night(i, stay, ts(2025, 12, 1), agent=agent, status=status))
    for i, agent in enumerate(("Small", "Agent 01")):
        rows.append(night(1000 + i, date(2026, 8, 1), ts(2026, 6, 1), agent=agent))
    risk = {r.agent: r.cancel_probability for r in models.cancellation_risk(nights_df(spark, rows), ReportParams()).collect()}
    assert risk["Small"] > 0.7 > 0.4 > risk["Agent 01"]


def test_unfinished_budget_fit_is_an_error():
    seed = np.array([[1.0, 1e-9], [1.0, 1.0]])
    with pytest.raises(ArithmeticError):
        budget.fit_margins(seed, np.array([1.0, 1.0]), np.array([0.5, 1.5]), max_iter=2)
