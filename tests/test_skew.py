"""A market and an agent holding a third of all rows: results stay exact and the plans
aggregate partially before shuffling (made-up rows for the test)."""

import contextlib
import io
from datetime import date, timedelta

from frames import night, nights_df, rates_df, ts

from staylens.operators.otb import on_books, otb_fact
from staylens.params import ReportParams
from staylens.plans import extract, pace

P = ReportParams(as_of=date(2026, 6, 15))


def skewed(spark, n=3000):
    rows = []
    for i in range(n):
        hot = i % 3 == 0
        market = "Hotland" if hot else f"M{i % 40}"
        agent = "Big Agent" if hot else (None if i % 7 == 0 else f"A{i % 90}")
        stay = date(2026, 1, 1) + timedelta(days=i % 365)
        rows.append(night(10_000 + i // 2, stay, ts(2025, 12, 1), market=market, agent=agent, net=f"{50 + i % 17}.00"))
    rows += rows[:30]  # repeated extract copies
    rates = [(date(2025, 12, 1), 1013, 1.0)] + [(date(2026, 1, 1) + timedelta(days=d), 1013, 2.0) for d in range(365)]
    return nights_df(spark, rows), rates_df(spark, rates)


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_hot_market_and_agent(spark):
    rn, rates = skewed(spark)
    fact = otb_fact(rn, rates, P, where=on_books(P, range(P.n_years)))
    got = pace.market_yearly(fact.filter("market IS NOT NULL"), P).toPandas().set_index("market")
    raw = rn.toPandas().drop_duplicates(["reservation_id", "stay_date"])
    want = raw.groupby("market").size()
    assert (got["rn_y0"].reindex(want.index) == want).all()
    assert got.loc["Hotland", "rn_y0"] == len(raw[raw["market"] == "Hotland"])
    text = plan(pace.market_yearly(fact, P))
    assert "partial_sum" in text or "partial_count" in text

    stays = extract.booking_lead_time_profile(rn.dropDuplicates(["reservation_id", "stay_date"])).toPandas()
    exact = raw[raw["market"] == "Hotland"]["reservation_id"].nunique()
    assert stays[stays["market"] == "Hotland"]["reservations"].sum() == exact
    lead_plan = plan(extract.booking_lead_time_profile(rn.dropDuplicates(["reservation_id", "stay_date"])))
    keys = [part.split(")")[0] for part in lead_plan.split("hashpartitioning(")[1:]]
    assert any("market" in k and "reservation_id" in k for k in keys), keys


def test_top_agent_ranking_with_hot_agent(spark):
    rn, rates = skewed(spark)
    fact = otb_fact(rn, rates, P, where=on_books(P, [0, 1]) & rn["agent"].isNotNull())
    out = pace.agent_performance(fact, P).toPandas()
    assert out[out["agent_order"] == 1]["agent"].unique().tolist() == ["Big Agent"]
    raw = rn.toPandas().drop_duplicates(["reservation_id", "stay_date"])
    total = (raw[raw["agent"] == "Big Agent"]["net_amount"].astype(float) / 2.0).sum()
    assert abs(out[out["agent"] == "Big Agent"]["revenue_y0"].sum() - round(total)) <= 1
    assert len(out["agent"].unique()) == 20
