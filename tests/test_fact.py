from datetime import date

import pytest
from frames import night, nights_df, rates_df, ts

from staylens.operators.otb import otb_fact
from staylens.params import ReportParams
from staylens.plans import daily
from staylens.sources.rates import ConflictingRates

P = ReportParams(as_of=date(2026, 6, 15))


def test_revenue_rules(spark):
    rn = nights_df(
        spark,
        [
            night(1, date(2026, 7, 1), ts(2026, 5, 1, 10), market="Local", net="200.00"),  # sale-date rate 2.0
            night(2, date(2026, 7, 1), ts(2026, 5, 1, 10), market="LOCAL", net="200.00"),  # not home: stay-date rate 4.0
            night(3, date(2026, 7, 2), ts(2026, 5, 1), net="50.00"),  # stay-date rate is 0 -> NULL
            night(4, date(2026, 7, 3), ts(2026, 5, 1), net="50.00"),  # no rate that day -> NULL
            night(5, date(2026, 7, 1), ts(2026, 5, 1), adults=None, children=3),
            night(6, date(2026, 7, 1), ts(2026, 5, 1), adults=1, children=3, status=2),  # inactive
        ]
        + [night(7, date(2026, 7, 1), ts(2026, 5, 1), adults=1, children=1)] * 2,  # extracted twice
    )
    rates = rates_df(
        spark,
        [
            (date(2026, 5, 1), 1013, 2.0),
            (date(2026, 7, 1), 1013, 4.0),
            (date(2026, 7, 1), 1013, 4.0),
            (date(2026, 7, 2), 1013, 0.0),
            (date(2026, 7, 1), 1014, 9.0),
        ],
    )
    got = {r["reservation_id"]: r for r in otb_fact(rn, rates, P).collect()}
    assert sorted(got) == [1, 2, 3, 4, 5, 7]
    assert got[1]["revenue"] == pytest.approx(100.0)
    assert got[2]["revenue"] == pytest.approx(50.0)
    assert got[3]["revenue"] is None and got[4]["revenue"] is None
    assert got[5]["guests"] is None
    assert got[7]["guests"] == pytest.approx(1.5)
    assert got[1]["los"] == 1 and got[1]["sale_date"] == date(2026, 5, 1)


def test_conflicting_rates_fail(spark):
    rn = nights_df(spark, [night(1, date(2026, 7, 1), ts(2026, 5, 1))])
    rates = rates_df(spark, [(date(2026, 7, 1), 1013, 4.0), (date(2026, 7, 1), 1013, 4.5)])
    with pytest.raises(ConflictingRates):
        otb_fact(rn, rates, P).collect()


def test_sale_date_is_utc_day(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rn = nights_df(spark, [night(1, date(2026, 7, 1), ts(2026, 5, 2, 1, 30))])
        rates = rates_df(spark, [(date(2026, 7, 1), 1013, 1.0)])
        assert otb_fact(rn, rates, P).first()["sale_date"] == date(2026, 5, 2)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_topn_ties_and_null_market(spark):
    rows = []
    counts = {"B": 3, "A": 3, None: 3, "C": 2, "D": 1}
    rid = 0
    for market, n in counts.items():
        for i in range(n):
            rid += 1
            rows.append(night(rid, date(2026, 7, 1 + i), ts(2026, 5, 1), market=market))
    rn = nights_df(spark, rows)
    rates = rates_df(spark, [(date(2026, 7, d), 1013, 1.0) for d in range(1, 5)])
    top = daily.topn_markets(otb_fact(rn, rates, P), 3).orderBy("rank").collect()
    assert [(r["rank"], r["market"], r["total_rn"]) for r in top] == [(1, "A", 3), (2, "B", 3), (3, None, 3)]
    focus = daily.daily_market_rn(otb_fact(rn, rates, P), daily.topn_markets(otb_fact(rn, rates, P), 3))
    assert {r["market"] for r in focus.collect()} == {"A", "B"}
