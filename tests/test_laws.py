"""Relations that must hold between reports, checked on the table copy with NULLs and repeats."""

import os

import pytest
from pyspark.sql import functions as F

from staylens import jobs


@pytest.fixture(scope="module")
def d(data_root):
    return os.path.join(data_root, "odd")


def test_flagship_totals_are_sums(spark, d):
    rows = jobs.bob_report(spark, d).toPandas()
    markets = rows[~rows["is_total"]]
    totals = rows[rows["is_total"]].set_index("month_num")
    assert sorted(totals.index) == list(range(1, 13)) + [99]
    by_month = markets.groupby("month_num")[["rn_y0", "rn_y1"]].sum()
    for m, r in by_month.iterrows():
        assert r["rn_y0"] == totals.loc[m, "rn_y0"] and r["rn_y1"] == totals.loc[m, "rn_y1"]
    assert totals.loc[range(1, 13), "rn_y0"].sum() == totals.loc[99, "rn_y0"]


def test_daily_rows_sum_to_market_total(spark, d):
    daily = jobs.daily_market_rn(spark, d).toPandas()
    sums = daily.groupby("market").agg(rn=("rn_count", "sum"), total=("market_total", "first"))
    assert (sums["rn"] == sums["total"]).all()


def test_all_rooms_covers_listed_types(spark, d):
    wide = jobs.rn_heatmap_wide(spark, d).toPandas()
    listed = [c for c in wide.columns if c.startswith("rn_") and c != "rn_all"]
    assert (wide["rn_all"] >= wide[listed].fillna(0).sum(axis=1)).all()
    overall = wide[wide["is_month_total"]]
    assert len(overall) == 1
    assert overall["rn_all"].iloc[0] == jobs.rn_period_total(spark, d).first()["value"]


def test_current_year_totals_agree(spark, d):
    monthly = jobs.monthly_otb(spark, d).filter("stay_year = 2026").agg(F.sum("room_nights")).first()[0]
    grain = jobs.bob_by_month_market_year(spark, d).filter("stay_year = 2026")
    assert monthly == grain.agg(F.sum("bob_rn")).first()[0]
    revenue = grain.agg(F.sum("bob_revenue")).first()[0]
    assert jobs.annual_revenue(spark, d).first()["total_revenue_y0"] == pytest.approx(round(revenue), abs=1.0)


def test_curves_never_fall(spark, d):
    curve = jobs.otb_pace_curve(spark, d).toPandas().sort_values(["stay_year", "stay_month", "days_out"], ascending=[True, True, False])
    assert (curve.groupby(["stay_year", "stay_month"])["rn"].diff().dropna() >= 0).all()
    hist = jobs.otb_history(spark, d).toPandas().sort_values(["stay_year", "stay_month", "snapshot_date"])
    assert (hist.groupby(["stay_year", "stay_month"])["rn"].diff().dropna() >= 0).all()


def test_shares_sum_to_one(spark, d):
    mix = jobs.market_mix_share(spark, d).groupBy("stay_year", "stay_month").agg(F.sum("rn_share").alias("s")).toPandas()
    assert ((mix["s"] - 1).abs() < 1e-9).all()
    rt = jobs.room_type_mix(spark, d).groupBy("stay_year", "stay_month").agg(F.sum("rn_share").alias("s")).toPandas()
    assert ((rt["s"] - 1).abs() < 1e-9).all()


def test_room_type_spellings_cover_every_row(spark, d):
    total = jobs.normalise_room_type(spark, d).agg(F.sum("rows")).first()[0]
    distinct = spark.read.parquet(d + "/room_nights.parquet").dropDuplicates(["reservation_id", "stay_date"]).count()
    assert total == distinct
