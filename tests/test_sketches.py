"""Approximate reports stay within their stated error against brute-force exact answers."""

import os
from datetime import date

import pandas as pd
from pyspark.sql import functions as F

from staylens import jobs
from staylens.operators.otb import on_books
from staylens.params import ReportParams
from staylens.plans import periods


def test_distinct_reservations_within_five_percent(spark, data_root):
    d = os.path.join(data_root, "odd")
    got = jobs.approx_reservations_by_stay_month(spark, d).toPandas()
    nights = spark.read.parquet(d + "/room_nights.parquet").filter("status = 1").dropDuplicates(["reservation_id", "stay_date"])
    exact = nights.groupBy(F.year("stay_date").alias("stay_year"), F.month("stay_date").alias("stay_month")).agg(
        F.count_distinct("reservation_id").alias("exact"), F.count(F.lit(1)).alias("rn_exact")
    ).toPandas()
    m = got.merge(exact, on=["stay_year", "stay_month"], how="outer")
    assert len(m) == len(got) == len(exact)
    assert (m["rn"] == m["rn_exact"]).all()
    assert ((m["reservations_approx"] - m["exact"]).abs() <= 0.05 * m["exact"]).all()


def test_revenue_quantiles_rank_error(spark, data_root):
    d = os.path.join(data_root, "odd")
    p = ReportParams()
    got = jobs.approx_revenue_quantiles_by_market(spark, d).toPandas()
    values = jobs.fact(spark, d, p, on_books(p, [0])).filter("revenue IS NOT NULL").select("market", "revenue").toPandas()
    for _, row in got.iterrows():
        grp = values[values["market"].isna()] if pd.isna(row["market"]) else values[values["market"] == row["market"]]
        v = grp["revenue"].sort_values().to_numpy()
        assert len(v) == row["n"]
        for q, col in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.9, "p90")):
            x = row[col]
            assert (abs(v - x) < 1e-9).any()
            share = (v <= x + 1e-12).mean()
            if len(v) < 100:
                exact = v[int(max(0, -(-q * len(v) // 1) - 1))]
                assert abs(x - exact) < 1e-9
            else:
                assert q - 0.01 <= share <= q + 0.01 + 1.0 / len(v)


def test_summaries_of_new_nights_can_be_added(spark, data_root):
    nights = spark.read.parquet(os.path.join(data_root, "odd", "room_nights.parquet")).filter("status = 1").dropDuplicates(["reservation_id", "stay_date"])
    odd_days = F.dayofmonth("stay_date") % 2 == 1
    all_at_once = periods.stay_summaries(nights)
    added = periods.add_summaries(periods.stay_summaries(nights.where(odd_days)), periods.stay_summaries(nights.where(~odd_days)))
    year = [(date(2025, 1, 1), date(2025, 12, 31))]
    assert periods.reservations_in_periods(added, year).collect() == periods.reservations_in_periods(all_at_once, year).collect()
