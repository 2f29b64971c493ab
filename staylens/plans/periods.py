"""Different reservations in any period, from small summaries of each stay date.

A reservation that stays several nights must count once in any period that holds some of them, so daily counts
can't be added up.  A summary holds the nights of a stay date, exact, and a sketch of its reservations; sketches of
several dates merge into that of the period.  Summaries of new nights are added to stored ones the same way, and a
reservation found in both still counts once.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.operators.dims import checked_broadcast

#: Logarithm of a sketch's size: 16 KB at most, standard error 0.8 %.
SKETCH_SIZE = 14


def stay_summaries(nights: DataFrame) -> DataFrame:
    """Nights and the sketch of reservations of each stay date; ``nights`` holds each night once."""
    return nights.groupBy("stay_date").agg(F.count(F.lit(1)).alias("rn"), F.hll_sketch_agg("reservation_id", SKETCH_SIZE).alias("reservations"))


def add_summaries(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Summaries of all nights from those of two sets of nights without a common night."""
    return stored.unionByName(new).groupBy("stay_date").agg(F.sum("rn").alias("rn"), F.hll_union_agg("reservations").alias("reservations"))


def month_runs(year: int) -> list[tuple[date, date]]:
    """All runs of one or more whole months within a year."""
    starts = [date(year, m, 1) for m in range(1, 13)]
    ends = [date.fromordinal(d.toordinal() - 1) for d in [*starts[1:], date(year + 1, 1, 1)]]
    return [(starts[i], ends[j]) for i in range(12) for j in range(i, 12)]


def reservations_in_periods(summaries: DataFrame, periods: list[tuple[date, date]]) -> DataFrame:
    """Nights and estimated different reservations of each period, both dates included; a row for every
    period."""
    wanted = summaries.sparkSession.createDataFrame(sorted(set(periods)), "first_date date, last_date date")
    known = summaries.agg(F.min("stay_date").alias("first"), F.max("stay_date").alias("last"))
    # only dates that have summaries can count, however long a period is
    first, last = F.greatest("first_date", "first"), F.least("last_date", "last")
    days = wanted.crossJoin(known).where(first <= last).select("first_date", "last_date", F.explode(F.sequence(first, last)).alias("stay_date"))
    found = summaries.join(checked_broadcast(days), "stay_date").groupBy("first_date", "last_date").agg(
        F.sum("rn").alias("rn"), F.hll_sketch_estimate(F.hll_union_agg("reservations")).alias("reservations_approx"))
    return wanted.join(found, ["first_date", "last_date"], "left").select(
        "first_date", "last_date", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("rn", "reservations_approx")])
