"""Sums of the books, from which the published reports are made and kept up to date.

The published reports need few details of a night: its month or day of stay, its market, its agent or
room type, and whether it was sold in time.  ``book_sums`` keeps just these, with the number of
nights and their revenue and guests, in one table of six parts (``PARTS``).  Each row stands for its
nights: it has the columns of the fact, so the reports run on a part (``part_rows``) as on the fact itself.

The sums can be corrected.  When a night changes, its old version is taken out and the new one put in
(``change``, ``corrected``), at the cost of the changed nights.  Revenue is summed as DECIMAL, so that what is taken out
is exactly what had been put in, and sums do not depend on how the rows were partitioned.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.functions.columns import utc_date
from staylens.operators.otb import on_books
from staylens.params import ReportParams, utc_midnight
from staylens.plans import heatmap, pace, today

KEYS = ["part", "reservation_id", "stay_date", "sale_time", "market", "agent", "room_type", "los"]
#: Nights, those with a revenue and their revenue, those with known guests and their guests.
SUMS = {"nights": "bigint", "priced": "bigint", "revenue": "decimal(38,10)", "counted": "bigint", "guests": "decimal(38,1)"}
PARTS = ["today", "books", "pace", "agents", "forward", "stays"]


def _sale_day(p: ReportParams) -> Column:
    """Stands for the sale time of a night on the books: the as-of day itself, or a day long before
    its year's cutoff."""
    early = F.lit(None).cast("timestamp")
    for k in range(p.n_years):
        early = F.when(F.year("stay_date") == p.year(k), F.lit(utc_midnight(p.cutoff(k) - timedelta(days=365)))).otherwise(early)
    return F.when(today.sold_on_as_of(p), F.lit(utc_midnight(p.as_of))).otherwise(early)


def _parts(p: ReportParams) -> dict[str, tuple[Column, dict[str, Column]]]:
    """Which nights each part holds, and the details it keeps of them."""
    day, month, year = F.col("stay_date"), F.trunc("stay_date", "month"), F.trunc("stay_date", "year")
    market, agent = F.col("market"), F.col("agent")
    two_years = on_books(p, [0, 1])
    return {
        "today": (today.sold_on_as_of(p), {"reservation_id": F.col("reservation_id"), "stay_date": month, "sale_time": _sale_day(p), "agent": agent}),
        "books": (on_books(p, range(p.n_years)), {"stay_date": day, "sale_time": _sale_day(p), "market": market}),
        "pace": (pace.pace_rows(p), {"stay_date": month, "sale_time": F.timestamp_micros(F.unix_date(utc_date("sale_time")).cast("bigint") * 86_400_000_000)}),
        "agents": (two_years & agent.isNotNull(), {"stay_date": year, "sale_time": _sale_day(p), "market": market, "agent": agent}),
        "forward": (heatmap.forward_rows(p), {"stay_date": day, "market": market, "room_type": F.col("room_type")}),
        "stays": (two_years & (F.col("los") > 0), {"stay_date": month, "sale_time": _sale_day(p), "market": market, "los": F.col("los")}),
    }


def _add_up(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*KEYS).agg(*[F.sum(c).cast(t).alias(c) for c, t in SUMS.items()])


def book_sums(facts: DataFrame, p: ReportParams) -> DataFrame:
    """The sums of the nights of a fact (with ``sale_time``), for one as-of date."""
    types = {f.name: f.dataType for f in facts.schema.fields}

    def entry(name: str, kept: dict[str, Column]) -> Column:
        return F.struct(F.lit(name).alias("part"), *[kept.get(k, F.lit(None)).cast(types[k]).alias(k) for k in KEYS[1:]])

    entries = F.array(*[F.when(holds, entry(name, kept)) for name, (holds, kept) in _parts(p).items()])
    known = {"priced": F.col("revenue").isNotNull(), "counted": F.col("guests").isNotNull()}
    rows = facts.select(
        F.explode(F.filter(entries, lambda e: e.isNotNull())).alias("e"), F.lit(1).cast("bigint").alias("nights"),
        *[c.cast("bigint").alias(name) for name, c in known.items()], *[F.coalesce(F.col(c).cast(SUMS[c]), F.lit(0)).alias(c) for c in ("revenue", "guests")])
    return _add_up(rows.select("e.*", *SUMS))


def change(gone: DataFrame, new: DataFrame) -> DataFrame:
    """What replacing the nights summed in ``gone`` by those in ``new`` does to the sums."""
    less = gone.select(*KEYS, *[(-F.col(c)).cast(t).alias(c) for c, t in SUMS.items()])
    moved = F.lit(False)
    for c in SUMS:
        moved = moved | (F.col(c) != 0)
    return _add_up(less.unionByName(new)).where(moved)


def corrected(sums: DataFrame, change: DataFrame) -> DataFrame:
    """``sums`` after a ``change``."""
    return _add_up(sums.unionByName(change)).where("nights != 0")


def part_rows(sums: DataFrame, part: str) -> DataFrame:
    """One part, with the columns of the fact that the reports use."""
    rows = sums.where(F.col("part") == part)
    return rows.select(
        "reservation_id", "stay_date", "sale_time", "market", "agent", "room_type", "los", "nights",
        F.when(F.col("priced") > 0, F.col("revenue")).alias("revenue"), F.when(F.col("counted") > 0, F.col("guests")).alias("guests"),
        utc_date("sale_time").alias("sale_date"), F.year("stay_date").alias("stay_year"), F.month("stay_date").alias("stay_month"),
        F.col("stay_date").alias("arrival_date"), F.date_add("stay_date", F.col("los")).alias("departure_date"))
