"""Dense axes (calendar spines) built from parameters, never from data.

Reports that must show every month or every year even when nothing was sold left-join their
(small, already aggregated) result to one of these grids.  The grids have a fixed number of
rows (12, 13, 5 x 12 ...) so broadcasting them or the aggregate is always bounded.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.functions.columns import month_label

GRAND_TOTAL_MONTH = 99

# Full English month names, January first; month 99 is the all-months line.
MONTH_NAMES = [
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
]


def months(spark: SparkSession) -> DataFrame:
    """Months 1..12 with their three-letter label."""
    m = spark.range(1, 13).select(F.col("id").cast("int").alias("stay_month"))
    return m.withColumn("month_label", month_label("stay_month"))


def year_months(spark: SparkSession, years: list[int]) -> DataFrame:
    """Every (stay_year, stay_month) of the given years."""
    ys = F.array(*[F.lit(int(y)) for y in years])
    g = spark.range(len(years) * 12).select(
        F.element_at(ys, (F.col("id") / 12).cast("int") + 1).alias("stay_year"),
        (F.col("id") % 12 + 1).cast("int").alias("stay_month"),
    )
    return g.withColumn("month_label", month_label("stay_month"))


def report_months(spark: SparkSession) -> DataFrame:
    """Months 1..12 and the grand-total month 99 with full English labels."""
    names = F.array(*[F.lit(n) for n in MONTH_NAMES])
    m = spark.range(1, 13).union(spark.range(GRAND_TOTAL_MONTH, GRAND_TOTAL_MONTH + 1))
    return m.select(
        F.col("id").cast("int").alias("month_num"),
        F.when(F.col("id") == GRAND_TOTAL_MONTH, F.lit("GRAND TOTAL"))
        .otherwise(F.element_at(names, F.col("id").cast("int")))
        .alias("month_label"),
    )


def days(spark: SparkSession, start: date, end: date) -> DataFrame:
    """Every calendar day from start to end inclusive."""
    n = (end - start).days + 1
    return spark.range(n).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("day"))
