"""Column builders shared by the reports.

All are built-in Spark expressions, so they stay inside whole-stage code generation.
Spark runs with ANSI semantics, where a plain division by zero raises; every ratio here
therefore goes through ``safe_div``.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from staylens.params import utc_midnight

# English three-letter month names, January first.
MONTH_ABBR = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]

MICROS_PER_DAY = 86_400_000_000


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: str | Column) -> Column:
    """Calendar date of an instant in UTC, independent of the session time zone."""
    days = F.floor(F.unix_micros(col(ts)) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def sold_on_or_before(d: date, ts: str = "sale_time") -> Column:
    """``utc_date(sale_time) <= d`` written on the raw timestamp so parquet can skip row groups."""
    return col(ts) < F.lit(utc_midnight(d + timedelta(days=1)))


def sold_after(d: date, ts: str = "sale_time") -> Column:
    """``utc_date(sale_time) > d`` on the raw timestamp."""
    return col(ts) >= F.lit(utc_midnight(d + timedelta(days=1)))


def stay_in_years(years, c: str = "stay_date") -> Column:
    """Half-open date range over whole stay years; unlike ``year(x) IN (...)`` it is pushed to the scan."""
    lo, hi = min(years), max(years)
    return (col(c) >= F.lit(date(lo, 1, 1))) & (col(c) < F.lit(date(hi + 1, 1, 1)))


def safe_div(num: Column, den: Column) -> Column:
    """num / den, NULL when den is 0 or NULL."""
    return num / F.nullif(den, F.lit(0))


def round_half_away(c: Column, scale: int = 0) -> Column:
    """Round half away from zero on the decimal value of a DOUBLE.

    The double is first cast to 8 decimals so that a value like 10189.425, stored in binary
    as 10189.42499..., rounds to 10189.43 as in exact arithmetic.
    """
    return F.round(c.cast(DecimalType(38, 8)), scale).cast("double")


def pct_change(cur: Column, prev: Column) -> Column:
    """(cur - prev) / prev * 100, NULL when prev is 0 or NULL."""
    return safe_div(cur - prev, prev) * F.lit(100.0)


def month_label(month: str | Column) -> Column:
    """English three-letter month name of a month number 1..12."""
    return F.element_at(F.array(*[F.lit(m) for m in MONTH_ABBR]), col(month).cast("int"))


def days_in_month(d: str | Column) -> Column:
    return F.dayofmonth(F.last_day(col(d)))


def clamp01(c: Column) -> Column:
    """``c`` within 0 and 1, NULL when it is NULL."""
    return F.when(c.isNotNull(), F.least(F.greatest(c, F.lit(0.0)), F.lit(1.0)))


def blank_to_null(c: str | Column) -> Column:
    """Trimmed text, NULL when it is empty after trimming."""
    return F.nullif(F.trim(col(c)), F.lit(""))
