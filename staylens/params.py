"""Report parameters: the as-of date and the year/cutoff calendar derived from it.

Every report is evaluated "as of" a date T.  The current stay year is Y0 = year(T) and
Yk = Y0 - k.  A night of stay year Yk is *on the books* when it was sold on or before
cutoff_k = T shifted back by 12k months, so that every year is compared at the same day.
A month-end T maps to the month end of the shifted month (2027-02-28 -> 2024-02-29).
The cutoffs are plain Python dates computed once on the driver and enter the plans as
literals, so Catalyst can fold and push them down.
"""

from __future__ import annotations

import calendar
from dataclasses import dataclass, field
from datetime import date, datetime, timezone

DEFAULT_AS_OF = date(2026, 6, 15)


def last_day_of_month(year: int, month: int) -> int:
    """Number of days of a calendar month."""
    return calendar.monthrange(year, month)[1]


def shift_months(d: date, months: int) -> date:
    """Shift a date by whole months; a month-end date stays on the month end."""
    total = d.year * 12 + (d.month - 1) + months
    year, month = divmod(total, 12)
    month += 1
    end = last_day_of_month(year, month)
    if d.day == last_day_of_month(d.year, d.month):
        return date(year, month, end)
    return date(year, month, min(d.day, end))


def utc_midnight(d: date) -> datetime:
    """The instant a UTC calendar day starts, as an aware datetime."""
    return datetime(d.year, d.month, d.day, tzinfo=timezone.utc)


@dataclass(frozen=True)
class ReportParams:
    """Parameters shared by the reports.

    as_of         the as-of date T (never the wall clock inside a report)
    n_years       number of stay years compared (Y0 .. Y{n-1})
    home_market   market whose revenue converts at the sale-date rate
    currency_id   reporting currency of the exchange-rate table
    top_markets   size of the market focus list of the daily reports
    top_agents    size of the agent ranking
    """

    as_of: date = DEFAULT_AS_OF
    n_years: int = 5
    home_market: str = "Local"
    currency_id: int = 1013
    top_markets: int = 15
    top_agents: int = 20
    extra: dict = field(default_factory=dict, compare=False)

    @property
    def base_year(self) -> int:
        return self.as_of.year

    def year(self, k: int) -> int:
        return self.base_year - k

    def cutoff(self, k: int) -> date:
        return shift_months(self.as_of, -12 * k)

    @property
    def years(self) -> list[int]:
        """Stay years Y0 .. Y{n-1}, newest first."""
        return [self.year(k) for k in range(self.n_years)]


def as_params(as_of: date | str | None = None, **kwargs) -> ReportParams:
    """Report parameters from an as-of date (date, ISO text or None for the default)."""
    if as_of is None:
        return ReportParams(**kwargs)
    if isinstance(as_of, str):
        as_of = date.fromisoformat(as_of)
    return ReportParams(as_of=as_of, **kwargs)
