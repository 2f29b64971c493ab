from datetime import date

from staylens.params import ReportParams, shift_months


def test_month_end_maps_to_month_end():
    assert shift_months(date(1999, 2, 28), -36) == date(1996, 2, 29)
    assert shift_months(date(2024, 2, 29), -12) == date(2023, 2, 28)
    assert shift_months(date(2026, 4, 30), -1) == date(2026, 3, 31)


def test_mid_month_keeps_day_and_clips():
    assert shift_months(date(2026, 6, 15), -12) == date(2025, 6, 15)
    assert shift_months(date(2026, 3, 30), -1) == date(2026, 2, 28)


def test_years_and_cutoffs():
    p = ReportParams(as_of=date(2026, 6, 15))
    assert p.years == [2026, 2025, 2024, 2023, 2022]
    assert [p.cutoff(k) for k in range(5)] == [date(y, 6, 15) for y in (2026, 2025, 2024, 2023, 2022)]
    end = ReportParams(as_of=date(2027, 2, 28))
    assert end.cutoff(3) == date(2024, 2, 29)
