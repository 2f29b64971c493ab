"""Runnable jobs: each takes a Spark session and the folder holding the hotel tables.

A job reads the tables it needs, applies its report's row predicate at the scan, builds the
on-the-books fact and returns the report DataFrame (lazy; nothing is collected).  The
DataFrame-level operators live in ``staylens.plans`` and ``staylens.operators`` and can be
used directly on a fact that was built once and persisted (see ``refresh_all_reports``).
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime, timezone
from inspect import signature

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.functions.columns import stay_in_years
from staylens.operators.otb import distinct_nights, enrich, on_books, otb_fact
from staylens.params import ReportParams, as_params
from staylens.plans import alos, bob, bob_views, budget, curves, daily, drivers, extract, heatmap, ledger, mix, models, monthly, outlook, pace, today
from staylens.sources.rates import rate_dimension
from staylens.sources.tables import HotelTables


def _params(as_of=None, **kw) -> ReportParams:
    return as_params(as_of, **kw)


def fact(
    spark: SparkSession,
    data_dir: str,
    p: ReportParams,
    where=None,
    active_only: bool = True,
    facts: DataFrame | None = None,
    tables: HotelTables | None = None,
    years: Iterable[int] | None = None,
) -> DataFrame:
    """On-the-books rows matching ``where`` (a predicate on extract columns).

    With ``facts`` (a stored fact built once, see ``staylens.refresh``) the predicate filters
    that table; otherwise the fact is built from the raw extract with the predicate at the scan.
    ``years`` names the stay years that ``where`` can match, as years before the current one: a
    stored fact has a folder for each stay year, and only these are read.
    """
    if facts is not None:
        if years is not None:
            facts = facts.filter(F.col("stay_year").isin([p.year(k) for k in years]))
        return facts if where is None else facts.filter(where)
    t = tables or HotelTables(spark, data_dir)
    return otb_fact(t.room_nights, t.exchange_rates, p, where=where, active_only=active_only, rates=t.rates(p.currency_id))


def build_otb_fact(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """The enriched on-the-books fact of every active night."""
    return fact(spark, data_dir, _params(as_of))


def monthly_otb(spark: SparkSession, data_dir: str, as_of=None, facts=None) -> DataFrame:
    """Room nights, revenue and revenue per guest-night per stay month for five years, each cut at the same day."""
    p = _params(as_of)
    return monthly.monthly_otb(fact(spark, data_dir, p, on_books(p, range(p.n_years)), facts=facts, years=range(p.n_years)), p)


def bob_report(spark: SparkSession, data_dir: str, as_of=None, facts=None) -> DataFrame:
    """Current vs last year on the books by month and market with month, market and grand totals."""
    p = _params(as_of)
    return bob.bob_report(fact(spark, data_dir, p, on_books(p, [0, 1]), facts=facts, years=[0, 1]), p)


def bob_by_month_market_year(spark: SparkSession, data_dir: str, as_of=None, facts=None) -> DataFrame:
    """Revenue, guests and room nights per (stay month, market, stay year) at the same-day cut."""
    p = _params(as_of)
    return bob.bob_by_month_market_year(fact(spark, data_dir, p, on_books(p, range(p.n_years)), facts=facts, years=range(p.n_years)))


def today_metrics(spark: SparkSession, data_dir: str, as_of=None, facts=None) -> DataFrame:
    """Reservations, room nights and revenue sold on the as-of day for stays this year (always one row)."""
    p = _params(as_of)
    return today.today_metrics(fact(spark, data_dir, p, today.sold_on_as_of(p), facts=facts, years=[0]))


def today_agent_rn(spark: SparkSession, data_dir: str, as_of=None, facts=None) -> DataFrame:
    """Room nights and revenue sold on the as-of day per travel agent (NULL agent = direct)."""
    p = _params(as_of)
    return today.today_agent_rn(fact(spark, data_dir, p, today.sold_on_as_of(p), facts=facts, years=[0]))


def today_rn_by_month(spark: SparkSession, data_dir: str, as_of=None, facts=None) -> DataFrame:
    """Room nights, revenue and revenue per guest-night sold on the as-of day, per stay month."""
    p = _params(as_of)
    return today.today_rn_by_month(fact(spark, data_dir, p, today.sold_on_as_of(p), facts=facts, years=[0]))


def _top(spark, data_dir, p, facts=None, tables=None):
    return daily.topn_markets(fact(spark, data_dir, p, on_books(p, [0]), facts=facts, years=[0], tables=tables), p.top_markets)


def topn_markets(spark: SparkSession, data_dir: str, as_of=None, facts=None) -> DataFrame:
    """The largest source markets by current-year room nights on the books, ranked."""
    p = _params(as_of)
    return _top(spark, data_dir, p, facts)


def today_rn_by_month_market(spark: SparkSession, data_dir: str, as_of=None, facts=None) -> DataFrame:
    """Room nights sold on the as-of day per stay month for the top markets, with their totals."""
    p = _params(as_of)
    t = HotelTables(spark, data_dir)
    sold = fact(spark, data_dir, p, today.sold_on_as_of(p), facts=facts, years=[0], tables=t)
    return daily.today_rn_by_month_market(sold, _top(spark, data_dir, p, facts, t))


def daily_market_rn(spark: SparkSession, data_dir: str, as_of=None, facts=None) -> DataFrame:
    """Current-year room nights on the books per stay date for each top market, with its total."""
    p = _params(as_of)
    y0 = fact(spark, data_dir, p, on_books(p, [0]), facts=facts, years=[0])
    return daily.daily_market_rn(y0, daily.topn_markets(y0, p.top_markets))


def daily_market_rn_prior(spark: SparkSession, data_dir: str, as_of=None, facts=None) -> DataFrame:
    """Last year's room nights at the same day per calendar day for the current daily markets."""
    p = _params(as_of)
    t = HotelTables(spark, data_dir)
    markets = daily.daily_markets(_top(spark, data_dir, p, facts, t))
    return daily.daily_market_rn_prior(fact(spark, data_dir, p, on_books(p, [1]), facts=facts, years=[1], tables=t), markets)


def daily_rn_totals_prior(spark: SparkSession, data_dir: str, as_of=None, facts=None) -> DataFrame:
    """Room nights per calendar day for each earlier year at its same-day cut, over the top markets."""
    p = _params(as_of)
    t = HotelTables(spark, data_dir)
    markets = daily.daily_markets(_top(spark, data_dir, p, facts, t))
    return daily.daily_rn_totals_prior(
        fact(spark, data_dir, p, on_books(p, range(1, p.n_years)), facts=facts, years=range(1, p.n_years), tables=t), markets
    )


def booking_pace(spark: SparkSession, data_dir: str, as_of=None, facts=None) -> DataFrame:
    """Room nights picked up in the last 15 days and the 15 before, per stay month, against last year."""
    p = _params(as_of)
    return pace.booking_pace(fact(spark, data_dir, p, pace.pace_rows(p), facts=facts, years=[0, 1]), p)


def annual_revenue(spark: SparkSession, data_dir: str, as_of=None, facts=None) -> DataFrame:
    """Total current-year revenue on the books at the as-of date (one row)."""
    p = _params(as_of)
    return pace.annual_revenue(fact(spark, data_dir, p, on_books(p, [0]), facts=facts, years=[0]))


def agent_performance(spark: SparkSession, data_dir: str, as_of=None, facts=None) -> DataFrame:
    """Top travel agents by current-year revenue, split by cleaned market, with last year's revenue."""
    p = _params(as_of)
    rows = fact(spark, data_dir, p, on_books(p, [0, 1]) & F.col("agent").isNotNull(), facts=facts, years=[0, 1])
    return pace.agent_performance(rows, p)


def market_yearly(spark: SparkSession, data_dir: str, as_of=None, facts=None) -> DataFrame:
    """Revenue and room nights per market for five years, each cut at the same day."""
    p = _params(as_of)
    rows = fact(spark, data_dir, p, on_books(p, range(p.n_years)) & F.col("market").isNotNull(), facts=facts, years=range(p.n_years))
    return pace.market_yearly(rows, p)


def _heatmap_groups(spark, data_dir, p, facts=None):
    t = HotelTables(spark, data_dir)
    return heatmap.heatmap_groups(fact(spark, data_dir, p, heatmap.forward_rows(p), facts=facts, years=[0, 1]), t.room_types)


def _cells(spark, data_dir, p, facts=None):
    return heatmap.rn_heatmap_cells(_heatmap_groups(spark, data_dir, p, facts))


def rn_heatmap_cells(spark: SparkSession, data_dir: str, as_of=None, facts=None) -> DataFrame:
    """Forward heat-map cells: room nights and revenue per guest-night by month, market and room type."""
    return _cells(spark, data_dir, _params(as_of), facts)


def rn_heatmap_wide(spark: SparkSession, data_dir: str, as_of=None, facts=None) -> DataFrame:
    """The forward heat map pivoted: one row per month and market, a column pair per room type."""
    p = _params(as_of)
    ids = heatmap.room_type_ids(HotelTables(spark, data_dir).room_types)
    return heatmap.rn_heatmap_wide(_heatmap_groups(spark, data_dir, p, facts), ids)


def unpivot_heatmap_wide(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """The pivoted heat map turned back into long cells (equals the cell report)."""
    ids = heatmap.room_type_ids(HotelTables(spark, data_dir).room_types)
    return heatmap.unpivot_heatmap_wide(rn_heatmap_wide(spark, data_dir, as_of), ids)


def rn_period_total(spark: SparkSession, data_dir: str, as_of=None, facts=None) -> DataFrame:
    """Room nights on the books for all forward stays, as one key-value row (none when empty)."""
    p = _params(as_of)
    return heatmap.rn_period_total(fact(spark, data_dir, p, heatmap.forward_rows(p), facts=facts, years=[0, 1]))


def occupancy_by_cell(spark: SparkSession, data_dir: str, as_of=None, facts=None) -> DataFrame:
    """Occupancy of each forward heat-map cell against rooms of the type times days in the month."""
    p = _params(as_of)
    return heatmap.occupancy_by_cell(_cells(spark, data_dir, p, facts), HotelTables(spark, data_dir).room_types)


def estimated_revenue(spark: SparkSession, data_dir: str, as_of=None, facts=None) -> DataFrame:
    """Estimated revenue of each forward heat-map cell: room nights times the cell price."""
    return heatmap.estimated_revenue(_cells(spark, data_dir, _params(as_of), facts))


def heat_intensity(spark: SparkSession, data_dir: str, as_of=None, facts=None) -> DataFrame:
    """Colour intensity of market cells relative to the busiest room type of the month and market."""
    return heatmap.heat_intensity(_cells(spark, data_dir, _params(as_of), facts))


def month_room_total(spark: SparkSession, data_dir: str, as_of=None, facts=None, markets=None) -> DataFrame:
    """All-markets heat-map line per month and room type over the listed markets, night-weighted price."""
    p = _params(as_of)
    if markets is None:
        listed = HotelTables(spark, data_dir).market_budget.select("market")
    else:
        listed = spark.createDataFrame([(m,) for m in markets], "market string")
    return heatmap.month_room_total(_cells(spark, data_dir, p, facts), listed)


def market_room_period_total(spark: SparkSession, data_dir: str, as_of=None, facts=None) -> DataFrame:
    """Per market and room type over all forward months: room nights and night-weighted price."""
    return heatmap.market_room_period_total(_cells(spark, data_dir, _params(as_of), facts))


def period_occupancy(spark: SparkSession, data_dir: str, as_of=None, facts=None, nights_open=None) -> DataFrame:
    """Occupancy of the whole forward period against all rooms times the nights the hotel is open."""
    p = _params(as_of)
    t = HotelTables(spark, data_dir)
    groups = _heatmap_groups(spark, data_dir, p, facts)
    # the all-rooms line over all months and markets counts every forward night
    total = groups.filter(F.col("is_month_total") & (F.col("room_type") == heatmap.ALL_ROOMS)).select(
        F.lit("year_total_rn").alias("key"), F.col("rn").alias("value")
    )
    nights = heatmap.nights_in_months(heatmap.rn_heatmap_cells(groups)) if nights_open is None else int(nights_open)
    return heatmap.period_occupancy(total, t.room_types, nights)


def ordered_markets(spark: SparkSession, data_dir: str, as_of=None, facts=None, markets=None) -> DataFrame:
    """Business display order of the markets present in the forward heat map, totals last."""
    p = _params(as_of)
    if markets is None:
        listed = heatmap.budget_markets(HotelTables(spark, data_dir).market_budget)
    else:
        listed = heatmap.listed_markets(spark, list(markets))
    return heatmap.ordered_markets(_cells(spark, data_dir, p, facts), listed)


def _alos_long(spark, data_dir, p, facts=None):
    rows = on_books(p, [0, 1]) & (F.datediff("departure_date", "arrival_date") > 0)
    return alos.alos_adb_by_month(fact(spark, data_dir, p, rows, facts=facts, years=[0, 1]))


def alos_adb_by_month(spark: SparkSession, data_dir: str, as_of=None, facts=None) -> DataFrame:
    """Average length of stay and revenue per stay night by market and month, two years at the same-day cut."""
    return _alos_long(spark, data_dir, _params(as_of), facts)


def alos_adb_wide(spark: SparkSession, data_dir: str, as_of=None, facts=None) -> DataFrame:
    """Length of stay and revenue per stay night pivoted: one row per market, a column pair per month."""
    p = _params(as_of)
    return alos.alos_adb_wide(_alos_long(spark, data_dir, p, facts), p)


def alos_adb_yoy(spark: SparkSession, data_dir: str, as_of=None, facts=None) -> DataFrame:
    """Change of length of stay and of revenue per stay night, current vs previous year."""
    p = _params(as_of)
    return alos.alos_adb_yoy(_alos_long(spark, data_dir, p, facts), p)


def alos_intensity(spark: SparkSession, data_dir: str, as_of=None, facts=None) -> DataFrame:
    """Length-of-stay colour scale (0 to 1) per market and month."""
    p = _params(as_of)
    return alos.alos_intensity(alos.alos_adb_yoy(_alos_long(spark, data_dir, p, facts), p))


def unpack_alos_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of every readable cell of the archived length-of-stay documents."""
    return alos.unpack_alos_documents(HotelTables(spark, data_dir).alos_documents)


def latest_alos_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of the most recently published length-of-stay document."""
    return alos.unpack_alos_documents(alos.latest_document(HotelTables(spark, data_dir).alos_documents))


def _bob(spark, data_dir, p, facts=None):
    return bob.bob_by_month_market_year(fact(spark, data_dir, p, on_books(p, range(p.n_years)), facts=facts, years=range(p.n_years)))


def bob_year_totals(spark: SparkSession, data_dir: str, as_of=None, facts=None) -> DataFrame:
    """Yearly totals over all markets: revenue, guests, room nights and revenue per guest-night."""
    p = _params(as_of)
    return bob_views.bob_year_totals(_bob(spark, data_dir, p, facts), p)


def bob_kpi_yoy(spark: SparkSession, data_dir: str, as_of=None, facts=None) -> DataFrame:
    """Yearly revenue, room nights and revenue per guest-night with change against the year before."""
    p = _params(as_of)
    return bob_views.bob_kpi_yoy(bob_views.bob_year_totals(_bob(spark, data_dir, p, facts), p))


def bob_monthly_series(spark: SparkSession, data_dir: str, as_of=None, facts=None, markets=None) -> DataFrame:
    """Monthly series per year over a chosen set of markets."""
    p = _params(as_of)
    return bob_views.bob_monthly_series(_bob(spark, data_dir, p, facts), p, markets)


def bob_market_breakdown(spark: SparkSession, data_dir: str, as_of=None, facts=None, month: int = 7) -> DataFrame:
    """For one stay month, every market's figures in each of the five years."""
    p = _params(as_of)
    return bob_views.bob_market_breakdown(_bob(spark, data_dir, p, facts), p, month)


def bob_yoy_by_market(spark: SparkSession, data_dir: str, as_of=None, facts=None) -> DataFrame:
    """Year-over-year change per market for each pair of consecutive years."""
    p = _params(as_of)
    return bob_views.bob_yoy_by_market(_bob(spark, data_dir, p, facts), p)


def market_mix_share(spark: SparkSession, data_dir: str, as_of=None, facts=None) -> DataFrame:
    """Share of each market in the month's room nights and revenue, five years at the same-day cut."""
    return bob_views.market_mix_share(_bob(spark, data_dir, _params(as_of), facts))


def _five_years(spark, data_dir, p, facts=None):
    return fact(spark, data_dir, p, on_books(p, range(p.n_years)), facts=facts, years=range(p.n_years))


def room_type_mix(spark: SparkSession, data_dir: str, as_of=None, facts=None) -> DataFrame:
    """Room nights, revenue and revenue per guest-night by room type and month, with shares."""
    p = _params(as_of)
    return mix.room_type_mix(_five_years(spark, data_dir, p, facts), HotelTables(spark, data_dir).room_types)


def revpar_by_month(spark: SparkSession, data_dir: str, as_of=None, facts=None) -> DataFrame:
    """Occupancy, average rate and revenue per available room per stay month, five years."""
    p = _params(as_of)
    capacity = mix.total_capacity(HotelTables(spark, data_dir).room_types)
    return mix.revpar_by_month(_five_years(spark, data_dir, p, facts), p, capacity)


def direct_vs_agent_mix(spark: SparkSession, data_dir: str, as_of=None, facts=None) -> DataFrame:
    """Room nights and revenue split between direct bookings, the largest agent and other agents."""
    p = _params(as_of)
    rows = _five_years(spark, data_dir, p, facts)
    return mix.direct_vs_agent_mix(rows, mix.top_agent(rows))


def rate_coverage(spark: SparkSession, data_dir: str, as_of=None, facts=None) -> DataFrame:
    """Active nights per stay month without a usable exchange rate (so without revenue)."""
    p = _params(as_of)
    return mix.rate_coverage(fact(spark, data_dir, p, facts=facts), p)


def budget_variance(spark: SparkSession, data_dir: str, as_of=None, facts=None) -> DataFrame:
    """Current-year revenue, guests and revenue per guest-night per market against the budget."""
    p = _params(as_of)
    rows = fact(spark, data_dir, p, on_books(p, [0]) & F.col("market").isNotNull(), facts=facts, years=[0])
    return mix.budget_variance(rows, HotelTables(spark, data_dir).market_budget, p)


def occupancy_calendar(spark: SparkSession, data_dir: str, as_of=None, facts=None) -> DataFrame:
    """Rooms sold and occupancy per day of the current year against the same day last year."""
    p = _params(as_of)
    capacity = mix.total_capacity(HotelTables(spark, data_dir).room_types)
    return mix.occupancy_calendar(fact(spark, data_dir, p, on_books(p, [0, 1]), facts=facts, years=[0, 1]), p, capacity)


def otb_pace_curve(spark: SparkSession, data_dir: str, as_of=None, facts=None, days_out=None) -> DataFrame:
    """Booking curve: room nights on the books at fixed days before each stay month, five years."""
    p = _params(as_of)
    rows = fact(spark, data_dir, p, stay_in_years(p.years), facts=facts, years=range(p.n_years))
    return curves.otb_pace_curve(rows, p, days_out)


def otb_history(spark: SparkSession, data_dir: str, as_of=None, facts=None, days: int = 365) -> DataFrame:
    """Daily history of the books per future stay month over the last year of snapshot days."""
    p = _params(as_of)
    return curves.otb_history(fact(spark, data_dir, p, curves.history_rows(p, days), facts=facts), p, days)


def daily_pickup(spark: SparkSession, data_dir: str, as_of=None, facts=None, days: int = 30) -> DataFrame:
    """Room nights, reservations and revenue picked up on each of the last sale days, by stay month."""
    p = _params(as_of)
    return curves.daily_pickup(fact(spark, data_dir, p, curves.daily_pickup_rows(p, days), facts=facts))


def pickup_forecast_additive(spark: SparkSession, data_dir: str, as_of=None, facts=None) -> DataFrame:
    """Forecast per remaining day of the year: books now plus the average late pickup of earlier years."""
    p = _params(as_of)
    return curves.pickup_forecast_additive(fact(spark, data_dir, p, curves.forecast_rows(p), facts=facts), p)


def _nights(spark, data_dir, active_only: bool, nights: DataFrame | None = None):
    """Distinct extract rows; ``nights`` is an already de-duplicated stored extract (for
    example the output of ``ingest_room_nights``), used without another shuffle."""
    if nights is not None:
        return nights.filter(F.col("status") == 1) if active_only else nights
    return distinct_nights(HotelTables(spark, data_dir).room_nights, active_only=active_only)


def booking_lead_time_profile(spark: SparkSession, data_dir: str, nights: DataFrame | None = None) -> DataFrame:
    """Reservations and room nights by lead-time band per market and arrival year."""
    return extract.booking_lead_time_profile(_nights(spark, data_dir, True, nights))


def los_distribution(spark: SparkSession, data_dir: str, nights: DataFrame | None = None) -> DataFrame:
    """Reservations and nights by length of stay per arrival year and market."""
    return extract.los_distribution(_nights(spark, data_dir, True, nights))


def cancellation_share(spark: SparkSession, data_dir: str, nights: DataFrame | None = None) -> DataFrame:
    """Share of booked room nights no longer active, by stay month and market."""
    return extract.cancellation_share(_nights(spark, data_dir, False, nights))


def market_name_variants(spark: SparkSession, data_dir: str, nights: DataFrame | None = None) -> DataFrame:
    """Every stored spelling of a market with its canonical form and row count."""
    return extract.market_name_variants(_nights(spark, data_dir, False, nights))


def reservation_stays(spark: SparkSession, data_dir: str, nights: DataFrame | None = None) -> DataFrame:
    """One stay per reservation rebuilt from its nights, flagged when inconsistent."""
    return extract.reservation_stays(_nights(spark, data_dir, False, nights))


def normalise_room_type(spark: SparkSession, data_dir: str, nights: DataFrame | None = None) -> DataFrame:
    """Every room-type spelling mapped to the dictionary, with row counts."""
    return extract.normalise_room_type(_nights(spark, data_dir, False, nights), HotelTables(spark, data_dir).room_types)


def data_quality_summary(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Counts of the extract's data problems per stay year."""
    p = _params(as_of)
    t = HotelTables(spark, data_dir)
    rates, rate_rows = rate_dimension(t.exchange_rates, p.currency_id)
    return extract.data_quality_summary(t.room_nights, rates, rate_rows, t.room_types, p)


def approx_reservations_by_stay_month(spark: SparkSession, data_dir: str, nights: DataFrame | None = None) -> DataFrame:
    """Approximate distinct reservations (HyperLogLog++) and exact nights per stay month."""
    return extract.approx_reservations_by_stay_month(_nights(spark, data_dir, True, nights))


def approx_revenue_quantiles_by_market(spark: SparkSession, data_dir: str, as_of=None, facts=None) -> DataFrame:
    """Approximate revenue-per-night quartiles and 90th percentile per market."""
    p = _params(as_of)
    return extract.approx_revenue_quantiles_by_market(fact(spark, data_dir, p, on_books(p, [0]), facts=facts, years=[0]))


def budget_phasing(spark: SparkSession, data_dir: str, as_of=None, facts=None) -> DataFrame:
    """Each market's yearly budget spread over the months by last year's pattern, fitting both margins."""
    p = _params(as_of)
    rows = fact(spark, data_dir, p, stay_in_years([p.year(1)]), facts=facts, years=[1])
    return budget.budget_phasing(rows, HotelTables(spark, data_dir).market_budget, p)


def final_rn_forecast_model(spark: SparkSession, data_dir: str, as_of=None, facts=None) -> DataFrame:
    """Learned final room nights per remaining stay date of the current year."""
    p = _params(as_of)
    return models.final_rn_forecast(fact(spark, data_dir, p, stay_in_years(p.years), facts=facts, years=range(p.n_years)), p)


def cancellation_risk_model(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Learned cancellation probability of active reservations arriving from the as-of date."""
    p = _params(as_of)
    return models.cancellation_risk(HotelTables(spark, data_dir).room_nights, p)


def forecast_backtest(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Held-out accuracy of the learned forecast: trained on Y2..Y4, scored on Y1 from its books
    at the same day, against the error of taking the books as final."""
    p = _params(as_of)
    return models.forecast_holdout_error(fact(spark, data_dir, p, stay_in_years(p.years)), p)


def cancellation_model_check(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Held-out area under ROC and calibration of the cancellation model on known outcomes."""
    return models.cancellation_holdout(HotelTables(spark, data_dir).room_nights, _params(as_of))


def rate_gaps(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Days without a usable reporting-currency rate and the nights left without revenue."""
    p = _params(as_of)
    return mix.rate_gaps(fact(spark, data_dir, p), HotelTables(spark, data_dir).exchange_rates, p)


def weekday_mix(spark: SparkSession, data_dir: str, as_of=None, facts=None) -> DataFrame:
    """On-the-books nights and revenue by day of week, five years at the same-day cut."""
    p = _params(as_of)
    return mix.weekday_mix(fact(spark, data_dir, p, on_books(p, range(p.n_years)), facts=facts, years=range(p.n_years)))


def market_pickup(spark: SparkSession, data_dir: str, as_of=None, facts=None) -> DataFrame:
    """Nights and revenue picked up per market in the last 7 and 30 sale days, against last year."""
    p = _params(as_of)
    return pace.market_pickup(fact(spark, data_dir, p, pace.market_pickup_rows(p), facts=facts, years=[0, 1]), p)


def channel_pace(spark: SparkSession, data_dir: str, as_of=None, facts=None) -> DataFrame:
    """Booking pace per stay month, split by direct bookings and agents."""
    p = _params(as_of)
    return pace.channel_pace(fact(spark, data_dir, p, pace.pace_rows(p), facts=facts, years=[0, 1]), p)


def budget_outlook(spark: SparkSession, data_dir: str, as_of=None, facts=None) -> DataFrame:
    """Revenue each market will probably reach this year, against its budget."""
    p = _params(as_of)
    rows = fact(spark, data_dir, p, stay_in_years([p.year(1), p.year(0)]) & F.col("market").isNotNull(), facts=facts, years=[0, 1])
    return outlook.budget_outlook(rows, HotelTables(spark, data_dir).market_budget, p)


def sellable_occupancy(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Occupancy per day and room type of the rooms that are not closed, with oversold rooms."""
    p, t = _params(as_of), HotelTables(spark, data_dir)
    return outlook.sellable_occupancy(distinct_nights(t.room_nights, on_books(p, [0])), t.room_types, t.room_closures, p)


def pickup_forecast_backtest(spark: SparkSession, data_dir: str, as_of=None, facts=None) -> DataFrame:
    """Error of the additive pickup forecast on last year, by days ahead, against the books alone."""
    p = _params(as_of)
    return outlook.pickup_forecast_backtest(fact(spark, data_dir, p, stay_in_years(p.years[1:]), facts=facts, years=range(1, p.n_years)), p)


def books_change_by_cause(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nights and revenue won and lost since the extract by new, changed, cancelled and removed nights."""
    p, t = _params(), HotelTables(spark, data_dir)
    return ledger.books_change_by_cause(t.room_nights, t.room_night_changes, t.rates(p.currency_id), p)


def net_pickup_by_sale_date(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Nights booked and cancelled per day and stay month, and the books as they stood that evening."""
    p, t = _params(as_of), HotelTables(spark, data_dir)
    nights = enrich(distinct_nights(t.room_nights, active_only=False), *t.rates(p.currency_id), p, keep_status=True)
    return ledger.net_pickup_by_sale_date(nights, t.cancellations, p)


def past_report(
    spark: SparkSession, data_dir: str, moment: datetime | str = "2026-06-18T12:00:00+00:00", report: str = "bob_by_month_market_year",
    history: DataFrame | None = None, **options,
) -> DataFrame:
    """Any report on the fact as the books stood at a past moment: changes made later don't count.

    ``moment`` is taken as UTC unless it has an offset.  With ``history`` (see ``loads.room_night_history``)
    its valid rows are read; otherwise the extract is merged with the changes made by then."""
    job = globals().get(report)
    if job is None or "facts" not in signature(job).parameters:
        raise ValueError(f"{report} is no report on the fact")
    moment = datetime.fromisoformat(moment) if isinstance(moment, str) else moment
    moment = moment.astimezone(timezone.utc) if moment.tzinfo else moment.replace(tzinfo=timezone.utc)
    p, t = _params(moment.date()), HotelTables(spark, data_dir)
    nights = ledger.nights_at(t.room_nights, t.room_night_changes, moment) if history is None else ledger.valid_nights(history, moment)
    facts = otb_fact(nights, t.exchange_rates, p, keep_sale_time=True, rates=t.rates(p.currency_id), already_distinct=True)
    return job(spark, data_dir, p.as_of, facts=facts, **options)


def revenue_change_drivers(spark: SparkSession, data_dir: str, as_of=None, facts=None) -> DataFrame:
    """This year's revenue change against last year split into nights, local prices and exchange rate."""
    p = _params(as_of)
    return drivers.revenue_change_drivers(fact(spark, data_dir, p, on_books(p, [0, 1]), facts=facts, years=[0, 1]), p)


def same_day_books_as_they_stood(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Five years' books at the same day, with nights that were cancelled only later."""
    p, t = _params(as_of), HotelTables(spark, data_dir)
    nights = distinct_nights(t.room_nights, on_books(p, range(p.n_years)), active_only=False)
    return drivers.same_day_books_as_they_stood(enrich(nights, *t.rates(p.currency_id), p, keep_status=True), t.cancellations, p)


def revenue_with_filled_rates(spark: SparkSession, data_dir: str, as_of=None, facts=None) -> DataFrame:
    """Monthly revenue on the books with nights without a rate valued at the last known one."""
    p, t = _params(as_of), HotelTables(spark, data_dir)
    otb = fact(spark, data_dir, p, on_books(p, range(p.n_years)), facts=facts, years=range(p.n_years), tables=t)
    return drivers.revenue_with_filled_rates(otb, t.rates(p.currency_id)[0], p)
