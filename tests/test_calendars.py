"""Known answers of the calendars around the turn of a year."""

from __future__ import annotations

import datetime as dt

from roomledger.operators.calendars import date_dimension, fiscal_periods


def test_days_around_new_year(spark):
    days = {r.date_day: r for r in date_dimension(spark, "2020-12-27", "2021-01-05").collect()}
    assert len(days) == 9
    sunday, friday, monday = (days[dt.date(*d)] for d in ((2020, 12, 27), (2021, 1, 1), (2021, 1, 4)))
    assert len(sunday) == 36
    assert (sunday.day_of_week, sunday.day_of_week_iso) == (1, 7)
    assert (monday.day_of_week, monday.day_of_week_iso) == (2, 1)
    # 2020 has 53 ISO weeks, so the first days of January belong to the last of them.
    assert friday.iso_week_of_year == 53 and monday.iso_week_of_year == 1
    assert friday.iso_week_start_date == dt.date(2020, 12, 28)
    assert friday.prior_year_over_year_date_day == dt.date(2020, 1, 3)
    assert friday.prior_year_iso_week_start_date == dt.date(2019, 12, 30)
    assert friday.prior_year_iso_week_end_date == dt.date(2020, 1, 5)
    assert friday.quarter_end_date == dt.date(2021, 3, 31) and friday.year_number == 2021


def test_fiscal_weeks_follow_4_5_4(spark):
    rows = fiscal_periods(spark, "2021-01-01", "2024-03-01", year_end_month=1).collect()
    years = {}
    for r in rows:
        years.setdefault(r.fiscal_year_number, {}).setdefault(r.fiscal_period_number, set()).add(
            r.fiscal_week_of_year)
    # The year that ends near 31 January 2023 has 52 weeks.
    ended = next(r.fiscal_year_number for r in rows if r.date_day == dt.date(2022, 6, 1))
    assert [len(years[ended][p]) for p in range(1, 13)] == [4, 5, 4] * 4
    # The next one ends on 3 February 2024; its 53rd week joins the last period.
    longer = next(r for r in rows if r.date_day == dt.date(2024, 2, 3))
    assert longer.fiscal_week_of_year == 53 and longer.fiscal_period_number == 12
    assert longer.year_end_date == dt.date(2024, 2, 3) and longer.week_of_period == 5
