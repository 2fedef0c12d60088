"""Generated tables: date spines and calendar dimensions.

All of them start from ``spark.range``, which Spark generates in parallel
without reading data, so a calendar of any length costs no shuffle.  The
fiscal calendar uses windows only over its small per-year summary rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roomledger.functions.dates import as_date

_PERIOD_UNITS = {"day", "week", "month", "quarter", "year"}


def _periods_between(datepart: str, start: dt.date, end: dt.date) -> int:
    if datepart == "day":
        return (end - start).days
    if datepart == "week":
        return -(-(end - start).days // 7)
    months = (end.year - start.year) * 12 + end.month - start.month
    if datepart == "month":
        return months + (1 if end.day > start.day else 0)
    if datepart == "quarter":
        return -(-(months + (1 if end.day > start.day else 0)) // 3)
    if datepart == "year":
        return end.year - start.year + (1 if (end.month, end.day) > (start.month, start.day) else 0)
    raise ValueError(f"unsupported datepart {datepart!r}")


def date_spine(spark: SparkSession, datepart: str, start_date, end_date) -> DataFrame:
    """One row per ``datepart`` step from ``start_date``, excluding ``end_date``.

    The column is named ``date_<datepart>`` and holds dates.
    """
    if datepart not in _PERIOD_UNITS:
        raise ValueError(f"unsupported datepart {datepart!r}")
    start, end = as_date(start_date), as_date(end_date)
    n = max(_periods_between(datepart, start, end), 0)
    idx = F.col("id").cast("int")
    base = F.lit(start)
    if datepart == "day":
        value = F.date_add(base, idx)
    elif datepart == "week":
        value = F.date_add(base, idx * 7)
    elif datepart == "month":
        value = F.add_months(base, idx)
    elif datepart == "quarter":
        value = F.add_months(base, idx * 3)
    else:
        value = F.add_months(base, idx * 12)
    name = f"date_{datepart}"
    return (spark.range(0, n).select(value.alias(name))
            .where(F.col(name) < F.lit(end)))


def date_dimension(spark: SparkSession, start_date, end_date) -> DataFrame:
    """Calendar of 36 columns for every day in [start_date, end_date).

    Weeks start on Monday; ``day_of_week`` counts from Sunday (1) and
    ``day_of_week_iso`` from Monday (1).  Prior-year months step back one calendar year;
    prior-year weeks step back 364 days so the weekday stays the same.
    """
    d = F.col("date_day")
    week_start = F.trunc(d, "week")
    iso_week_start = week_start
    month_start = F.trunc(d, "month")
    quarter_start = F.trunc(d, "quarter")
    year_start = F.trunc(d, "year")
    prior_year_date = F.add_months(d, -12)
    prior_year_week_date = F.date_sub(d, 364)
    spine = date_spine(spark, "day", start_date, end_date)
    return spine.select(
        d.alias("date_day"),
        F.date_sub(d, 1).alias("prior_date_day"),
        F.date_add(d, 1).alias("next_date_day"),
        prior_year_date.alias("prior_year_date_day"),
        prior_year_week_date.alias("prior_year_over_year_date_day"),
        F.dayofweek(d).alias("day_of_week"),
        (F.weekday(d) + 1).alias("day_of_week_iso"),
        F.date_format(d, "EEEE").alias("day_of_week_name"),
        F.date_format(d, "EEE").alias("day_of_week_name_short"),
        F.dayofmonth(d).alias("day_of_month"),
        F.dayofyear(d).alias("day_of_year"),
        week_start.alias("week_start_date"),
        F.date_add(week_start, 6).alias("week_end_date"),
        F.trunc(prior_year_week_date, "week").alias("prior_year_week_start_date"),
        F.date_add(F.trunc(prior_year_week_date, "week"), 6).alias("prior_year_week_end_date"),
        F.weekofyear(d).alias("week_of_year"),
        iso_week_start.alias("iso_week_start_date"),
        F.date_add(iso_week_start, 6).alias("iso_week_end_date"),
        F.trunc(prior_year_week_date, "week").alias("prior_year_iso_week_start_date"),
        F.date_add(F.trunc(prior_year_week_date, "week"), 6).alias("prior_year_iso_week_end_date"),
        F.weekofyear(prior_year_week_date).alias("prior_year_iso_week_of_year"),
        F.weekofyear(d).alias("iso_week_of_year"),
        F.weekofyear(prior_year_week_date).alias("prior_year_week_of_year"),
        F.month(d).alias("month_of_year"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.date_format(d, "MMM").alias("month_name_short"),
        month_start.alias("month_start_date"),
        F.last_day(d).alias("month_end_date"),
        F.trunc(prior_year_date, "month").alias("prior_year_month_start_date"),
        F.last_day(prior_year_date).alias("prior_year_month_end_date"),
        F.quarter(d).alias("quarter_of_year"),
        quarter_start.alias("quarter_start_date"),
        F.date_sub(F.add_months(quarter_start, 3), 1).alias("quarter_end_date"),
        F.year(d).alias("year_number"),
        year_start.alias("year_start_date"),
        F.date_sub(F.add_months(year_start, 12), 1).alias("year_end_date"),
    )


def fiscal_year_dates(spark: SparkSession, start_date, end_date, year_end_month: int = 12,
                      week_start_day: int = 1, shift_year: int = 1) -> DataFrame:
    """52/53-week fiscal years over the days in [start_date, end_date).

    A fiscal year ends on the last ``week_start_day - 1`` weekday (1 is
    Sunday) nearest the end of ``year_end_month`` and is numbered by the
    calendar year of that end minus ``shift_year``.  The first year
    in the range is dropped because its start lies before the range.
    Returns ``date_day``, ``fiscal_year_number``, ``fiscal_week_of_year``,
    ``year_start_date`` and ``year_end_date``.
    """
    days = date_spine(spark, "day", start_date, end_date)
    d = F.col("date_day")
    first, last = as_date(start_date), as_date(end_date)
    # Weekday that ends a fiscal week (Sunday=1 .. Saturday=7).
    week_end_dow = ((week_start_day + 5) % 7) + 1
    # One candidate year end per calendar year: the week-end weekday nearest
    # the last day of ``year_end_month`` (at most three days away).
    target = F.last_day(F.make_date(F.col("id").cast("int"), F.lit(year_end_month), F.lit(1)))
    ahead = (F.lit(week_end_dow) - F.dayofweek(target) + 7) % 7
    year_end = F.when(ahead <= 3, F.date_add(target, ahead)).otherwise(F.date_sub(target, 7 - ahead))
    year_ends = spark.range(first.year - 1, last.year + 2).select(
        year_end.alias("year_end_date"),
        (F.col("id") - F.lit(shift_year)).cast("int").alias("fiscal_year_number"))
    # One row per year: this window stays tiny whatever the date range.
    w = Window.orderBy("year_end_date")
    years = (year_ends
             .withColumn("year_start_date", F.date_add(F.lag("year_end_date").over(w), 1))
             .where(F.col("year_start_date").isNotNull()
                    & (F.col("year_start_date") >= F.lit(first))))
    joined = days.join(F.broadcast(years),
                       d.between(F.col("year_start_date"), F.col("year_end_date")))
    return joined.select(
        "date_day", "fiscal_year_number", "year_start_date", "year_end_date",
        (F.floor(F.datediff(d, F.col("year_start_date")) / 7) + 1).cast("int").alias("fiscal_week_of_year"),
    )


def fiscal_periods(spark: SparkSession, start_date, end_date, year_end_month: int = 12,
                   week_start_day: int = 1, shift_year: int = 1) -> DataFrame:
    """Retail 4-5-4 periods on top of :func:`fiscal_year_dates`.

    Each quarter has weeks of 4, 5 and 4; a 53rd week joins period 12.
    """
    years = fiscal_year_dates(spark, start_date, end_date, year_end_month, week_start_day, shift_year)
    week = F.least(F.col("fiscal_week_of_year"), F.lit(52))
    quarter = F.floor((week - 1) / 13).cast("int") + 1
    week_in_quarter = ((week - 1) % 13) + 1
    period_of_quarter = (F.when(week_in_quarter <= 4, 1)
                         .when(week_in_quarter <= 9, 2).otherwise(3))
    period = (quarter - 1) * 3 + period_of_quarter
    period_start_week = (quarter - 1) * 13 + F.when(period_of_quarter == 1, 1) \
        .when(period_of_quarter == 2, 5).otherwise(10)
    return years.select(
        "date_day", "fiscal_year_number", "year_start_date", "year_end_date",
        "fiscal_week_of_year",
        period.cast("int").alias("fiscal_period_number"),
        quarter.alias("fiscal_quarter_number"),
        period_of_quarter.cast("int").alias("fiscal_period_of_quarter"),
        (F.col("fiscal_week_of_year") - period_start_week + 1).cast("int").alias("week_of_period"),
    )
