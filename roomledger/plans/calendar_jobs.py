"""Calendar tables and date enrichment of staged reviews.

The calendars span the dates the review feed actually covers: the bounds are
one aggregate over the raw date column, and the days in between are generated
in parallel.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomledger.functions import dates as DT
from roomledger.operators.calendars import date_dimension, fiscal_periods
from roomledger.plans.settings import DEFAULT_SETTINGS, RunSettings
from roomledger.plans.staging import staged_tables
from roomledger.sources.tables import read_raw

# Retail 4-5-4 convention: the fiscal year ends near the end of January, weeks start on Sunday.
RETAIL_YEAR_END_MONTH = 1
RETAIL_WEEK_START_DAY = 1


def review_time_enrichment(stg_reviews: DataFrame, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """ISO week, week bounds, names, prior-year dates and offsets of each review date."""
    d = F.col("review_date")
    as_of = settings.as_of_date_lit()
    return stg_reviews.select(
        "listing_id", "review_date",
        DT.day_of_week(d, isoweek=True).alias("iso_day_of_week"),
        DT.week_start(d).alias("week_start"),
        DT.week_end(d).alias("week_end"),
        DT.iso_week_of_year(d).alias("iso_week_of_year"),
        DT.day_name(d, short=True).alias("day_name_short"),
        DT.month_name(d, short=False).alias("month_name"),
        DT.day_of_year(d).alias("day_of_year"),
        DT.month_start(d).alias("month_start"),
        F.add_months(DT.month_start(d), -12).alias("prior_year_month_start"),
        F.date_sub(d, 364).alias("prior_year_week_date"),
        F.datediff(as_of, d).alias("days_since"),
        DT.periods_since(d, "month", settings.as_of_date).alias("months_since"),
    )


def review_date_bounds(raw_reviews: DataFrame) -> tuple[dt.date, dt.date] | None:
    """First review date and the day after the last one (one aggregate row)."""
    day = F.to_date("date")
    row = raw_reviews.agg(F.min(day).alias("lo"), F.max(day).alias("hi")).first()
    if row["lo"] is None:
        return None
    return row["lo"], row["hi"] + dt.timedelta(days=1)


def review_period_date_dimension(spark: SparkSession, raw_reviews: DataFrame) -> DataFrame:
    """The 36-column date dimension over the review feed's date range."""
    bounds = review_date_bounds(raw_reviews)
    if bounds is None:
        return date_dimension(spark, dt.date(2000, 1, 1), dt.date(2000, 1, 1))
    return date_dimension(spark, *bounds)


def review_period_fiscal_calendar(spark: SparkSession, raw_reviews: DataFrame) -> DataFrame:
    """Retail 4-5-4 fiscal calendar over the review feed's date range."""
    bounds = review_date_bounds(raw_reviews)
    if bounds is None:
        bounds = (dt.date(2000, 1, 1), dt.date(2000, 1, 1))
    return fiscal_periods(spark, bounds[0], bounds[1], RETAIL_YEAR_END_MONTH, RETAIL_WEEK_START_DAY)


def review_time_enrichment_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return review_time_enrichment(staged_tables(spark, source_dir)["stg_reviews"])


def date_dimension_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return review_period_date_dimension(spark, read_raw(spark, source_dir, "raw_reviews"))


def fiscal_calendar_454_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return review_period_fiscal_calendar(spark, read_raw(spark, source_dir, "raw_reviews"))
