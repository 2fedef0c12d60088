"""Page views as a fact, and the weekly demand for each city area."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomledger.functions.cleaning import normalized_token
from roomledger.functions.keys import surrogate_key
from roomledger.functions.urls import url_parameter
from roomledger.operators.calendars import date_spine
from roomledger.operators.dedup import deduplicate
from roomledger.plans.dimensions import build_dim_location
from roomledger.plans.history import build_listing_history
from roomledger.plans.settings import DEFAULT_SETTINGS, RunSettings
from roomledger.plans.staging import staged_tables
from roomledger.session import table_location
from roomledger.sources.sinks import overwrite_table
from roomledger.sources.tables import read_raw

#: Complete weeks before the run that the demand report covers, and days after which a week is compared with itself.
DEMAND_WEEKS, YEAR_DAYS = 26, 364
_TERMS = ["host_id", "room_type", "price", "minimum_nights", "is_bookable"]


def build_fact_listing_views(views: DataFrame, stg_listings: DataFrame, history: DataFrame) -> DataFrame:
    """One row per view of a staged listing, with the terms that the listing had at that moment.

    A view logged again counts once, as first logged.  Terms are NULL for a
    view from before the listing's first version.
    """
    once = deduplicate(views, ["view_id"], [F.col("viewed_at").asc(), *[
        F.col(c).desc_nulls_last() for c in ("listing_id", "page_url", "referrer_url", "device")]])
    known = once.join(stg_listings.select("listing_id"), "listing_id", "left_semi")
    periods = history.select(F.col("listing_id").alias("period_listing"), "effective_date", "end_date", *_TERMS)
    # A listing has few periods, and each moment lies in one of them at most.
    held = ((F.col("listing_id") == F.col("period_listing")) & (F.col("effective_date") <= F.col("viewed_at"))
            & (F.col("end_date").isNull() | (F.col("viewed_at") < F.col("end_date"))))
    return known.join(periods, held, "left").select(
        "view_id", surrogate_key(["listing_id"]).alias("listing_key"), "listing_id", "viewed_at",
        F.to_date("viewed_at").alias("view_date"), normalized_token("device").alias("device"),
        url_parameter("page_url", "utm_source").alias("utm_source"),
        url_parameter("page_url", "utm_medium").alias("utm_medium"), *_TERMS)


def area_demand(views: DataFrame, dim_location: DataFrame, stg_reviews: DataFrame,
                settings: RunSettings = DEFAULT_SETTINGS, weeks: int = DEMAND_WEEKS) -> DataFrame:
    """Views, viewed listings and reviews per area and week, beside the reviews of the same week a year before.

    Weeks begin on Monday and all of them are present for every area.
    """
    this_week = settings.as_of_date - dt.timedelta(days=settings.as_of_date.weekday())
    first = this_week - dt.timedelta(weeks=weeks)
    areas = dim_location.select("listing_id", "area_type")

    def week(day: str):
        return F.trunc(day, "week").alias("week_start")

    viewed = (views.select("listing_id", "view_id", week("viewed_at"))
              .where(F.col("week_start").between(F.lit(first), F.lit(this_week - dt.timedelta(weeks=1))))
              .join(areas, "listing_id").groupBy("area_type", "week_start")
              .agg(F.count_distinct("view_id").alias("views"), F.count_distinct("listing_id").alias("viewed_listings")))
    # Reviews are counted per listing and week first, so that a busy listing sends few rows to the join.
    reviewed = (stg_reviews.where(F.col("review_date") >= F.lit(first - dt.timedelta(days=YEAR_DAYS)))
                .groupBy("listing_id", week("review_date")).agg(F.count(F.lit(1)).alias("reviews"))
                .join(areas, "listing_id").groupBy("area_type", "week_start").agg(F.sum("reviews").alias("reviews")))
    year_before = reviewed.select("area_type", F.date_add("week_start", YEAR_DAYS).alias("week_start"),
                                  F.col("reviews").alias("reviews_year_before"))
    spine = date_spine(views.sparkSession, "week", first, this_week).withColumnRenamed("date_week", "week_start")
    keys = ["area_type", "week_start"]
    # The spine has one row per week of a fixed range.
    return (areas.select("area_type").distinct().join(F.broadcast(spine))
            .join(viewed, keys, "left").join(reviewed, keys, "left").join(year_before, keys, "left")
            .fillna(0).select(*keys, "views", "viewed_listings", "reviews", "reviews_year_before"))


def fact_listing_views_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and overwrite the page-view fact; returns it as written."""
    fact = build_fact_listing_views(
        read_raw(spark, source_dir, "listing_views"), staged_tables(spark, source_dir)["stg_listings"],
        build_listing_history(read_raw(spark, source_dir, "raw_listings")))
    return overwrite_table(fact, table_location(spark, source_dir, "fact_listing_views"))[0]


def area_demand_by_week_job(spark: SparkSession, source_dir: str) -> DataFrame:
    staged = staged_tables(spark, source_dir)
    return area_demand(read_raw(spark, source_dir, "listing_views"), build_dim_location(staged["stg_listings"]),
                       staged["stg_reviews"])
