"""Page-view traffic: URL enrichment, campaign attribution and local time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomledger.functions import dates as DT
from roomledger.functions.urls import url_host, url_parameter, url_path
from roomledger.operators.calendars import date_spine
from roomledger.sources.tables import read_raw

# Time zone of the city the listings are in.
CITY_TIME_ZONE = "Europe/Berlin"
# Daily traffic spine: first day and the day after the last one.
VIEW_SPINE = (dt.date(2025, 5, 1), dt.date(2025, 11, 16))


def traffic_by_host_path(views: DataFrame) -> DataFrame:
    """Distinct views and devices per parsed URL host and path."""
    parsed = views.where(F.col("page_url").isNotNull()).select(
        url_host("page_url").alias("url_host"), url_path("page_url").alias("url_path"),
        "view_id", "device")
    return parsed.groupBy("url_host", "url_path").agg(
        F.count_distinct("view_id").alias("views"), F.count_distinct("device").alias("devices"))


def traffic_by_campaign(views: DataFrame) -> DataFrame:
    """Distinct views and listings per campaign source and medium."""
    tagged = views.select(url_parameter("page_url", "utm_source").alias("utm_source"),
                          url_parameter("page_url", "utm_medium").alias("utm_medium"),
                          "view_id", "listing_id")
    return tagged.groupBy("utm_source", "utm_medium").agg(
        F.count_distinct("view_id").alias("views"), F.count_distinct("listing_id").alias("listings"))


def view_local_time(views: DataFrame, zone: str = CITY_TIME_ZONE) -> DataFrame:
    """Each view with local wall-clock time, epoch seconds and the nearest midnight."""
    local = DT.local_wall_clock("viewed_at", zone)
    return views.select(
        "view_id", "viewed_at", local.alias("local_time"),
        F.to_date(local).alias("local_date"), F.hour(local).alias("local_hour"),
        DT.to_unixtimestamp("viewed_at").alias("epoch_seconds"),
        DT.round_timestamp("viewed_at").alias("rounded_day"))


def daily_view_spine(views: DataFrame, start=VIEW_SPINE[0], end=VIEW_SPINE[1]) -> DataFrame:
    """Views and listings for every spine day, zero on days without traffic."""
    spark = views.sparkSession
    daily = (views.select(F.to_date("viewed_at").alias("date_day"), "view_id", "listing_id")
             .where(F.col("date_day").between(F.lit(start), F.lit(end - dt.timedelta(days=1))))
             .groupBy("date_day")
             .agg(F.count_distinct("view_id").alias("views"),
                  F.count_distinct("listing_id").alias("listings")))
    spine = date_spine(spark, "day", start, end)
    # The spine has one row per day of a fixed range.
    joined = F.broadcast(spine).join(daily, "date_day", "left").fillna(0, ["views", "listings"])
    return joined.select("date_day", F.col("views").cast("bigint"), F.col("listings").cast("bigint"),
                         (F.col("views") == 0).alias("is_gap"))


def _views(spark, source_dir):
    return read_raw(spark, source_dir, "listing_views")


def traffic_by_url_host_path_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return traffic_by_host_path(_views(spark, source_dir))


def traffic_by_campaign_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return traffic_by_campaign(_views(spark, source_dir))


def view_local_time_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return view_local_time(_views(spark, source_dir))


def daily_view_spine_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return daily_view_spine(_views(spark, source_dir))
