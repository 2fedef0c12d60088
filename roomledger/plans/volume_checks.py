"""Volumes that leave their usual range: page views per device, and reviews per day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomledger.functions.cleaning import normalized_token
from roomledger.operators.quality.timeseries import within_n_moving_stdevs
from roomledger.plans.settings import DEFAULT_SETTINGS, RunSettings
from roomledger.plans.staging import staged_tables
from roomledger.sources.tables import read_raw

#: Shares of the usual volume outside which a day is reported.
LOW, HIGH = 0.5, 2.0


def device_volume_outliers(views: DataFrame, low: float = LOW, high: float = HIGH) -> DataFrame:
    """Days on which a device's page views are far from their median over all days.

    Every device has a row for every complete day, so days without views count
    as zero in the median and are reported themselves.  A missing device is a
    group of its own.
    """
    dated = views.select(normalized_token("device").alias("device"), F.to_date("viewed_at").alias("date_day"), "view_id")
    daily = dated.groupBy("device", "date_day").agg(F.count_distinct("view_id").alias("views"))
    # One row; the last day may not be over yet.
    bounds = daily.agg(F.min("date_day").alias("first_day"), F.max("date_day").alias("last_day"))
    grid = (daily.select("device").distinct().join(F.broadcast(bounds.where("first_day < last_day")))
            .select("device", F.explode(F.sequence("first_day", F.date_sub("last_day", 1))).alias("date_day"),
                    F.lit(0).cast("bigint").alias("views")))
    filled = (grid.unionByName(daily.join(F.broadcast(bounds)).where("date_day < last_day").select(*grid.columns))
              .groupBy("device", "date_day").agg(F.sum("views").alias("views")))
    usual = filled.groupBy("device").agg(F.percentile("views", 0.5).alias("expected_views"))
    expected = filled.alias("f").join(usual.alias("u"), F.col("f.device").eqNullSafe(F.col("u.device"))).select(
        "f.device", "date_day", "views", "expected_views")
    problem = (F.when(F.col("views") < low * F.col("expected_views"), "low")
               .when(F.col("views") > high * F.col("expected_views"), "high"))
    return expected.withColumn("problem", problem).where("problem is not null")


def review_volume_outliers(stg_reviews: DataFrame, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Days of the last two weeks whose change in review volume is unlike those of the seven days before.

    Volumes are logged, so a change is relative; days without reviews are no part of the series.
    """
    daily = stg_reviews.groupBy("review_date").agg(F.count(F.lit(1)).alias("reviews"))
    found = within_n_moving_stdevs(daily, "reviews", "review_date", settings.as_of_date)
    review_date = F.col("metric_period").cast("date")
    return found.select(review_date.alias("review_date"), F.col("metric").alias("reviews"),
                        F.col("previous_metric").alias("previous_reviews"), "z_score")


def device_traffic_volume_check_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return device_volume_outliers(read_raw(spark, source_dir, "listing_views"))


def review_volume_moving_stdev_check_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return review_volume_outliers(staged_tables(spark, source_dir)["stg_reviews"])
