"""KPI reports over the dimensions and the review fact.

Each report is one grouped aggregate over a model.  Shares and rates are
computed in decimal arithmetic and rounded half away from zero.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roomledger.plans.dimensions import dimension_tables
from roomledger.plans.facts import build_fact_reviews


def _pct(part: str, whole: str) -> F.Column:
    return F.expr(f"ROUND(CAST({part} AS DECIMAL(38,0)) * 100 / {whole}, 2)").cast("double")


def host_performance_summary(dim_host: DataFrame) -> DataFrame:
    """Hosts, listings, reviews and mean rates per performance tier and superhost flag."""
    return dim_host.groupBy("host_performance_tier", "is_superhost").agg(
        F.count(F.lit(1)).alias("hosts"),
        F.sum("total_listings").cast("bigint").alias("total_listings"),
        F.sum("total_reviews").cast("bigint").alias("total_reviews"),
        F.avg(F.col("positive_review_rate").cast("double")).alias("avg_positive_review_rate"),
        F.avg(F.col("reviews_coverage_rate").cast("double")).alias("avg_reviews_coverage_rate"),
        F.avg("days_as_host").cast("double").alias("avg_days_as_host"))


def listing_quality_by_segment(dim_listing: DataFrame) -> DataFrame:
    """Listings, reviews and quality per room type and price band."""
    return dim_listing.groupBy("room_type", "price_category").agg(
        F.count(F.lit(1)).alias("listings"),
        F.count_if(F.col("is_bookable")).alias("bookable_listings"),
        F.sum("total_reviews").cast("bigint").alias("total_reviews"),
        F.avg(F.col("listing_quality_score").cast("double")).alias("avg_quality_score"),
        F.avg(F.col("positive_review_rate").cast("double")).alias("avg_positive_review_rate"),
        F.max("listing_quality_score").alias("max_quality_score"),
        F.avg(F.col("price").cast("double")).alias("avg_price"))


def sentiment_distribution(fact_reviews: DataFrame) -> DataFrame:
    """Review share per sentiment, per year and over all years (year NULL).

    Both levels come from one pre-aggregate per (year, sentiment); the totals
    per year are a window over those few rows.
    """
    by_year = (fact_reviews.groupBy(F.year("review_date").alias("review_year"), "sentiment_category")
               .agg(F.sum("review_count").cast("bigint").alias("reviews")))
    overall = (by_year.groupBy("sentiment_category").agg(F.sum("reviews").cast("bigint").alias("reviews"))
               .select(F.lit(None).cast("int").alias("review_year"), "sentiment_category", "reviews"))
    both = by_year.unionByName(overall)
    totals = both.withColumn("_total", F.sum("reviews").over(Window.partitionBy("review_year")))
    return totals.select("review_year", "sentiment_category", "reviews",
                         _pct("reviews", "_total").alias("share_pct"))


def monthly_review_trend(fact_reviews: DataFrame) -> DataFrame:
    """Reviews, sentiment counts, mean length and reviewed listings per month.

    ``reviews_change`` compares with the previous month present; the window
    runs over one row per month.
    """
    monthly = fact_reviews.groupBy(F.trunc("review_date", "month").alias("review_month")).agg(
        F.sum("review_count").cast("bigint").alias("reviews"),
        F.sum("is_positive").cast("bigint").alias("positive_reviews"),
        F.sum("is_negative").cast("bigint").alias("negative_reviews"),
        F.avg("review_length").alias("avg_review_length"),
        F.count_distinct("listing_id").alias("reviewed_listings"))
    w = Window.orderBy("review_month")
    return monthly.withColumn("reviews_change", (F.col("reviews") - F.lag("reviews").over(w)).cast("bigint"))


def keyword_mention_rates(fact_reviews: DataFrame, dim_listing: DataFrame) -> DataFrame:
    """Cleanliness, location and host mention counts and rates per room type."""
    rooms = dim_listing.select("listing_key", "room_type")
    joined = fact_reviews.select("listing_key", "mentions_clean_flag", "mentions_location_flag",
                                 "mentions_host_flag").join(rooms, "listing_key")
    counts = joined.groupBy("room_type").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.sum("mentions_clean_flag").cast("bigint").alias("clean_mentions"),
        F.sum("mentions_location_flag").cast("bigint").alias("location_mentions"),
        F.sum("mentions_host_flag").cast("bigint").alias("host_mentions"))
    return counts.select("*", _pct("clean_mentions", "reviews").alias("clean_rate"),
                         _pct("location_mentions", "reviews").alias("location_rate"),
                         _pct("host_mentions", "reviews").alias("host_rate"))


def _fact(spark, source_dir):
    t = dimension_tables(spark, source_dir)
    return t, build_fact_reviews(t["stg_reviews"], t["dim_listing"], t["dim_host"])


def host_performance_summary_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return host_performance_summary(dimension_tables(spark, source_dir)["dim_host"])


def listing_quality_by_segment_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return listing_quality_by_segment(dimension_tables(spark, source_dir)["dim_listing"])


def sentiment_distribution_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return sentiment_distribution(_fact(spark, source_dir)[1])


def monthly_review_trend_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return monthly_review_trend(_fact(spark, source_dir)[1])


def keyword_mention_rates_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t, fact = _fact(spark, source_dir)
    return keyword_mention_rates(fact, t["dim_listing"])
