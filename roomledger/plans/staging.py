"""Staging models: the latest clean version of each host, listing and review.

Each raw export holds several versions of a record, exact repeats and free
text.  Staging keeps one version per natural key (deduplication happens
*before* any other filter, so a latest version that lost its host removes the
listing rather than resurrecting an older one), parses the text columns and
derives the features the dimensions need.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomledger.functions import cleaning as C
from roomledger.operators.dedup import deduplicate, latest_version
from roomledger.plans.settings import DEFAULT_SETTINGS, RunSettings
from roomledger.session import table_location
from roomledger.sources.sinks import overwrite_table
from roomledger.sources.tables import read_raw

# Room type keyword rules, first match wins: (label, substrings of the lower-cased text).
ROOM_TYPE_RULES = [
    ("Entire Home/apt", ["entire"]),
    ("Private Room", ["private"]),
    ("Shared Room", ["shared"]),
    ("Hotel Room", ["hotel"]),
]
ROOM_TYPE_DEFAULT = "Other"

# Review sentiment labels: canonical label and the lower-cased tokens that map to it.
SENTIMENT_SYNONYMS = [
    ("Positive", ["positive", "pos", "good"]),
    ("Negative", ["negative", "neg", "bad"]),
    ("Neutral", ["neutral", "mixed"]),
]
SENTIMENT_DEFAULT = "Unknown"


def stage_hosts(raw_hosts: DataFrame, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Latest cleaned version of each host, with tenure and experience level."""
    latest = latest_version(raw_hosts, "id", ["updated_at", "created_at", "name", "is_superhost"])
    days = F.timestamp_diff("DAY", F.col("created_at"), settings.as_of_lit())
    return (latest.where(F.col("id").isNotNull())
            .select(
                F.col("id").alias("host_id"),
                C.trim_spaces(F.upper("name")).alias("host_name"),
                C.parse_boolean("is_superhost").alias("is_superhost"),
                F.col("created_at").alias("host_created_at"),
                F.col("updated_at").alias("host_updated_at"),
                days.alias("days_as_host"),
                F.when(days < 90, "New Host")
                 .when(days.between(90, 365), "Intermediate")
                 .when(days > 365, "Experienced")
                 .otherwise("Unknown").alias("host_experience_level"),
                settings.run_time().alias("loaded_at"),
                F.lit("stg_hosts").alias("source_model"),
            ))


LISTING_TIE_ORDER = ["updated_at", "created_at", "listing_url", "name", "room_type",
                     "minimum_nights", "host_id", "price"]


def clean_listings(versions: DataFrame, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Staged columns of raw listing versions, one row for each.

    Nights are clamped for display, but stay type and bookability read the raw
    value, so a raw 0 shows as 1 night yet is not bookable.
    """
    nights = F.col("minimum_nights")
    return (versions.withColumn("_price", C.parse_money("price"))
            .select(
                F.col("id").alias("listing_id"),
                C.trim_spaces("listing_url").alias("listing_url"),
                C.trim_spaces("name").alias("listing_name"),
                C.classify_keywords("room_type", ROOM_TYPE_RULES, ROOM_TYPE_DEFAULT).alias("room_type"),
                F.col("host_id"),
                F.col("_price").alias("price"),
                F.when(nights <= 0, F.lit(1)).when(nights > 365, F.lit(365))
                 .otherwise(nights).cast("int").alias("minimum_nights"),
                F.when(F.col("_price") < 50, "Budget")
                 .when(F.col("_price").between(50, 150), "Mid-Range")
                 .when(F.col("_price").between(151, 300), "Premium")
                 .when(F.col("_price") > 300, "Luxury")
                 .otherwise("Unknown").alias("price_category"),
                F.when(nights <= 1, "Flexible")
                 .when(nights.between(2, 7), "Short Stay")
                 .when(nights.between(8, 30), "Medium Stay")
                 .when(nights > 30, "Long Stay")
                 .otherwise("Unknown").alias("stay_type"),
                F.coalesce((F.col("_price") > 0) & (nights > 0), F.lit(False)).alias("is_bookable"),
                F.col("created_at").alias("listing_created_at"),
                F.col("updated_at").alias("listing_updated_at"),
                settings.run_time().alias("loaded_at"),
                F.lit("stg_listings").alias("source_model"),
            ))


def stage_listings(raw_listings: DataFrame, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Latest version of each listing that has an owner, with parsed price and derived categories."""
    latest = latest_version(raw_listings, "id", LISTING_TIE_ORDER)
    return clean_listings(latest.where(F.col("id").isNotNull() & F.col("host_id").isNotNull()), settings)


REVIEW_KEY = ["listing_id", "date", "reviewer_name"]


def dedupe_raw_reviews(raw_reviews: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """One raw row per (listing_id, date, reviewer_name), NULLs equal.

    The greatest comment wins, then the greatest sentiment label, NULLs last.
    ``within`` names columns that follow from the key and that the rows are
    already dealt by, so that they needn't be shuffled again.
    """
    return deduplicate(raw_reviews, [*within, *REVIEW_KEY],
                       [F.col("comments").desc_nulls_last(), F.col("sentiment").desc_nulls_last()])


def clean_reviews(deduped: DataFrame, settings: RunSettings = DEFAULT_SETTINGS,
                  keep: Sequence[str] = ()) -> DataFrame:
    """Filter and derive staged review columns from already deduplicated raw rows.

    ``keep`` names further columns of ``deduped`` to pass on.
    """
    comment = C.trim_spaces("comments")
    length = F.length(comment)
    review_date = F.to_date("date")
    return (deduped
            .where(F.col("listing_id").isNotNull() & F.col("date").isNotNull()
                   & F.col("comments").isNotNull() & (comment != ""))
            .select(
                F.col("listing_id"),
                review_date.alias("review_date"),
                C.trim_spaces("reviewer_name").alias("reviewer_name"),
                comment.alias("review_comments"),
                length.alias("review_length"),
                C.word_count(comment).alias("word_count"),
                C.map_synonyms("sentiment", SENTIMENT_SYNONYMS, SENTIMENT_DEFAULT).alias("sentiment_category"),
                C.contains_any_case("comments", "clean").alias("mentions_clean"),
                C.ends_with_any_case("comments", "location").alias("mentions_location"),
                C.contains_any_case("comments", "host").alias("mentions_host"),
                F.year(review_date).alias("review_year"),
                F.month(review_date).alias("review_month"),
                F.quarter(review_date).alias("review_quarter"),
                F.dayofweek(review_date).alias("review_day_of_week"),
                F.when(length < 50, "Very Short")
                 .when(length.between(50, 150), "Short")
                 .when(length.between(151, 300), "Medium")
                 .otherwise("Long").alias("review_length_category"),
                settings.run_time().alias("loaded_at"),
                F.lit("stg_reviews").alias("source_model"),
                *keep,
            ))


def stage_reviews(raw_reviews: DataFrame, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Deduplicated reviews with trimmed text, features, sentiment and date parts."""
    return clean_reviews(dedupe_raw_reviews(raw_reviews), settings)


def staged_tables(spark: SparkSession, source_dir: str,
                  settings: RunSettings = DEFAULT_SETTINGS) -> dict[str, DataFrame]:
    """The three staged models, planned from the raw sources (nothing written)."""
    return {
        "stg_hosts": stage_hosts(read_raw(spark, source_dir, "raw_hosts"), settings),
        "stg_listings": stage_listings(read_raw(spark, source_dir, "raw_listings"), settings),
        "stg_reviews": stage_reviews(read_raw(spark, source_dir, "raw_reviews"), settings),
    }


def _staging_job(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    df = staged_tables(spark, source_dir)[name]
    out, _ = overwrite_table(df, table_location(spark, source_dir, name))
    return out


def stg_hosts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and overwrite the staged hosts table; returns it as written."""
    return _staging_job(spark, source_dir, "stg_hosts")


def stg_listings_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and overwrite the staged listings table; returns it as written."""
    return _staging_job(spark, source_dir, "stg_listings")


def stg_reviews_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and overwrite the staged reviews table; returns it as written."""
    return _staging_job(spark, source_dir, "stg_reviews")
