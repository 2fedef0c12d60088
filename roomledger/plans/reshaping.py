"""Reshaped views of the models: pivots, unpivots, unions and NULL-safe measures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomledger.functions.arith import safe_add, safe_divide, safe_subtract
from roomledger.operators import reshape as RS
from roomledger.plans.dimensions import dimension_tables
from roomledger.plans.staging import staged_tables
from roomledger.sources.tables import read_raw, register_sources, relations_by_prefix

# Sentiment categories pivoted into columns: (category value, output column).
SENTIMENT_COLUMNS = [("Positive", "positive"), ("Negative", "negative"),
                     ("Neutral", "neutral"), ("Unknown", "unknown")]
# Host metrics turned into long form, in output order.
HOST_METRICS = ["total_listings", "bookable_listings", "total_reviews", "positive_reviews",
                "negative_reviews", "avg_review_length", "positive_review_rate"]


def review_sentiment_pivot(stg_reviews: DataFrame) -> DataFrame:
    """One row per listing with a review count per sentiment category and the total."""
    values = [v for v, _ in SENTIMENT_COLUMNS]
    names = [n for _, n in SENTIMENT_COLUMNS]
    counts = RS.pivot(stg_reviews, ["listing_id"], "sentiment_category", values, aliases=names)
    # Every review has one of the categories.
    total = sum((F.col(n) for n in names), F.lit(0)).cast("bigint")
    return counts.select("listing_id", *[F.col(n).cast("bigint").alias(n) for n in names], total.alias("total"))


def host_metrics_unpivot(dim_host: DataFrame) -> DataFrame:
    """One row per host and metric, the value as Spark's text of its type."""
    narrow = dim_host.select("host_id", *HOST_METRICS)
    return RS.unpivot(narrow, ["host_id"], field_name="field_name", value_name="value")


def review_balance_measures(dim_listing: DataFrame, stg_reviews: DataFrame) -> DataFrame:
    """Net sentiment, classified reviews and positive share per listing, NULL-safe."""
    neutral = stg_reviews.groupBy("listing_id").agg(
        F.count_if(F.col("sentiment_category") == "Neutral").alias("neutral_reviews"))
    joined = dim_listing.select("listing_id", "positive_reviews", "negative_reviews",
                                "total_reviews").join(neutral, "listing_id", "left")
    return joined.select(
        "listing_id",
        safe_add(["positive_reviews", "negative_reviews", "neutral_reviews"]).cast("bigint")
        .alias("classified_reviews"),
        safe_subtract(["positive_reviews", "negative_reviews"]).cast("bigint").alias("net_sentiment"),
        safe_divide(F.col("positive_reviews").cast("double"),
                    F.col("total_reviews").cast("double")).alias("positive_share"))


def normalize_empty_strings(raw_listings: DataFrame) -> DataFrame:
    """Raw listings with empty strings turned into NULL in every text column."""
    return RS.nullcheck_table(raw_listings)


def union_review_sources(spark: SparkSession, prefix: str = "raw_reviews") -> DataFrame:
    """Union every catalog relation whose name starts with ``prefix`` by column name."""
    names = relations_by_prefix(spark, prefix)
    # The live feed comes first so that its columns lead the union.
    names = sorted(names, key=lambda n: (n.lower() != prefix.lower(), n.lower()))
    return RS.union_relations({n: spark.table(n) for n in names})


def review_sentiment_pivot_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return review_sentiment_pivot(staged_tables(spark, source_dir)["stg_reviews"])


def host_metrics_unpivot_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return host_metrics_unpivot(dimension_tables(spark, source_dir)["dim_host"])


def review_balance_measures_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = dimension_tables(spark, source_dir)
    return review_balance_measures(t["dim_listing"], t["stg_reviews"])


def normalize_empty_strings_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return normalize_empty_strings(read_raw(spark, source_dir, "raw_listings"))


def union_review_sources_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Register the raw sources as views, then union the review relations by prefix."""
    register_sources(spark, source_dir)
    return union_review_sources(spark, "raw_reviews")
