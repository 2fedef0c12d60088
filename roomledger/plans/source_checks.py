"""Checks and catalogues over the raw exports, before any cleaning.

These read whole raw tables with their declared schemas and report what the
cleaning rules will have to deal with: labels outside the accepted set,
malformed addresses, case variants, impossible timestamps and repeated keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomledger.functions.keys import concat_key
from roomledger.operators.quality import rows as R
from roomledger.operators.quality.aggregates import column_value_counts
from roomledger.sources.tables import read_raw

# Sentiment labels a raw export is expected to use, compared exactly.
ACCEPTED_SENTIMENTS = ["positive", "negative", "neutral"]
# Canonical listing page address and its plausible length range.
LISTING_URL_PATTERN = r"^https://www\.staylane\.example/rooms/[0-9]+$"
LISTING_URL_LENGTH = (20, 200)


def sentiment_values_in_set(raw_reviews: DataFrame, accepted=ACCEPTED_SENTIMENTS) -> DataFrame:
    """Distinct raw sentiment labels outside the set (NULL included) with row counts."""
    c = F.col("sentiment")
    outside = raw_reviews.where(~F.coalesce(c.isin(list(accepted)), F.lit(False)))
    return outside.groupBy("sentiment").agg(F.count(F.lit(1)).alias("rows"))


def listing_url_pattern(raw_listings: DataFrame, pattern: str = LISTING_URL_PATTERN,
                        length=LISTING_URL_LENGTH) -> DataFrame:
    """Raw listing rows whose address breaks the pattern or the length rule."""
    url = F.col("listing_url")
    base = raw_listings.where(url.isNotNull()).select("id", "listing_url")
    bad_pattern = R.match_regex(base, "listing_url", pattern).withColumn("rule", F.lit("pattern"))
    bad_length = R.value_lengths_between(base, "listing_url", *length).drop("expression") \
        .withColumn("rule", F.lit("length"))
    return bad_pattern.unionByName(bad_length)


def room_type_casing(raw_listings: DataFrame) -> DataFrame:
    """Raw room types that differ from another value only by letter case."""
    return R.consistent_casing(raw_listings, "room_type")


def timestamp_order(raw_listings: DataFrame, raw_hosts: DataFrame) -> DataFrame:
    """Raw versions updated before they were created (NULLs pass)."""
    def bad(df: DataFrame, name: str) -> DataFrame:
        return (R.pair_a_greater_than_b(df, "updated_at", "created_at", or_equal=True)
                .select(F.lit(name).alias("table_name"), "id", "created_at", "updated_at"))
    return bad(raw_listings, "raw_listings").unionByName(bad(raw_hosts, "raw_hosts"))


def review_compound_uniqueness(raw_reviews: DataFrame) -> DataFrame:
    """Repeated raw (listing_id, date, reviewer_name) tuples with counts."""
    return R.compound_columns_unique(raw_reviews, ["listing_id", "date", "reviewer_name"])


def host_timestamps_distinct(raw_hosts: DataFrame) -> DataFrame:
    """Raw host rows whose creation and update times are equal (both non-NULL)."""
    return R.unique_within_record(raw_hosts, ["created_at", "updated_at"],
                                  ignore_row_if="any_value_is_missing") \
        .select("id", "created_at", "updated_at")


def review_fingerprints(raw_reviews: DataFrame) -> DataFrame:
    """Fingerprints of (listing, date, reviewer) held by two or more raw rows."""
    fp = concat_key([F.col("listing_id").cast("string"),
                     F.date_format("date", "yyyy-MM-dd HH:mm:ss"),
                     F.col("reviewer_name")])
    return (raw_reviews.select(fp.alias("fingerprint")).groupBy("fingerprint")
            .agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1))


def room_type_catalogue(raw_listings: DataFrame) -> DataFrame:
    """Distinct raw room type texts, most frequent first, with a 1-based rank."""
    return column_value_counts(raw_listings, "room_type") \
        .select("room_type", "rows", F.col("rank").cast("int").alias("rank"))


def sentiment_values_in_set_check_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return sentiment_values_in_set(read_raw(spark, source_dir, "raw_reviews"))


def listing_url_pattern_check_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return listing_url_pattern(read_raw(spark, source_dir, "raw_listings"))


def room_type_casing_check_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return room_type_casing(read_raw(spark, source_dir, "raw_listings"))


def listing_timestamp_order_check_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return timestamp_order(read_raw(spark, source_dir, "raw_listings"),
                           read_raw(spark, source_dir, "raw_hosts"))


def review_compound_uniqueness_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return review_compound_uniqueness(read_raw(spark, source_dir, "raw_reviews"))


def host_timestamps_distinct_check_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return host_timestamps_distinct(read_raw(spark, source_dir, "raw_hosts"))


def review_fingerprint_counts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return review_fingerprints(read_raw(spark, source_dir, "raw_reviews"))


def room_type_value_counts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return room_type_catalogue(read_raw(spark, source_dir, "raw_listings"))
