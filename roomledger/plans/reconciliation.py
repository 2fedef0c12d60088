"""Reconciling the live review feed with the archive export, and facts with dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomledger.operators.quality import keys as K
from roomledger.operators.quality import reconcile as RC
from roomledger.plans.dimensions import dimension_tables
from roomledger.plans.facts import build_fact_reviews, build_fact_snapshot
from roomledger.plans.settings import DEFAULT_SETTINGS, RunSettings
from roomledger.sources.sinks import materialize
from roomledger.sources.tables import read_raw


def monthly_count_reconciliation(live: DataFrame, archive: DataFrame) -> DataFrame:
    """Review counts per (listing, month) that differ between feed and archive."""
    a = live.where(F.col("date").isNotNull()).select(
        "listing_id", F.trunc(F.to_date("date"), "month").alias("review_month"))
    b = archive.select("listing_id", F.trunc("review_date", "month").alias("review_month"))
    diff = RC.equal_rowcount(a, b, ["listing_id", "review_month"])
    return diff.select("listing_id", "review_month", F.col("model_rows").alias("live_rows"),
                       F.col("compare_rows").alias("archive_rows"), "difference")


def review_identity_equality(live: DataFrame, archive: DataFrame) -> DataFrame:
    """Distinct (listing, day, reviewer) identities found on one side only."""
    a = live.select("listing_id", F.to_date("date").alias("review_day"),
                    F.trim(F.col("reviewer_name")).alias("reviewer"))
    b = archive.select("listing_id", F.col("review_date").alias("review_day"), "reviewer")
    return RC.equality(a, b)


def listing_cardinality(live: DataFrame, archive: DataFrame) -> DataFrame:
    """(listing, review count) pairs present on one side only."""
    pairs = K.cardinality_equality(live, "listing_id", archive, "listing_id")
    return pairs.select(F.col("value").alias("listing_id"), "rows",
                        F.when(F.col("side") == "model", "live").otherwise("archive").alias("side"))


def distinct_listing_comparison(live: DataFrame, archive: DataFrame, factor: int = 1) -> DataFrame:
    """Distinct reviewed listings and rows of feed and archive, in one row."""
    a = live.agg(F.count_distinct("listing_id").alias("live_listings"),
                 F.count(F.lit(1)).alias("live_rows"))
    b = archive.agg(F.count_distinct("listing_id").alias("archive_listings"),
                    F.count(F.lit(1)).alias("archive_rows"))
    both = a.withColumn("__one", F.lit(1)).join(b.withColumn("__one", F.lit(1)), "__one")
    return both.select(
        "live_listings", "archive_listings", "live_rows", "archive_rows",
        (F.col("live_listings") == F.col("archive_listings")).alias("listings_equal"),
        (F.col("live_rows") == F.col("archive_rows") * factor).alias("rows_equal"))


def fact_vs_dim_totals(fact_reviews: DataFrame, dim_listing: DataFrame,
                       tolerance_percent: float = 0.01) -> DataFrame:
    """Listings whose fact review sum and dimension total differ beyond the tolerance.

    The tolerance is a share of the dimension's (absolute) total.
    """
    diff = RC.equal_expression(dim_listing, F.sum("total_reviews"), fact_reviews,
                               F.sum("review_count"), ["listing_id"], ["listing_id"],
                               tolerance_percent=tolerance_percent)
    return diff.select("listing_id", F.col("compare_expression").cast("bigint").alias("fact_reviews_sum"),
                       F.col("expression").cast("bigint").alias("dim_total_reviews"))


def snapshot_row_counts(snapshot: DataFrame, dim_listing: DataFrame, dim_host: DataFrame,
                        settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Snapshot rows per month against the listing-days expected from creation dates.

    The expectation is computed per listing and month from the creation date
    without generating the days: each listing contributes at most one row per
    month of its life.
    """
    actual = snapshot.groupBy(F.trunc("snapshot_date", "month").alias("month")) \
        .agg(F.count(F.lit(1)).alias("snapshot_rows"))
    listings = (dim_listing.where(F.col("listing_created_at").isNotNull())
                .join(dim_host.select("host_id"), "host_id", "left_semi")
                .select(F.to_date("listing_created_at").alias("lo"))
                .withColumn("hi", settings.as_of_date_lit())
                .where(F.col("lo") <= F.col("hi")))
    months = listings.withColumn(
        "month", F.explode(F.sequence(F.trunc("lo", "month"), F.trunc("hi", "month"),
                                      F.expr("INTERVAL 1 MONTH"))))
    days = (F.datediff(F.least(F.last_day("month"), F.col("hi")), F.greatest("month", "lo")) + 1)
    expected = months.groupBy("month").agg(F.sum(days).alias("expected_rows"))
    joined = actual.join(expected, "month", "full").fillna(0, ["snapshot_rows", "expected_rows"])
    return joined.select("month", F.col("snapshot_rows").cast("bigint"),
                         F.col("expected_rows").cast("bigint"),
                         (F.col("snapshot_rows") == F.col("expected_rows")).alias("passed"))


def _feeds(spark, source_dir):
    return read_raw(spark, source_dir, "raw_reviews"), read_raw(spark, source_dir, "raw_reviews_archive")


def archive_monthly_count_reconciliation_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return monthly_count_reconciliation(*_feeds(spark, source_dir))


def archive_review_equality_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return review_identity_equality(*_feeds(spark, source_dir))


def archive_cardinality_check_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return listing_cardinality(*_feeds(spark, source_dir))


def archive_distinct_listing_check_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return distinct_listing_comparison(*_feeds(spark, source_dir))


def fact_vs_dim_review_totals_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = dimension_tables(spark, source_dir)
    fact = build_fact_reviews(t["stg_reviews"], t["dim_listing"], t["dim_host"])
    return fact_vs_dim_totals(fact, t["dim_listing"])


def snapshot_row_count_check_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = dimension_tables(spark, source_dir)
    dim_listing, dim_host = materialize(t["dim_listing"]), materialize(t["dim_host"])
    snapshot = build_fact_snapshot(dim_listing, dim_host, by_month=False)
    return snapshot_row_counts(snapshot, dim_listing, dim_host)
