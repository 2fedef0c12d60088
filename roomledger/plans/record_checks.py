"""Checks of labels, titles, addresses, export order and review counts, with the records that fail."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roomledger.functions.cleaning import normalized_token
from roomledger.operators.intervals import range_gaps
from roomledger.operators.quality.timeseries import values_increasing
from roomledger.plans.dimensions import dimension_tables
from roomledger.plans.staging import SENTIMENT_SYNONYMS, staged_tables
from roomledger.sources.tables import read_raw

#: Labels that the cleaning rules know, by table and column.
EXPECTED_LABELS = {
    ("raw_hosts", "is_superhost"): ["t", "true", "yes", "1", "f", "false", "no", "0"],
    ("raw_reviews", "sentiment"): [label for _, labels in SENTIMENT_SYNONYMS for label in labels],
    ("listing_views", "device"): ["mobile", "desktop", "tablet", "app"],
}
#: Texts that no title may hold, and how addresses of listings begin.
FORBIDDEN_IN_TITLES = ["@", "!!", "http", "www."]
ADDRESS_STARTS = ["https://www.staylane.example/rooms/", "https://staylane.example/rooms/"]


def label_coverage(tables: dict[str, DataFrame], expected: dict[tuple[str, str], list[str]] | None = None) -> DataFrame:
    """Labels found on one side only: expected ones that never occur, and others that do.

    Case and outer spaces don't matter.  ``rows`` counts the rows of an
    unexpected label.  NULL and empty text are labels that nobody expects
    unless listed.
    """
    expected = EXPECTED_LABELS if expected is None else expected
    found = None
    for table, column in expected:
        counted = tables[table].groupBy(normalized_token(column).alias("label")).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "label", "rows")
        found = counted if found is None else found.unionByName(counted)
    wanted = found.sparkSession.createDataFrame(
        [(*place, label) for place, labels in expected.items() for label in labels],
        "table_name string, column_name string, label string").withColumn("wanted", F.lit(True))
    return (found.join(wanted, ["table_name", "column_name", "label"], "full")
            .where("wanted is null or rows is null")
            .select("table_name", "column_name", "label",
                    F.when(F.col("wanted"), "missing").otherwise("unexpected").alias("problem"),
                    F.coalesce("rows", F.lit(0)).alias("rows")))


def _any(conditions: list[Column]) -> Column:
    """Whether one of the conditions holds."""
    return F.exists(F.array(*conditions), lambda holds: holds)


def listing_text_rules(stg_listings: DataFrame) -> DataFrame:
    """One row per listing and rule that its title or address breaks, from one pass over the listings."""
    title, address = F.lower("listing_name"), F.lower("listing_url")
    number = F.regexp_extract(address, "/rooms/([0-9]*)", 1)
    rules = {
        "title_forbidden": (_any([title.contains(text) for text in FORBIDDEN_IN_TITLES]), "listing_name"),
        "address_form": (~_any([address.startswith(start) for start in ADDRESS_STARTS]), "listing_url"),
        "address_listing": (number != F.col("listing_id").cast("string"), "listing_url"),
    }
    broken = [F.when(breaks, F.struct(F.lit(rule).alias("rule"), F.col(column).alias("value")))
              for rule, (breaks, column) in rules.items()]
    return (stg_listings.select("listing_id", F.explode(F.array_compact(F.array(*broken))).alias("broken"))
            .select("listing_id", "broken.*"))


def host_review_counts(dim_host: DataFrame, dim_listing: DataFrame) -> DataFrame:
    """Hosts whose own review counts miss some of their listings' reviews.

    The host's total counts days with reviews, so reviews that share a day are
    uncounted; those without a known sentiment are unclassified.
    """
    owned = dim_listing.groupBy("host_id").agg(F.sum("total_reviews").alias("listing_reviews"))
    classified = F.col("positive_reviews") + F.col("negative_reviews") + F.col("neutral_reviews")
    counts = dim_host.join(owned, "host_id", "left").select(
        "host_id", "total_reviews", classified.alias("classified_reviews"),
        F.coalesce("listing_reviews", F.lit(0)).alias("listing_reviews"))
    return counts.withColumns({
        "uncounted_reviews": F.col("listing_reviews") - F.col("total_reviews"),
        "unclassified_reviews": F.col("listing_reviews") - F.col("classified_reviews"),
    }).where("uncounted_reviews <> 0 or unclassified_reviews <> 0")


def archive_export_order(archive: DataFrame) -> DataFrame:
    """Archive reviews exported earlier than the review with the next smaller id."""
    return values_increasing(archive.select("review_id", "exported_at"), "exported_at", "review_id", strictly=False).select(
        "review_id", "exported_at", "previous_review_id", "previous_exported_at")


def label_coverage_check_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return label_coverage({table: read_raw(spark, source_dir, table) for table, _ in EXPECTED_LABELS})


def listing_text_rules_check_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return listing_text_rules(staged_tables(spark, source_dir)["stg_listings"])


def host_review_count_consistency_check_job(spark: SparkSession, source_dir: str) -> DataFrame:
    tables = dimension_tables(spark, source_dir)
    return host_review_counts(tables["dim_host"], tables["dim_listing"])


def archive_export_order_check_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return archive_export_order(read_raw(spark, source_dir, "raw_reviews_archive"))


def listing_location_history_gaps_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stretches between a listing's position ranges that none of them covers."""
    return range_gaps(read_raw(spark, source_dir, "listing_locations"), ["listing_id"], "valid_from", "valid_to")
