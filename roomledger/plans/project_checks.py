"""The project's own business checks on staged listings and reviews.

Each check returns its offending rows.  :func:`custom_checks_report_job`
runs them all, stores every check's failing rows and writes one report with
a failure count and a pass/warn/error status per check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomledger.operators.quality import keys as K
from roomledger.operators.quality.aggregates import null_counts
from roomledger.plans.settings import DEFAULT_SETTINGS, RunSettings
from roomledger.plans.staging import staged_tables
from roomledger.session import table_location
from roomledger.sources.sinks import materialize, overwrite_table, write_counted

# Declared ranges on staged columns: (model, column, key column, min, max, severity).
RANGE_RULES = [
    ("stg_listings", "price", "listing_id", 0, 50000, "warn"),
    ("stg_listings", "minimum_nights", "listing_id", 1, 365, "error"),
    ("stg_reviews", "review_length", "listing_id", 1, 10000, "error"),
]


def hosts_without_listings(stg_hosts: DataFrame, stg_listings: DataFrame) -> DataFrame:
    """Staged hosts that own no staged listing, with a zero listing count."""
    owners = stg_listings.select("host_id").where(F.col("host_id").isNotNull())
    return (stg_hosts.join(owners, "host_id", "left_anti")
            .select("host_id", "host_name", F.lit(0).cast("bigint").alias("listing_count")))


def price_distribution(stg_listings: DataFrame) -> DataFrame:
    """One row of price statistics when the distribution looks implausible, else none."""
    price = F.col("price")
    stats = stg_listings.agg(
        F.count(F.lit(1)).alias("total_listings"),
        F.count_if(price == 0).alias("zero_price_count"),
        F.count_if(price > 10000).alias("extreme_price_count"),
        F.avg(price.cast("double")).alias("avg_price"),
        F.stddev_samp(price.cast("double")).alias("stddev_price"))
    total = F.col("total_listings")
    return stats.where((F.col("zero_price_count") > total * 0.05)
                       | (F.col("extreme_price_count") > total * 0.01)
                       | (F.col("stddev_price") > F.col("avg_price") * 2))


def review_date_logic(stg_reviews: DataFrame, stg_listings: DataFrame,
                      settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Staged reviews dated after ``as_of`` or before their listing was created."""
    created = stg_listings.where("listing_created_at is not null").select("listing_id", "listing_created_at")
    joined = stg_reviews.select("listing_id", "review_date", "reviewer_name").join(created, "listing_id")
    issue = (F.when(F.col("review_date") > settings.as_of_date_lit(), "Future review date")
             .when(F.col("review_date") < F.to_date("listing_created_at"),
                   "Review before listing creation"))
    return (joined.withColumn("issue", issue).where(F.col("issue").isNotNull())
            .select("listing_id", "review_date", "reviewer_name", "listing_created_at", "issue"))


def review_referential_integrity(stg_reviews: DataFrame, stg_listings: DataFrame) -> DataFrame:
    """Distinct review listing ids with no staged listing."""
    return K.referential_integrity(
        stg_reviews, "listing_id", stg_listings, "listing_id",
        "Referential integrity violation: listing_id not found in stg_listings")


def listing_no_nulls(stg_listings: DataFrame) -> DataFrame:
    """NULL counts of the listing key columns, one row if any is positive."""
    return null_counts(stg_listings, ["listing_id", "host_id", "listing_name", "price"])


def model_ranges(stg_listings: DataFrame, stg_reviews: DataFrame) -> DataFrame:
    """One row per declared range check and violating row."""
    models = {"stg_listings": stg_listings, "stg_reviews": stg_reviews}
    parts = []
    for model, column, key, lo, hi, severity in RANGE_RULES:
        c = F.col(column)
        bad = models[model].where(c.isNotNull() & ((c < lo) | (c > hi)))
        parts.append(bad.select(F.lit(model).alias("model_name"), F.lit(column).alias("column_name"),
                                F.col(key).alias("record_key"), c.cast("string").alias("value"),
                                F.lit(severity).alias("severity")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def model_combination_uniqueness(stg_listings: DataFrame, stg_reviews: DataFrame) -> DataFrame:
    """Repeated (listing_id, listing_name) and (listing_id, review_date, reviewer_name) tuples."""
    listings = K.unique_combination_of_columns(stg_listings, ["listing_id", "listing_name"]).select(
        F.lit("stg_listings").alias("model_name"), "listing_id", "listing_name",
        F.lit(None).cast("date").alias("review_date"), F.lit(None).cast("string").alias("reviewer_name"),
        "n_records")
    reviews = K.unique_combination_of_columns(
        stg_reviews, ["listing_id", "review_date", "reviewer_name"]).select(
        F.lit("stg_reviews").alias("model_name"), "listing_id",
        F.lit(None).cast("string").alias("listing_name"), "review_date", "reviewer_name", "n_records")
    return listings.unionByName(reviews)


def _staged(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return staged_tables(spark, source_dir)


def hosts_without_listings_job(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _staged(spark, source_dir)
    return hosts_without_listings(s["stg_hosts"], s["stg_listings"])


def price_distribution_check_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return price_distribution(_staged(spark, source_dir)["stg_listings"])


def review_date_logic_check_job(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _staged(spark, source_dir)
    return review_date_logic(s["stg_reviews"], s["stg_listings"])


def review_referential_integrity_job(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _staged(spark, source_dir)
    return review_referential_integrity(s["stg_reviews"], s["stg_listings"])


def listing_no_nulls_check_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return listing_no_nulls(_staged(spark, source_dir)["stg_listings"])


def model_range_checks_job(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _staged(spark, source_dir)
    return model_ranges(s["stg_listings"], s["stg_reviews"])


def model_combination_uniqueness_job(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _staged(spark, source_dir)
    return model_combination_uniqueness(s["stg_listings"], s["stg_reviews"])


def custom_checks(stg: dict[str, DataFrame], settings: RunSettings = DEFAULT_SETTINGS) -> dict:
    """Name -> (severity, violations) of every custom check."""
    h, l, r = stg["stg_hosts"], stg["stg_listings"], stg["stg_reviews"]
    ranges = model_ranges(l, r)
    checks = {
        "hosts_without_listings": ("error", hosts_without_listings(h, l)),
        "price_distribution_check": ("error", price_distribution(l)),
        "review_date_logic_check": ("error", review_date_logic(r, l, settings)),
        "review_referential_integrity": ("error", review_referential_integrity(r, l)),
        "listing_no_nulls_check": ("error", listing_no_nulls(l)),
        "model_combination_uniqueness": ("error", model_combination_uniqueness(l, r)),
    }
    for model, column, _, _, _, severity in RANGE_RULES:
        checks[f"{column}_range"] = (severity, ranges.where(
            (F.col("model_name") == model) & (F.col("column_name") == column)))
    return checks


def custom_checks_report_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run every custom check, store its failing rows and write the report table."""
    stg = {k: materialize(v) for k, v in staged_tables(spark, source_dir).items()}
    base = table_location(spark, source_dir, "custom_checks")
    results = []
    for name, (severity, violations) in custom_checks(stg).items():
        failures = write_counted(violations, f"{base}/failures/{name}")
        results.append((name, severity, failures))
    report = spark.createDataFrame(results, "check_name string, severity string, failures bigint")
    report = report.withColumn(
        "status", F.when(F.col("failures") == 0, "pass").otherwise(F.col("severity")))
    out, _ = overwrite_table(report, f"{base}/report")
    return out

