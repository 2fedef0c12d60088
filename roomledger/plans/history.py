"""Listing history: which terms held when, and where each listing stood at every month's end.

The exports hold several versions of a listing.  Its history keeps the versions
that changed something, each valid until the next one; other tables then look
up the terms that held at a point in time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roomledger.functions.keys import surrogate_key
from roomledger.operators.dedup import deduplicate
from roomledger.plans.settings import DEFAULT_SETTINGS, RunSettings
from roomledger.plans.staging import LISTING_TIE_ORDER, clean_listings, staged_tables
from roomledger.session import table_location
from roomledger.sources.sinks import overwrite_table
from roomledger.sources.tables import read_raw

#: Values whose change begins a new period.
LISTING_TERMS = ["host_id", "listing_name", "room_type", "price", "minimum_nights", "is_bookable"]


def build_listing_history(raw_listings: DataFrame, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """One row per period in which a listing's owner, title, room type, price and booking terms held.

    A version is dated by its update, or else its creation; one without either
    is left out.  Of several versions with one time the greatest by the staging
    order counts.  A listing's periods have no gaps, and its last one is open.
    """
    version_time = F.coalesce("updated_at", "created_at")
    dated = raw_listings.where(F.col("id").isNotNull() & version_time.isNotNull())
    versions = clean_listings(
        deduplicate(dated, ["id", version_time], [F.col(c).desc_nulls_last() for c in LISTING_TIE_ORDER]), settings)
    by_time = Window.partitionBy("listing_id").orderBy("effective_date")
    terms = F.struct(*LISTING_TERMS)
    return (versions
            .withColumn("effective_date", F.coalesce("listing_updated_at", "listing_created_at"))
            # NULL only for a listing's first version, as a struct of NULLs isn't NULL itself.
            .withColumn("_before", F.lag(terms).over(by_time))
            .where(~F.col("_before").eqNullSafe(terms))
            .withColumn("end_date", F.lead("effective_date").over(by_time))
            .select(surrogate_key(["listing_id"]).alias("listing_key"), "listing_id", *LISTING_TERMS,
                    "effective_date", "end_date", F.col("end_date").isNull().alias("is_current")))


def build_month_end_history(stg_listings: DataFrame, stg_reviews: DataFrame, history: DataFrame,
                            settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """One row per listing and calendar month since its creation, as things stood when the month ended.

    The month of ``as_of`` ends on that day.  Terms come from the last version
    dated on or before the month's end.  Review totals include reviews from
    before the listing's creation.
    """
    today = settings.as_of_date_lit()
    listings = stg_listings.where(F.col("listing_created_at") <= settings.as_of_lit())
    calendar = listings.select("listing_id", F.explode(F.sequence(
        F.trunc("listing_created_at", "month"), F.trunc(today, "month"), F.expr("INTERVAL 1 MONTH"))).alias("month"))
    # At most one row per listing and month takes part in the running totals.
    monthly = (stg_reviews.where(F.col("review_date") <= today)
               .groupBy("listing_id", F.trunc("review_date", "month").alias("month"))
               .agg(F.count(F.lit(1)).alias("reviews"),
                    F.count_if(F.col("sentiment_category") == "Positive").alias("positive")))
    so_far = Window.partitionBy("listing_id").orderBy("month")
    totals = (calendar.withColumn("listed", F.lit(True)).join(monthly, ["listing_id", "month"], "full")
              .fillna(0, ["reviews", "positive"])
              .select("listing_id", "listed", F.least(F.last_day("month"), today).alias("snapshot_date"),
                      F.col("reviews").alias("reviews_in_month"), F.sum("reviews").over(so_far).alias("reviews_to_date"),
                      F.sum("positive").over(so_far).alias("positive_reviews_to_date"))
              .where("listed").drop("listed"))
    terms = [c for c in LISTING_TERMS if c != "listing_name"]
    periods = history.select(F.col("listing_id").alias("period_listing"), F.to_date("effective_date").alias("first_day"),
                             F.to_date("end_date").alias("next_day"), *terms)
    held = ((F.col("listing_id") == F.col("period_listing")) & (F.col("first_day") <= F.col("snapshot_date"))
            & (F.col("next_day").isNull() | (F.col("snapshot_date") < F.col("next_day"))))
    return totals.join(periods, held, "left").select(
        "listing_id", "snapshot_date", *terms, "reviews_in_month", "reviews_to_date", "positive_reviews_to_date")


def dim_listing_history_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and overwrite the listing history; returns it as written."""
    history = build_listing_history(read_raw(spark, source_dir, "raw_listings"))
    return overwrite_table(history, table_location(spark, source_dir, "dim_listing_history"))[0]


def listing_month_end_history_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and overwrite the month-end table; returns it as written."""
    staged = staged_tables(spark, source_dir)
    table = build_month_end_history(staged["stg_listings"], staged["stg_reviews"],
                                    build_listing_history(read_raw(spark, source_dir, "raw_listings")))
    return overwrite_table(table, table_location(spark, source_dir, "listing_month_end_history"))[0]
