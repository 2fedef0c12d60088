"""Expectations on staged models, dimensions and the page-view log.

Statistical, freshness, cardinality and time-series checks built from the
generic operators in :mod:`roomledger.operators.quality`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roomledger.operators.ordered import with_previous
from roomledger.operators.quality import aggregates as A
from roomledger.operators.quality import keys as K
from roomledger.operators.quality import timeseries as TS
from roomledger.plans.dimensions import dimension_tables
from roomledger.plans.settings import DEFAULT_SETTINGS, RunSettings
from roomledger.plans.staging import staged_tables
from roomledger.sources.tables import read_raw

# Price statistics checked per room type: (name, lower bound, upper bound); None is open.
PRICE_STAT_BOUNDS = [
    ("min", 0, None), ("max", None, 10000), ("mean", 20, 1000), ("median", 20, 500),
    ("stddev", None, 5000), ("sum", 1, None), ("distinct", 2, None), ("unique_share", 0.01, 1),
]


def daily_review_zscores(stg_reviews: DataFrame, sigma: float = 3.0) -> DataFrame:
    """Review days whose count is more than ``sigma`` deviations from the mean day."""
    daily = stg_reviews.groupBy("review_date").agg(F.count(F.lit(1)).alias("reviews"))
    return (TS.within_n_stdevs(daily, "reviews", None, sigma)
            .select("review_date", "reviews", "z_score"))


def review_recency(raw_reviews: DataFrame, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """One row: the latest non-future raw review time and whether it is within a day."""
    as_of = settings.as_of_lit()
    latest = raw_reviews.where(F.col("date") <= as_of).agg(F.max("date").alias("latest_review_at"))
    recent = F.coalesce(F.col("latest_review_at") >= as_of - F.expr("INTERVAL 1 DAY"), F.lit(False))
    return latest.select("latest_review_at", recent.alias("is_recent"))


def stale_listings(stg_reviews: DataFrame, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Listings whose latest staged review is more than a year before ``as_of``."""
    last = stg_reviews.groupBy("listing_id").agg(F.max("review_date").alias("last_review_date"))
    cutoff = settings.as_of_lit() - F.expr("INTERVAL 365 DAYS")
    return last.where(F.col("last_review_date").cast("timestamp") < cutoff)


def price_statistics(stg_listings: DataFrame, bounds=PRICE_STAT_BOUNDS) -> DataFrame:
    """Eight price statistics per room type, each tested against fixed bounds."""
    price = F.col("price")
    p = price.cast("double")
    stats = (stg_listings.groupBy("room_type")
             .agg(F.min(p).alias("min"), F.max(p).alias("max"), F.avg(p).alias("mean"),
                  F.percentile(p, 0.5).alias("median"), F.stddev_samp(p).alias("stddev"),
                  F.sum(p).alias("sum"), F.count_distinct(price).cast("double").alias("distinct"),
                  F.try_divide(F.count_distinct(price), F.count(price)).alias("unique_share")))
    stack = ", ".join(f"'{name}', `{name}`" for name, _, _ in bounds)
    long = stats.selectExpr("room_type", f"stack({len(bounds)}, {stack}) as (statistic, value)")
    spark = stg_listings.sparkSession
    limits = spark.createDataFrame(
        [(n, None if lo is None else float(lo), None if hi is None else float(hi)) for n, lo, hi in bounds],
        "statistic string, min_allowed double, max_allowed double")
    v = F.col("value")
    ok = ((F.col("min_allowed").isNull() | (v >= F.col("min_allowed")))
          & (F.col("max_allowed").isNull() | (v <= F.col("max_allowed"))))
    return (long.join(F.broadcast(limits), "statistic")
            .select("room_type", "statistic", v.cast("double").alias("value"), "min_allowed",
                    "max_allowed", F.coalesce(ok, F.lit(True)).alias("passed")))


def most_common_room_type(stg_listings: DataFrame, accepted=("Entire Home/apt",), top_n: int = 2):
    """The room type ranked ``top_n`` by listings, if it is outside the accepted set."""
    return (A.most_common_value_in_set(stg_listings, "room_type", list(accepted), top_n)
            .select("room_type", "rows", F.col("rank").cast("int").alias("rank")))


def reviewed_listing_distinct_count(stg_reviews: DataFrame, stg_listings: DataFrame) -> DataFrame:
    """Distinct reviewed listings against staged listings, in one row."""
    a = stg_reviews.agg(F.count_distinct("listing_id").alias("reviewed_listings"))
    b = stg_listings.agg(F.count_distinct("listing_id").alias("staged_listings"))
    both = a.withColumn("__one", F.lit(1)).join(b.withColumn("__one", F.lit(1)), "__one").drop("__one")
    return both.withColumn("passed", F.col("reviewed_listings") == F.col("staged_listings"))


def listing_column_health(stg_listings: DataFrame) -> DataFrame:
    """Per room type: price not constant, names not blank, price mostly present."""
    price = F.col("price")
    stats = stg_listings.groupBy("room_type").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(price).alias("distinct_prices"),
        F.count_if(F.trim(F.col("listing_name")) == "").alias("blank_names"),
        (F.count(price) / F.count(F.lit(1))).alias("price_share"))
    return stats.select(
        "room_type", "rows", "distinct_prices", "blank_names", "price_share",
        (F.col("distinct_prices") != 1).alias("not_constant"),
        (F.col("blank_names") == 0).alias("names_ok"),
        (F.col("price_share") >= 0.95).alias("share_ok"),
        (F.col("distinct_prices") > 0).alias("has_price"))


def recent_review_relationships(stg_reviews: DataFrame, stg_listings: DataFrame,
                                since: dt.date = dt.date(2025, 1, 1)) -> DataFrame:
    """Reviews since ``since`` whose listing is not a bookable staged listing."""
    return (K.relationships_where(stg_reviews, "listing_id", stg_listings, "listing_id",
                                  F.col("review_date") >= F.lit(since), F.col("is_bookable"))
            .select("listing_id", "review_date", "reviewer_name"))


def tier_rate_bounds(dim_host: DataFrame) -> DataFrame:
    """Host tiers whose mean positive rate leaves [0, 100] or whose maximum exceeds 100."""
    stats = dim_host.groupBy("host_performance_tier").agg(
        F.avg(F.col("positive_review_rate").cast("double")).alias("avg_rate"),
        F.max(F.col("positive_review_rate")).cast("double").alias("max_rate"))
    bad = (F.col("avg_rate") < 0) | (F.col("avg_rate") > 100) | (F.col("max_rate") > 100)
    return stats.where(F.coalesce(bad, F.lit(False)))


def staged_fewer_rows(stg: dict[str, DataFrame], raw: dict[str, DataFrame]) -> DataFrame:
    """Staged tables must have strictly fewer rows than their raw sources."""
    parts = []
    for model, source in [("stg_hosts", "raw_hosts"), ("stg_listings", "raw_listings"),
                          ("stg_reviews", "raw_reviews")]:
        a = stg[model].agg(F.count(F.lit(1)).alias("model_rows"))
        b = raw[source].agg(F.count(F.lit(1)).alias("compare_rows"))
        both = a.withColumn("__one", F.lit(1)).join(b.withColumn("__one", F.lit(1)), "__one")
        excess = F.col("model_rows") - F.col("compare_rows")
        parts.append(both.select(F.lit(model).alias("model_name"), F.lit(source).alias("compare_name"),
                                 "model_rows", "compare_rows",
                                 F.when(excess >= 0, excess + 1).otherwise(0).cast("bigint")
                                 .alias("failures")))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def location_range_overlaps(locations: DataFrame) -> DataFrame:
    """Validity ranges that lack a start, are inverted or empty, or overlap the next one.

    Each range is compared with the next range of the same listing in
    (valid_from, valid_to with open ends last) order.  The next row comes from
    a global ordering by (listing, bounds) rather than a window per listing,
    so one listing with a very long history is still spread over many tasks.
    """
    lo, hi = F.col("valid_from"), F.col("valid_to")
    base = locations.select("listing_id", "valid_from", "valid_to")
    null_lower = base.where(lo.isNull()).withColumn("violation", F.lit("null_lower"))
    rest = base.where(lo.isNotNull())
    # Descending order: the "previous" row in it is the next range in ascending order.
    order = [F.col("listing_id").desc(), lo.desc(), hi.desc_nulls_first()]
    paired = with_previous(rest, order, ["listing_id", "valid_from"], prefix="next_")
    has_next = F.coalesce(F.col("next_listing_id") == F.col("listing_id"), F.lit(False))
    violation = (F.when(hi < lo, "inverted").when(hi == lo, "zero_length")
                 .when(has_next & (hi.isNull() | (hi > F.col("next_valid_from"))), "overlap"))
    flagged = paired.withColumn("violation", violation).where(F.col("violation").isNotNull())
    return null_lower.unionByName(flagged.select("listing_id", "valid_from", "valid_to", "violation"))


def view_day_sequence(views: DataFrame) -> DataFrame:
    """Traffic days that do not directly follow the previous traffic day."""
    days = views.select(F.to_date("viewed_at").alias("date_day")).where(
        F.col("date_day").isNotNull()).distinct()
    prev = with_previous(days, [F.col("date_day").asc()], ["date_day"], prefix="previous_")
    gap = F.datediff("date_day", "previous_date_day")
    return (prev.where(F.col("previous_date_day").isNotNull() & (gap != 1))
            .select("date_day", F.col("previous_date_day").alias("previous_day"),
                    gap.cast("int").alias("gap_days")))


def view_volume_anomalies(views: DataFrame, trend_periods: int = 7, sigma: float = 3.0) -> DataFrame:
    """Days whose log-volume change is anomalous against the previous days' changes.

    The daily series has one row per traffic day, so its windows are small
    whatever the number of views.
    """
    daily = views.groupBy(F.to_date("viewed_at").alias("date_day")).agg(
        F.count(F.lit(1)).alias("views")).where(F.col("date_day").isNotNull())
    w = Window.orderBy("date_day")
    x = F.ln(F.col("views").cast("double"))
    series = daily.withColumn("d", x - F.lag(x).over(w))
    trend = w.rowsBetween(-trend_periods, -1)
    scored = (series.withColumn("mean", F.avg("d").over(trend))
              .withColumn("sd", F.stddev_samp("d").over(trend))
              .withColumn("n_prev", F.count("d").over(trend))
              .withColumn("last_day", F.max("date_day").over(Window.partitionBy())))
    z = F.when((F.col("sd") != 0) & (F.col("n_prev") >= 2), (F.col("d") - F.col("mean")) / F.col("sd"))
    flagged = scored.withColumn("z_score", z)
    return (flagged.where(((F.col("z_score") > sigma) | (F.col("z_score") < -sigma))
                          & (F.col("date_day") != F.col("last_day")))
            .select("date_day", "views", "z_score"))


def view_data_gaps(views: DataFrame) -> DataFrame:
    """Days between the first and last traffic day that have no views."""
    return (TS.data_for_every_n_datepart(views, "viewed_at", "day")
            .select(F.col("period").alias("date_day")))


def _s(spark, source_dir):
    return staged_tables(spark, source_dir)


def daily_review_zscore_check_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return daily_review_zscores(_s(spark, source_dir)["stg_reviews"])


def review_recency_check_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return review_recency(read_raw(spark, source_dir, "raw_reviews"))


def stale_listing_reviews_check_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return stale_listings(_s(spark, source_dir)["stg_reviews"])


def price_statistics_check_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return price_statistics(_s(spark, source_dir)["stg_listings"])


def most_common_room_type_check_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return most_common_room_type(_s(spark, source_dir)["stg_listings"])


def reviewed_listing_distinct_count_check_job(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _s(spark, source_dir)
    return reviewed_listing_distinct_count(s["stg_reviews"], s["stg_listings"])


def listing_column_health_check_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return listing_column_health(_s(spark, source_dir)["stg_listings"])


def recent_review_relationships_check_job(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _s(spark, source_dir)
    return recent_review_relationships(s["stg_reviews"], s["stg_listings"])


def tier_rate_bounds_check_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return tier_rate_bounds(dimension_tables(spark, source_dir)["dim_host"])


def staged_fewer_rows_check_job(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = {t: read_raw(spark, source_dir, t) for t in ["raw_hosts", "raw_listings", "raw_reviews"]}
    return staged_fewer_rows(_s(spark, source_dir), raw)


def location_range_overlap_check_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return location_range_overlaps(read_raw(spark, source_dir, "listing_locations"))


def view_day_sequence_check_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return view_day_sequence(read_raw(spark, source_dir, "listing_views"))


def view_volume_anomalies_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return view_volume_anomalies(read_raw(spark, source_dir, "listing_views"))


def view_data_gap_check_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return view_data_gaps(read_raw(spark, source_dir, "listing_views"))

