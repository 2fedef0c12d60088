"""How much of the listings and reviews the largest hosts hold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roomledger.plans.staging import staged_tables

#: Groups of leading hosts: one host, or a percentage of all hosts.
HOST_GROUPS = [("largest", None), ("top 1%", 1), ("top 5%", 5), ("top 10%", 10), ("top 50%", 50), ("all", 100)]
MEASURES = ["listings", "reviews"]


def host_concentration(stg_listings: DataFrame, stg_reviews: DataFrame) -> DataFrame:
    """What each group of leading hosts holds of both measures: one row per measure and group.

    Hosts with the same number are interchangeable, so they are counted rather
    than ranked: the running totals go over the different numbers that occur,
    which grow only with the square root of the rows.
    """
    reviews = stg_reviews.groupBy("listing_id").agg(F.count(F.lit(1)).alias("reviews"))
    hosts = (stg_listings.join(reviews, "listing_id", "left").groupBy("host_id")
             .agg(F.count(F.lit(1)).alias("listings"), F.coalesce(F.sum("reviews"), F.lit(0)).alias("reviews")))
    levels = (hosts.unpivot(["host_id"], MEASURES, "measure", "value")
              .groupBy("measure", "value").agg(F.count(F.lit(1)).alias("hosts_with")))
    down = Window.partitionBy("measure").orderBy(F.desc("value"))
    ranked = levels.select(
        "measure", "value", F.sum("hosts_with").over(down).alias("hosts_to"), "hosts_with",
        F.sum(F.col("hosts_with") * F.col("value")).over(down).alias("held_to"))
    totals = levels.groupBy("measure").agg(
        F.sum("hosts_with").alias("all_hosts"), F.sum(F.col("hosts_with") * F.col("value")).alias("all_held"))
    groups = stg_listings.sparkSession.createDataFrame(
        [(m, name, percent) for m in MEASURES for name, percent in HOST_GROUPS],
        "measure string, host_group string, percent int")
    wanted = groups.join(totals, "measure", "left").select(
        "measure", "host_group", "all_held",
        F.expr("case when all_hosts is null then 0L when percent is null then 1L "
               "else (all_hosts * percent + 99) div 100 end").alias("hosts"))
    last = ranked.withColumnRenamed("measure", "ranked_measure")
    inside = ((F.col("measure") == F.col("ranked_measure")) & (F.col("hosts") <= F.col("hosts_to"))
              & (F.col("hosts") > F.col("hosts_to") - F.col("hosts_with")))
    held = F.coalesce(F.col("held_to") - (F.col("hosts_to") - F.col("hosts")) * F.col("value"), F.lit(0))
    return wanted.join(last, inside, "left").select(
        "measure", "host_group", "hosts", held.alias("held"), F.col("value").alias("smallest"),
        F.try_divide(held, F.col("all_held")).alias("share"))


def host_portfolio_concentration_job(spark: SparkSession, source_dir: str) -> DataFrame:
    staged = staged_tables(spark, source_dir)
    return host_concentration(staged["stg_listings"], staged["stg_reviews"])
