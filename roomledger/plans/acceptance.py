"""Acceptance of an archive delivery: declared expectations, counted in one pass.

An older export is taken over only once, so it is judged as a whole before
anything is loaded from it.  Expectations about single rows and about a
column's statistics are one aggregate each, and all of them share one scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roomledger.operators.quality import rows as R
from roomledger.sources.tables import read_raw

#: Ratings that go with a sentiment; others contradict it.
RATINGS_OF_SENTIMENT = [(rating, sentiment) for sentiment, ratings in
                        {"negative": (1, 2, 3), "neutral": (2, 3, 4), "positive": (3, 4, 5)}.items()
                        for rating in ratings]

#: Share of rows that may break an expectation about single rows, unless it names its own.
MOST_BROKEN = 0.01


def row_expectations() -> list[tuple[str, str, Column, float]]:
    """Name, column, breaking condition and largest accepted share of rows that meet it.

    Only the listing and the sentiment have to be there; elsewhere a NULL passes.
    """
    return [
        ("listing given", "listing_id", R.values_not_null.broken("listing_id"), 0.05),
        ("rating from 1 to 5", "rating", R.values_between.broken("rating", 1, 5), 0.0),
        ("sentiment in set", "sentiment",
         R.values_in_set.broken("sentiment", ["positive", "neutral", "negative"]), 0.2),
        ("rating fits sentiment", "rating",
         R.pair_in_set.broken("rating", "sentiment", RATINGS_OF_SENTIMENT), 0.1),
        ("exported after review", "exported_at",
         R.pair_a_greater_than_b.broken("exported_at", "review_date", or_equal=True), MOST_BROKEN),
        ("no placeholder", "comments",
         R.values_not_in_set.broken("comments", ["", "-", ".", "n/a", "NULL"]), MOST_BROKEN),
        ("no addresses", "comments", R.not_match_regex_list.broken(
            "comments", [r"https?://", r"\bwww\.", r"\S@\S+\.\S"], match_on="all", flags="i"), MOST_BROKEN),
        ("no markup", "comments", R.not_match_like_list.broken(
            "comments", ["%<br%", "%&amp;%", "%&#%"], match_on="all"), 0.0),
        ("trimmed", "reviewer", R.not_match_regex.broken("reviewer", r"^\s|\s$"), 0.0),
        ("has a letter", "reviewer", R.match_regex.broken("reviewer", r"\p{L}"), MOST_BROKEN),
    ]


def column_expectations() -> list[tuple[str, str, Column, float | None, float | None]]:
    """Name, column, statistic and its smallest and largest accepted value."""
    rows = F.count(F.lit(1))
    return [
        ("rows delivered", "review_id", rows, 1, None),
        ("share of distinct ids", "review_id", F.try_divide(F.count_distinct("review_id"), F.count("review_id")), 1, 1),
        ("share with a rating", "rating", F.try_divide(F.count("rating"), rows), 0.8, None),
        ("mean rating", "rating", F.avg("rating"), 3, 4.8),
        ("deviation of ratings", "rating", F.stddev_samp("rating"), 0.1, 2),
        ("longest comment", "comments", F.max(F.length("comments")), None, 10_000),
    ]


def archive_acceptance(archive: DataFrame) -> DataFrame:
    """One row per expectation: what was measured, its limits and whether the delivery meets them.

    ``failures`` counts the rows that break an expectation about single rows,
    and ``value`` is their share; for a statistic ``failures`` is NULL and
    ``value`` the statistic.  A value that can't be computed is accepted, so of
    an empty delivery only "rows delivered" fails.
    """
    measured, limits = [], []
    for name, column, broken, most in row_expectations():
        failures = F.count_if(broken)
        measured.append((failures, F.try_divide(failures, F.count(F.lit(1)))))
        limits.append((name, column, None, most))
    for name, column, statistic, least, most in column_expectations():
        measured.append((F.lit(None), statistic))
        limits.append((name, column, least, most))
    once = archive.agg(F.array(*[
        F.struct(F.lit(name).alias("expectation"), F.lit(column).alias("column_name"),
                 failures.cast("bigint").alias("failures"), value.cast("double").alias("value"),
                 F.lit(least).cast("double").alias("least"), F.lit(most).cast("double").alias("most"))
        for (failures, value), (name, column, least, most) in zip(measured, limits)]).alias("expectations"))
    outside = (F.col("value") < F.col("least")) | (F.col("value") > F.col("most"))
    return once.select(F.inline("expectations")).withColumn("accepted", ~F.coalesce(outside, F.lit(False)))


def archive_delivery_acceptance_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return archive_acceptance(read_raw(spark, source_dir, "raw_reviews_archive"))
