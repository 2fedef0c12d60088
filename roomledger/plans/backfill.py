"""One complete review history from the live feed and the older archive export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomledger.functions import cleaning as C
from roomledger.operators.dedup import deduplicate
from roomledger.plans.staging import SENTIMENT_DEFAULT, SENTIMENT_SYNONYMS, stage_reviews
from roomledger.session import table_location
from roomledger.sources.sinks import overwrite_table
from roomledger.sources.tables import read_raw

_COLUMNS = ["review_id", "listing_id", "review_date", "reviewer_name", "review_comments", "sentiment_category", "source"]
#: What tells reviews apart in both sources; NULLs equal each other.
_IDENTITY = ["listing_id", "review_date", "reviewer"]


def backfill_reviews(stg_reviews: DataFrame, archive: DataFrame) -> DataFrame:
    """All staged reviews, and those of the archive that the live feed doesn't hold.

    The live feed wins.  Within the archive the latest export of a review
    counts, so loading the archive twice changes nothing.  Archive rows without
    a listing, a date or a comment are left out, as staging does for live ones.
    """
    live = stg_reviews.select(
        F.lit(None).cast("bigint").alias("review_id"), "listing_id", "review_date", "reviewer_name", "review_comments",
        "sentiment_category", F.lit("live").alias("source"))
    known = live.select("listing_id", "review_date", C.normalized_token("reviewer_name").alias("reviewer")).distinct()
    cleaned = (archive.withColumnsRenamed({"reviewer": "reviewer_name", "comments": "review_comments"})
               .withColumns({"reviewer_name": C.trim_spaces("reviewer_name"),
                             "review_comments": C.trim_spaces("review_comments"),
                             "reviewer": C.normalized_token("reviewer_name"),
                             "sentiment_category": C.map_synonyms("sentiment", SENTIMENT_SYNONYMS, SENTIMENT_DEFAULT),
                             "source": F.lit("archive")})
               .where("listing_id is not null and review_date is not null and review_comments <> ''"))
    latest = deduplicate(cleaned, _IDENTITY, [F.desc("exported_at"), F.desc("review_id")]).alias("archive")
    same = [F.col(f"archive.{c}").eqNullSafe(F.col(f"known.{c}")) for c in _IDENTITY]
    missing = latest.join(known.alias("known"), same, "left_anti")
    return live.unionByName(missing.select(*_COLUMNS))


def review_history_backfill_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and overwrite the complete review history; returns it as written."""
    reviews = backfill_reviews(stage_reviews(read_raw(spark, source_dir, "raw_reviews")),
                               read_raw(spark, source_dir, "raw_reviews_archive"))
    return overwrite_table(reviews, table_location(spark, source_dir, "review_history_backfill"))[0]
