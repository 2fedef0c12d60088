"""Streaming ingest of raw review files into staged state and the review fact.

Raw review files are read as a file stream with the declared schema and
processed with ``foreachBatch`` under a checkpoint, so a stopped ingest
resumes where it left off and ``trigger(availableNow=True)`` processes
everything present and then stops.

Deduplication must pick the same surviving raw row whichever batch each
copy arrives in, and late rows (older dates arriving later) must still be
loaded.  The ingest therefore keeps the surviving raw row per raw key in a
*state* table partitioned by review month.  The raw key contains the review
date, so every copy of a key falls in one month: a batch only reads and
rewrites the state and fact partitions of the months it touches.  Replaying
a batch after a failure gives the same partitions, so the ingest is
idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roomledger.plans.dimensions import listing_and_host_dimensions
from roomledger.plans.facts import FACT_REVIEW_COLUMNS, REVIEW_MONTH, build_fact_reviews
from roomledger.plans.settings import DEFAULT_SETTINGS, RunSettings
from roomledger.plans.staging import clean_reviews, dedupe_raw_reviews, stage_reviews
from roomledger.session import table_location
from roomledger.sources.schemas import raw_schema
from roomledger.sources.tables import read_raw, stream_path, table_path
from roomledger.sources.sinks import materialize, read_table, replace_partitions, try_read_table

RAW_REVIEW_COLUMNS = [f.name for f in raw_schema("raw_reviews").fields]


def _month(col: str = "date") -> F.Column:
    return F.date_format(F.to_date(col), "yyyy-MM")


def merge_review_batch(batch: DataFrame, dim_listing: DataFrame, dim_host: DataFrame,
                       state_path: str, fact_path: str,
                       settings: RunSettings = DEFAULT_SETTINGS) -> int:
    """Fold one batch of raw review rows into the state and the fact.

    Rows without a listing or a date can never reach the fact (staging drops
    them whatever wins their key), so they are not kept.  Returns the fact
    rows written for the touched months.
    """
    spark = batch.sparkSession
    rows = (batch.select(*RAW_REVIEW_COLUMNS)
            .where(F.col("listing_id").isNotNull() & F.col("date").isNotNull())
            .withColumn(REVIEW_MONTH, _month()))
    months = [r[REVIEW_MONTH] for r in rows.select(REVIEW_MONTH).distinct().collect()]
    if not months:
        return 0
    previous = try_read_table(spark, state_path)
    if previous is not None:
        old = previous.where(F.col(REVIEW_MONTH).isin(months)).select(*RAW_REVIEW_COLUMNS, REVIEW_MONTH)
        # Kept first, as they replace files that they are read from.
        survivors = materialize(dedupe_raw_reviews(rows.unionByName(old)))
    else:
        survivors = dedupe_raw_reviews(rows)
    replace_partitions(survivors, state_path, [REVIEW_MONTH])
    state = read_table(spark, state_path).where(F.col(REVIEW_MONTH).isin(months))
    staged = clean_reviews(state, settings)
    fact = build_fact_reviews(staged, dim_listing, dim_host, settings, by_month=True)
    fact = fact.withColumn(REVIEW_MONTH, F.date_format("review_date", "yyyy-MM"))
    written = replace_partitions(fact, fact_path, [REVIEW_MONTH])
    if previous is not None:
        # A later copy of a review may have no comment; if it was a month's last one, no new rows replace it.
        left = {r[REVIEW_MONTH] for r in fact.select(REVIEW_MONTH).distinct().collect()}
        for month in set(months) - left:
            fact.limit(0).drop(REVIEW_MONTH).write.mode("overwrite").parquet(f"{fact_path}/{REVIEW_MONTH}={month}")
    return written


def start_review_ingest(spark: SparkSession, reviews_path: str, dim_listing: DataFrame,
                        dim_host: DataFrame, state_path: str, fact_path: str, checkpoint_path: str,
                        settings: RunSettings = DEFAULT_SETTINGS, max_files_per_trigger: int = 1000,
                        available_now: bool = True) -> StreamingQuery:
    """Start the ingest of the review table at ``reviews_path``, one file or a folder of them.

    With ``available_now`` the stream stops once every present file is done.
    """
    stream = (spark.readStream.schema(raw_schema("raw_reviews"))
              .option("maxFilesPerTrigger", max_files_per_trigger)
              .parquet(stream_path(reviews_path)))

    def handle(batch_df: DataFrame, _epoch_id: int) -> None:
        merge_review_batch(batch_df, dim_listing, dim_host, state_path, fact_path, settings)

    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def ingest_reviews(spark: SparkSession, reviews_path: str, target_dir: str,
                   dims: dict[str, DataFrame], settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Process every available raw review file and return the review fact."""
    base = target_dir.rstrip("/")
    query = start_review_ingest(spark, reviews_path, dims["dim_listing"], dims["dim_host"],
                                f"{base}/review_state", f"{base}/fact_reviews",
                                f"{base}/_checkpoint", settings)
    query.awaitTermination()
    fact = try_read_table(spark, f"{base}/fact_reviews")
    if fact is None:
        return spark.createDataFrame([], build_fact_reviews(
            dims["stg_reviews"].limit(0), dims["dim_listing"], dims["dim_host"]).schema)
    return read_table(spark, f"{base}/fact_reviews", FACT_REVIEW_COLUMNS)


def reviews_stream_ingest_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the raw review files of ``source_dir`` into the review fact."""
    dim_listing, dim_host = listing_and_host_dimensions(spark, source_dir)
    dims = {"dim_listing": dim_listing, "dim_host": dim_host,
            "stg_reviews": stage_reviews(read_raw(spark, source_dir, "raw_reviews"))}
    return ingest_reviews(spark, table_path(source_dir, "raw_reviews"),
                          table_location(spark, source_dir, "review_stream"), dims)
