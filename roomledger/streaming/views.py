"""Daily page views per listing, kept up to date from the web log's files.

Views are logged again on retries, in any later file, so totals can't simply be
added up.  The ingest keeps every view it has counted, once per listing and
day, in a table partitioned by day; a batch merges into the days that it holds
rows for and counts only those again.  Merging a batch twice changes nothing,
so the totals survive a stop at any point.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roomledger.session import apply_defaults, table_location
from roomledger.sources.schemas import raw_schema
from roomledger.sources.sinks import materialize, replace_partitions, try_read_table
from roomledger.sources.tables import stream_path, table_path

TOTALS_SCHEMA = "listing_id bigint, view_date date, views bigint, last_viewed_at timestamp"
#: A counted view; the same id may occur for several listings and days.
_VIEW = ["listing_id", "view_date", "view_id"]


def merge_view_batch(batch: DataFrame, seen_path: str, totals_path: str) -> None:
    """Fold a batch of raw views into the counted views and the totals of the days it touches."""
    rows = materialize(batch.where("listing_id is not null and viewed_at is not null")
                       .select("listing_id", F.to_date("viewed_at").alias("view_date"), "view_id", "viewed_at")
                       .groupBy(*_VIEW).agg(F.max("viewed_at").alias("viewed_at")))
    days = [r["view_date"] for r in rows.select("view_date").distinct().collect()]
    if not days:
        return
    seen = try_read_table(batch.sparkSession, seen_path)
    if seen is not None:
        rows = rows.unionByName(seen.where(F.col("view_date").isin(days)))
    merged = materialize(rows.groupBy(*_VIEW).agg(F.max("viewed_at").alias("viewed_at")))
    replace_partitions(merged.hint("rebalance", "view_date"), seen_path, ["view_date"])
    totals = merged.groupBy("listing_id", "view_date").agg(
        F.count(F.lit(1)).alias("views"), F.max("viewed_at").alias("last_viewed_at"))
    replace_partitions(totals.hint("rebalance", "view_date"), totals_path, ["view_date"])


def start_view_ingest(spark: SparkSession, views_path: str, target_dir: str, max_files_per_trigger: int = 1000,
                      available_now: bool = True) -> StreamingQuery:
    """Start counting the views at ``views_path``, one file or a folder of them, under ``target_dir``.

    With ``available_now`` the stream stops once every present file is done.
    """
    apply_defaults(spark)
    stream = (spark.readStream.schema(raw_schema("listing_views"))
              .option("maxFilesPerTrigger", max_files_per_trigger).parquet(stream_path(views_path)))
    writer = stream.writeStream.foreachBatch(
        lambda batch, _: merge_view_batch(batch, f"{target_dir}/views_seen", f"{target_dir}/daily_views"))
    writer = writer.option("checkpointLocation", f"{target_dir}/_checkpoint")
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def daily_listing_views(spark: SparkSession, target_dir: str) -> DataFrame:
    """The totals that an ingest keeps under ``target_dir``; empty before its first batch."""
    totals = try_read_table(spark, f"{target_dir}/daily_views")
    if totals is None:
        return spark.createDataFrame([], TOTALS_SCHEMA)
    return totals.select("listing_id", "view_date", "views", "last_viewed_at")


def listing_traffic_stream_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count all page views that have arrived in ``source_dir`` and return the totals."""
    target = table_location(spark, source_dir, "listing_traffic")
    start_view_ingest(spark, table_path(source_dir, "listing_views"), target).awaitTermination()
    return daily_listing_views(spark, target)
