"""Daily views stay exact over stops, late rows, retries and files delivered twice."""

from __future__ import annotations

import datetime as dt

from roomledger.sources.schemas import raw_schema
from roomledger.streaming.views import daily_listing_views, start_view_ingest


def test_totals_after_stops_and_repeated_files(spark, tmp_path):
    source, target = f"{tmp_path}/views", f"{tmp_path}/out"

    def deliver(*views):
        rows = [(view, dt.datetime(2025, 6, day, hour), listing, None, None, None) for view, listing, day, hour in views]
        spark.createDataFrame(rows, raw_schema("listing_views")).coalesce(1).write.mode("append").parquet(source)

    def totals():
        start_view_ingest(spark, source, target, max_files_per_trigger=1).awaitTermination()
        return sorted((r.listing_id, r.view_date.day, r.views, r.last_viewed_at.hour)
                      for r in daily_listing_views(spark, target).collect())

    deliver((1, 7, 1, 10), (2, 7, 1, 11), (2, 7, 1, 12), (3, None, 1, 9))
    assert totals() == [(7, 1, 2, 12)]
    deliver((1, 7, 1, 10), (2, 7, 1, 11), (2, 7, 1, 12), (3, None, 1, 9))
    assert totals() == totals() == [(7, 1, 2, 12)]
    # A retry on the next day, another listing under the same id, and a late view of the first day.
    deliver((2, 7, 2, 8), (2, 8, 1, 8))
    deliver((9, 7, 1, 23))
    assert totals() == [(7, 1, 3, 23), (7, 2, 1, 8), (8, 1, 1, 8)]
