"""Batches of the review stream that change rows of earlier ones."""

from __future__ import annotations

import datetime as dt

from roomledger.plans.settings import UTC
from roomledger.sources.schemas import raw_schema
from roomledger.sources.sinks import read_table
from roomledger.streaming import reviews as stream
from roomledger.streaming.reviews import merge_review_batch


def test_a_month_whose_last_review_loses_its_comment_is_cleared(spark, tmp_path):
    listing = spark.createDataFrame([(10, 1)], "listing_id bigint, host_id bigint")
    host = spark.createDataFrame([(1,)], "host_id bigint")
    state, fact = str(tmp_path / "state"), str(tmp_path / "fact")

    def load(*reviews):
        batch = spark.createDataFrame([(10, dt.datetime(2025, month, 3, tzinfo=UTC), "a", comment, "good")
                                       for month, comment in reviews], raw_schema("raw_reviews"))
        merge_review_batch(batch, listing, host, state, fact)
        return sorted((r.review_month, r.review_comments) for r in read_table(spark, fact).collect())

    # Made-up comments: a blank sorts after a tab, so the later copy wins and has no text.
    assert load((5, "\tfine"), (6, "nice")) == [("2025-05", "\tfine"), ("2025-06", "nice")]
    assert load((5, " ")) == [("2025-06", "nice")]
    assert load((5, "good again")) == [("2025-05", "good again"), ("2025-06", "nice")]


def test_only_batches_that_meet_earlier_reviews_are_kept_beside_the_table(spark, tmp_path, monkeypatch):
    kept = []
    monkeypatch.setattr(stream, "materialize", lambda df, keep=stream.materialize: kept.append(df) or keep(df))
    listing = spark.createDataFrame([(10, 1)], "listing_id bigint, host_id bigint")
    host = spark.createDataFrame([(1,)], "host_id bigint")
    for batches in (0, 1):
        batch = spark.createDataFrame([(10, dt.datetime(2025, 5, 3, tzinfo=UTC), "a", "fine", "good")], raw_schema("raw_reviews"))
        assert merge_review_batch(batch, listing, host, str(tmp_path / "state"), str(tmp_path / "fact")) == 1
        assert len(kept) == batches
