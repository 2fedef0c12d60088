"""Edge cases of the staging, dimension and fact rules on small hand-built rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from roomledger.plans.settings import RunSettings, UTC
from roomledger.plans.staging import stage_hosts, stage_listings, stage_reviews
from roomledger.sources.schemas import raw_schema

SETTINGS = RunSettings()


def ts(*args):
    return dt.datetime(*args, tzinfo=UTC)


def listing_row(i, price="$100.00", nights=2, host=1, name="Flat", room="Entire home/apt",
                created=ts(2025, 11, 13), updated=ts(2025, 11, 13, 1)):
    return (i, f"https://x/{i}", name, room, nights, host, price, created, updated)


def test_superhost_tokens_and_tenure(spark):
    rows = [(1, " anna ", " T ", ts(2025, 8, 17, 13), None),       # 89 days 23 hours
            (2, "bo", "no", ts(2025, 8, 17, 12), None),            # exactly 90 days
            (3, "cy", "y", ts(2024, 11, 15, 12), None),            # 365 days
            (4, "di", None, ts(2024, 11, 14, 12), None),           # 366 days
            (5, "ed", "1", None, None)]
    out = {r.host_id: r for r in stage_hosts(spark.createDataFrame(rows, raw_schema("raw_hosts")),
                                             SETTINGS).collect()}
    assert out[1].host_name == "ANNA" and out[1].is_superhost is True
    assert out[2].is_superhost is False and out[3].is_superhost is None and out[4].is_superhost is None
    assert [out[i].host_experience_level for i in (1, 2, 3, 4, 5)] == [
        "New Host", "Intermediate", "Intermediate", "Experienced", "Unknown"]
    assert out[1].days_as_host == 89 and out[5].days_as_host is None


def test_latest_version_wins_and_then_host_filter(spark):
    rows = [
        listing_row(1, updated=None, name="old"), listing_row(1, updated=ts(2025, 1, 1), name="new"),
        listing_row(2, host=7, updated=ts(2025, 1, 1)), listing_row(2, host=None, updated=ts(2025, 2, 1)),
        listing_row(None),
    ]
    out = stage_listings(spark.createDataFrame(rows, raw_schema("raw_listings")), SETTINGS).collect()
    assert [(r.listing_id, r.listing_name) for r in out] == [(1, "new")]


def test_price_parsing_bands_and_nights(spark):
    prices = ["$1,250.00", "free", "-5", None, "1.2.3", "49.99", "50", "150", "150.50", "151",
              "300", "300.01", "123456789.00"]
    rows = [listing_row(i, price=p) for i, p in enumerate(prices)]
    out = {r.listing_id: r for r in stage_listings(
        spark.createDataFrame(rows, raw_schema("raw_listings")), SETTINGS).collect()}
    assert [out[i].price for i in range(5)] == [Decimal("1250.00"), Decimal("0.00"), Decimal("5.00"),
                                               None, None]
    assert [out[i].price_category for i in range(5, 12)] == [
        "Budget", "Mid-Range", "Mid-Range", "Unknown", "Premium", "Premium", "Luxury"]
    assert out[12].price is None and out[3].is_bookable is False
    nights = [listing_row(i, nights=n) for i, n in enumerate([0, 400, None])]
    got = {r.listing_id: r for r in stage_listings(
        spark.createDataFrame(nights, raw_schema("raw_listings")), SETTINGS).collect()}
    assert (got[0].minimum_nights, got[0].stay_type, got[0].is_bookable) == (1, "Flexible", False)
    assert (got[1].minimum_nights, got[1].stay_type, got[1].is_bookable) == (365, "Long Stay", True)
    assert (got[2].minimum_nights, got[2].stay_type, got[2].is_bookable) == (None, "Unknown", False)


def test_review_text_features_and_dedup(spark):
    day = ts(2025, 1, 5)
    rows = [(1, day, "Sam", "a  b", "good"),
            (1, day, "Sam ", "Great location", " POS "),
            (1, ts(2025, 1, 6), "Al", "Great location!", "bad"),
            (1, ts(2025, 1, 7), "Al", "zzz", None), (1, ts(2025, 1, 7), "Al", "aaa", "neg"),
            (1, ts(2025, 1, 8), "Bo", "   ", "good"), (1, ts(2025, 1, 8), "Cy", "\t", "x"),
            (None, day, "x", "text", "good")]
    out = stage_reviews(spark.createDataFrame(rows, raw_schema("raw_reviews")), SETTINGS).collect()
    by = {(r.review_date, r.reviewer_name, r.review_comments): r for r in out}
    assert by[(dt.date(2025, 1, 5), "Sam", "a  b")].word_count == 3
    assert by[(dt.date(2025, 1, 5), "Sam", "Great location")].mentions_location is True
    assert by[(dt.date(2025, 1, 6), "Al", "Great location!")].mentions_location is False
    survivors = [r.review_comments for r in out if r.review_date == dt.date(2025, 1, 7)]
    assert survivors == ["zzz"]  # greatest comment wins the repeated key
    assert ("\t" in [r.review_comments for r in out]) and len(out) == 5
    assert by[(dt.date(2025, 1, 5), "Sam", "a  b")].review_day_of_week == 1  # a Sunday


def _model(spark, hosts, listings, reviews):
    h = stage_hosts(spark.createDataFrame(hosts, raw_schema("raw_hosts")), SETTINGS)
    lst = stage_listings(spark.createDataFrame(listings, raw_schema("raw_listings")), SETTINGS)
    r = stage_reviews(spark.createDataFrame(reviews, raw_schema("raw_reviews")), SETTINGS)
    return h, lst, r
