"""Reports on small hand-built models, with means at full precision."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from roomledger.operators.quality import aggregates as A
from roomledger.plans import audit, expectation_checks, reports, traffic


def test_host_summary_means_are_not_rounded(spark):
    rows = [("Top", True, 1, 2, Decimal(v), Decimal("50.00"), 10) for v in ("10.00", "10.00", "10.01")]
    dim_host = spark.createDataFrame(rows, """host_performance_tier string, is_superhost boolean,
        total_listings int, total_reviews int, positive_review_rate decimal(5,2),
        reviews_coverage_rate decimal(5,2), days_as_host int""")
    row = reports.host_performance_summary(dim_host).first()
    assert (row.hosts, row.total_listings, row.total_reviews) == (3, 3, 6)
    assert abs(row.avg_positive_review_rate - 30.01 / 3) < 1e-12


def test_room_type_without_prices_has_all_statistics(spark):
    listings = spark.createDataFrame([("Tent", None)], "room_type string, price decimal(10,2)")
    rows = expectation_checks.price_statistics(listings).collect()
    assert len(rows) == 8 and {r.room_type for r in rows} == {"Tent"}


def test_review_reports(spark):
    """Shares, months and mentions of six reviews, one month without any in between."""
    rows = [("k1", dt.date(2023, 12, 31), "Positive", 1, 0, 10, 1, 0, 0), ("k1", dt.date(2024, 1, 1), "Positive", 1, 0, 20, 1, 1, 0),
            ("k2", dt.date(2024, 1, 31), "Negative", 0, 1, 40, 0, 0, 0), ("k2", dt.date(2024, 3, 1), "Neutral", 0, 0, 5, 0, 1, 0),
            ("k3", dt.date(2024, 3, 2), "Positive", 1, 0, 5, 0, 0, 0), ("k3", dt.date(2024, 3, 3), "Positive", 1, 0, 5, 1, 0, 0)]
    fact = spark.createDataFrame(rows, """listing_key string, review_date date, sentiment_category string, is_positive int,
        is_negative int, review_length int, mentions_clean_flag int, mentions_location_flag int, mentions_host_flag int
        """).selectExpr("*", "listing_key as listing_id", "1 as review_count")
    shares = {(r.review_year, r.sentiment_category): (r.reviews, r.share_pct)
              for r in reports.sentiment_distribution(fact).collect()}
    assert shares == {(2023, "Positive"): (1, 100.0), (2024, "Positive"): (3, 60.0), (2024, "Negative"): (1, 20.0),
                      (2024, "Neutral"): (1, 20.0), (None, "Positive"): (4, 66.67), (None, "Negative"): (1, 16.67),
                      (None, "Neutral"): (1, 16.67)}
    trend = sorted(tuple(r) for r in reports.monthly_review_trend(fact).select(
        "review_month", "reviews", "positive_reviews", "negative_reviews", "avg_review_length", "reviewed_listings",
        "reviews_change").collect())
    assert trend == [(dt.date(2023, 12, 1), 1, 1, 0, 10.0, 1, None), (dt.date(2024, 1, 1), 2, 1, 1, 30.0, 2, 1),
                     (dt.date(2024, 3, 1), 3, 2, 0, 5.0, 2, 1)]
    listings = spark.createDataFrame([("k1", "Tent"), ("k2", "Tent"), ("k3", "Loft")], "listing_key string, room_type string")
    rates = {r.room_type: (r.reviews, r.clean_rate, r.location_rate, r.host_rate)
             for r in reports.keyword_mention_rates(fact, listings).collect()}
    assert rates == {"Tent": (4, 50.0, 50.0, 0.0), "Loft": (2, 50.0, 0.0, 0.0)}


def test_schema_audit_names_every_change(spark):
    """A column removed, one added, two swapped, one of another type, and a table without changes."""
    contract = {"stays": [("id", "bigint"), ("city", "string"), ("nights", "int"), ("price", "double")],
                "guests": [("id", "bigint"), ("name", "string")]}
    tables = {"guests": spark.createDataFrame([], "ID bigint, name string"),
              "stays": spark.createDataFrame([], "city string, id bigint, nights string, note string, rating int")}
    found = {(r.table_name, r.column_name, r.violation): (r.expected, r.actual)
             for r in audit.schema_contract_audit(spark, tables, contract).collect()}
    assert found == {
        ("stays", "price", "missing"): ("double", None), ("stays", "note", "unexpected"): (None, "string"),
        ("stays", "rating", "unexpected"): (None, "int"), ("stays", "id", "position"): ("1", "2"),
        ("stays", "city", "position"): ("2", "1"), ("stays", "nights", "type"): ("int", "string"),
        ("stays", None, "column_count"): ("4", "5")}


def test_local_time_follows_summer_time(spark):
    """The clocks go back at 01:00 UTC on 26 October 2025."""
    views = spark.sql("""select * from values (1L, timestamp'2025-10-26 00:30:00'), (2L, timestamp'2025-10-26 01:30:00'),
        (3L, timestamp'2025-07-01 22:15:00') as v(view_id, viewed_at)""")
    got = {r.view_id: (str(r.local_time), str(r.local_date), r.local_hour, r.epoch_seconds)
           for r in traffic.view_local_time(views, "Europe/Berlin").collect()}
    assert got == {1: ("2025-10-26 02:30:00", "2025-10-26", 2, 1761438600), 2: ("2025-10-26 02:30:00", "2025-10-26", 2, 1761442200),
                   3: ("2025-07-02 00:15:00", "2025-07-02", 0, 1751408100)}


@pytest.mark.parametrize("check, arguments, value", [
    (A.max_between, (None, 8), 9), (A.min_between, (2, None), 1), (A.mean_between, (0, 3), 4), (A.median_between, (4, 9), 3),
    (A.sum_between, (None, 15), 16), (A.unique_value_count_between, (4, None), 3), (A.proportion_unique_between, (0.8, 1), 0.75)])
def test_statistics_outside_their_bounds(spark, check, arguments, value):
    """The values 1, 3, 3 and 9 and a NULL, which no statistic counts."""
    numbers = spark.createDataFrame([(1,), (3,), (3,), (9,), (None,)], "n int")
    assert [r.expression for r in check(numbers, "n", *arguments).collect()] == [value]
    assert check(numbers, "n", value, value).count() == 0 and check(numbers, "n", value, None, strictly=True).count() == 1
