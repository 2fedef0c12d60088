"""Expectations about rows, on an archive delivery made up for the test, and on the checks themselves."""

from __future__ import annotations

import datetime as dt

import pytest

from roomledger.operators.quality import rows as R
from roomledger.plans.acceptance import archive_acceptance
from roomledger.sources.schemas import raw_schema

DAY, LATER = dt.date(2020, 1, 2), dt.datetime(2020, 1, 3)


def review(number, listing=1, day=DAY, reviewer="Ana", comments="Fine", rating=4, sentiment="positive", exported=LATER):
    return number, listing, day, reviewer, comments, rating, sentiment, exported


def test_each_expectation_finds_its_rows(spark):
    rows = [review(1), review(2, listing=None, rating=None, reviewer=None, comments=None),
            review(3, reviewer=" Bo"), review(4, reviewer="42"), review(5, comments="see WWW.a.example"),
            review(6, comments="mail me@a.example"), review(7, comments="a<br>b"), review(8, comments="-"),
            review(9, rating=6), review(10, rating=1), review(11, sentiment=None), review(12, sentiment="good"),
            review(13, exported=dt.datetime(2020, 1, 1, 23)), review(13, exported=dt.datetime(2020, 1, 2))]
    got = {r.expectation: r for r in archive_acceptance(
        spark.createDataFrame(rows, raw_schema("raw_reviews_archive"))).collect()}
    assert {name: r.failures for name, r in got.items() if r.failures is not None} == {
        "listing given": 1, "rating from 1 to 5": 1, "sentiment in set": 2, "rating fits sentiment": 3,
        "exported after review": 1, "no placeholder": 1, "no addresses": 2, "no markup": 1, "trimmed": 1,
        "has a letter": 1}
    assert got["share of distinct ids"].value == pytest.approx(13 / 14) and not got["share of distinct ids"].accepted
    assert got["sentiment in set"].accepted and not got["no markup"].accepted and got["mean rating"].accepted


def test_empty_delivery_fails_only_for_its_rows(spark):
    got = archive_acceptance(spark.createDataFrame([], raw_schema("raw_reviews_archive"))).collect()
    assert [r.expectation for r in got if not r.accepted] == ["rows delivered"]


@pytest.mark.parametrize("check, arguments, failing", [
    (R.values_between, ("n", 2, 3), [1, 4]), (R.values_between, ("n", 1, None, True), [1]),
    (R.values_in_set, ("s", ["ab", "b"]), [3, 4, 5]), (R.values_not_in_set, ("s", ["ab", "b"]), [1, 2]),
    (R.values_null, ("s",), [1, 2, 3, 4]), (R.values_not_null, ("s",), [5]),
    (R.value_lengths_equal, ("s", 2), [2, 3]),
    (R.match_like, ("s", "a%"), [2, 4]), (R.not_match_like, ("s", "a%"), [1, 3]),
    (R.match_like_list, ("s", ["a%", "%b"]), [4]), (R.match_like_list, ("s", ["a%", "%b"], "all"), [2, 3, 4]),
    (R.not_match_like_list, ("s", ["a%", "%b"]), [1]), (R.not_match_like_list, ("s", ["a%", "%b"], "all"), [1, 2, 3]),
    (R.match_regex, ("s", "B", "i"), [3, 4]), (R.not_match_regex, ("s", "b$"), [1, 2]),
    (R.match_regex_list, ("s", ["^a", "b$"]), [4]), (R.match_regex_list, ("s", ["^a", "b$"], "all"), [2, 3, 4]),
    (R.not_match_regex_list, ("s", ["^a", "b$"]), [1]), (R.not_match_regex_list, ("s", ["^a", "b$"], "all"), [1, 2, 3]),
    (R.pair_equal, ("n", "m"), [2, 3]), (R.pair_a_greater_than_b, ("n", "m"), [1, 2, 4]),
    (R.pair_a_greater_than_b, ("n", "m", True), [2]), (R.pair_in_set, ("n", "m", [(1, 1), (3, 2)]), [2, 4]),
])
def test_row_checks(spark, check, arguments, failing):
    rows = spark.createDataFrame([(1, 1, "ab"), (2, 3, "b"), (3, 2, "a"), (4, 4, "xy"), (None, 1, None)],
                                 "n int, m int, s string").selectExpr("coalesce(n, 5) as id", "*")
    assert sorted(r.id for r in check(rows, *arguments).collect()) == failing
    assert check(rows, *arguments, row_condition="id < 3").count() == sum(i < 3 for i in failing)
