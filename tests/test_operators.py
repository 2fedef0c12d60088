"""Operators against known answers and brute-force versions on small rows."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from roomledger.functions.geo import haversine_distance
from roomledger.functions.keys import concat_key, surrogate_key
from roomledger.functions.urls import url_host, url_parameter, url_path
from roomledger.operators import profiling as P
from roomledger.operators import reshape as RS
from roomledger.operators.calendars import date_spine, fiscal_year_dates
from roomledger.operators.ordered import global_rank, with_previous
from roomledger.operators.quality import aggregates as A
from roomledger.operators.quality import rows as R
from roomledger.operators.quality import timeseries as TS


def test_surrogate_keys(spark):
    df = spark.createDataFrame([("a", "b", "c"), ("a", None, "c")], "c1 string, c2 string, c3 string")
    got = [r.k for r in df.select(surrogate_key(["c1", "c2", "c3"]).alias("k")).collect()]
    assert got[0] == "7b193b3d33184464106f41ddf733783b"
    both = df.select(concat_key(["c1", "c2"]).alias("k")).collect()
    assert both[1].k == spark.range(1).select(F.md5(F.lit("a"))).first()[0]


def test_url_parsing(spark):
    urls = [("https://www.example.com:8080/rooms/1?utm_source=mail&utm_medium=&source=x#top",),
            ("example.com",), ("example.com?x=1",), ("android-app://com.app/path",), (None,),
            ("HTTPS://Example.com/a?source=z&utm_source=b",)]
    df = spark.createDataFrame(urls, "u string")
    got = df.select(url_host("u").alias("h"), url_path("u").alias("p"),
                    url_parameter("u", "utm_source").alias("s"),
                    url_parameter("u", "utm_medium").alias("m")).collect()
    assert (got[0].h, got[0].p, got[0].s, got[0].m) == ("www.example.com:8080", "rooms/1", "mail", None)
    assert (got[1].h, got[1].p) == ("example.com", None)
    assert (got[2].h, got[2].p) == ("example.com", "")
    assert got[3].h == "com.app"
    assert got[4].h is None and got[4].p is None
    assert got[5].h == "HTTPS:" and got[5].s == "b"


def test_haversine_known_distance(spark):
    df = spark.createDataFrame([(48.864716, 2.349014, 52.379189, 4.899431)], "a double, b double, c double, d double")
    row = df.select(haversine_distance("a", "b", "c", "d", unit="km").alias("km"),
                    haversine_distance("a", "b", "c", "d").alias("mi")).first()
    assert round(row.km) == 430 and round(row.mi) == 267


def test_global_rank_and_previous_match_brute_force(spark):
    values = [random.Random(7).randint(0, 50) for _ in range(300)]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id long, v long")
    ranked = global_rank(df, ["v", "id"], partitions=5).collect()
    expected = {pair: i + 1 for i, pair in enumerate(sorted((v, i) for i, v in enumerate(values)))}
    assert all(expected[(r.v, r.id)] == r["rank"] for r in ranked)
    prev = {r.id: r.previous_v for r in with_previous(df, ["v", "id"], ["v"]).collect()}
    order = sorted(range(len(values)), key=lambda i: (values[i], i))
    assert prev[order[0]] is None and all(prev[b] == values[a] for a, b in zip(order, order[1:]))


def test_pivot_unpivot_union(spark):
    df = spark.createDataFrame([("S", "red"), ("M", "blue"), ("S", "blue"), ("L", "it's")],
                               "size string, color string")
    piv = {r.size: r for r in RS.pivot(df, ["size"], "color", ["red", "blue", "it's"]).collect()}
    assert (piv["S"].red, piv["S"].blue, piv["L"]["it's"]) == (1, 1, 1)
    un = RS.unpivot(spark.createDataFrame([(1, None, "x")], "id int, a string, b string"), ["id"])
    assert sorted((r.field_name, r.value) for r in un.collect()) == [("a", None), ("b", "x")]
    t1 = spark.createDataFrame([(1, "a", "7")], "id int, name string, favorite_number string")
    t2 = spark.createDataFrame([(2, "red", 9)], "id int, favorite_color string, favorite_number int")
    u = RS.union_relations({"t1": t1, "t2": t2})
    assert u.columns == ["id", "name", "favorite_number", "favorite_color", "source_relation"]
    assert sorted((r.id, r.favorite_number, r.source_relation) for r in u.collect()) == [
        (1, "7", "t1"), (2, "9", "t2")]


def test_calendars(spark):
    assert date_spine(spark, "day", "2018-01-01", "2018-01-10").count() == 9
    fy = fiscal_year_dates(spark, "2015-01-01", "2022-12-31", year_end_month=1, week_start_day=1)
    y2017 = fy.where("fiscal_year_number = 2017").agg(F.min("date_day"), F.max("date_day"),
                                                       F.max("fiscal_week_of_year")).first()
    assert (y2017[0], y2017[1], y2017[2]) == (dt.date(2017, 1, 29), dt.date(2018, 2, 3), 53)


def test_row_checks_pass_fail_null_empty(spark):
    df = spark.createDataFrame([(1, "a"), (1, None), (2, "")], "k int, s string")
    assert R.unique(df, "k").count() == 1 and R.not_null(df, "s").count() == 1
    assert R.accepted_values(df, "s", ["a"]).count() == 1
    assert R.not_empty_string(df, "s").count() == 1
    assert R.values_in_set(df, "s", ["a", ""]).count() == 1  # the NULL counts as outside
    empty = df.limit(0)
    assert R.unique(empty, "k").count() == 0 and A.at_least_one(empty, "s").count() == 1
    assert A.not_constant(df, "k").count() == 0 and A.not_null_proportion(df, "s", 0.9).count() == 1


def test_ranges_and_sequences(spark):
    ranges = spark.createDataFrame(
        [(1, 0, 5), (1, 5, 9), (1, 8, 12), (2, 3, 3), (2, 7, 4)], "k int, lo int, hi int")
    bad = {(r.k, r.lo): r.violation for r in TS.mutually_exclusive_ranges(ranges, "lo", "hi", ["k"]).collect()}
    assert bad == {(1, 5): "gap_rule", (2, 3): "zero_length", (2, 7): "inverted"}
    seq = spark.createDataFrame([(2,), (4,), (8,)], "v int")
    assert [r.v for r in TS.sequential_values(seq, "v", 2).collect()] == [8]


def test_quantiles_and_histogram(spark):
    df = spark.createDataFrame([(float(v),) for v in [1, 2, 3, 4, 100]], "p double")
    q = P.exact_quantiles(df, "p", {"p25": 0.25, "median": 0.5}).first()
    assert (q.p25, q.median) == (2.0, 3.0)
    out = {r.p: r.is_outlier for r in P.detect_outliers(df, "p").collect()}
    assert out[100.0] and not out[3.0]
    h = {r.bucket: r.rows for r in P.histogram(df, "p", 0, 50, 10).collect()}
    assert h == {1: 4, 11: 1}


def test_pairs_with_a_null_pass_the_set_of_pairs(spark):
    from roomledger.operators.quality.rows import pair_in_set
    df = spark.createDataFrame([(1, "a", "x"), (2, "a", "y"), (3, None, "x"), (4, "a", None), (5, "b", None)],
                               "id long, a string, b string")
    # (b, NULL) is in no allowed pair whatever the NULL stands for.
    assert sorted(r.id for r in pair_in_set(df, "a", "b", [("a", "x"), ("c", "y")]).collect()) == [2, 5]
