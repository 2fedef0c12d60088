"""The position-range check equals a brute-force Python version of its rule."""

from __future__ import annotations

import datetime as dt

from roomledger.plans.expectation_checks import location_range_overlaps
from roomledger.sources.tables import read_raw


def brute_force(rows):
    out = []
    by_listing = {}
    for r in rows:
        if r["valid_from"] is None:
            out.append((r["listing_id"], r["valid_from"], r["valid_to"], "null_lower"))
        else:
            by_listing.setdefault(r["listing_id"], []).append(r)
    far = dt.datetime.max.replace(tzinfo=None)
    for ranges in by_listing.values():
        ranges.sort(key=lambda r: (r["valid_from"], r["valid_to"] or far))
        for i, r in enumerate(ranges):
            nxt = ranges[i + 1] if i + 1 < len(ranges) else None
            lo, hi = r["valid_from"], r["valid_to"]
            if hi is not None and hi < lo:
                v = "inverted"
            elif hi is not None and hi == lo:
                v = "zero_length"
            elif nxt is not None and (hi is None or hi > nxt["valid_from"]):
                v = "overlap"
            else:
                continue
            out.append((r["listing_id"], lo, hi, v))
    return sorted(out, key=repr)


def test_location_ranges_match_brute_force(spark, odd_dir):
    locations = read_raw(spark, odd_dir, "listing_locations")
    rows = [r.asDict() for r in locations.collect()]
    got = sorted((tuple(r) for r in location_range_overlaps(locations).collect()), key=repr)
    assert got == brute_force(rows)


def test_hot_listing_ranges(spark):
    # One listing with many back-to-back ranges plus one overlap and repeats.
    base = dt.datetime(2020, 1, 1)
    rows = [(7, base + dt.timedelta(days=i), base + dt.timedelta(days=i + 1)) for i in range(500)]
    rows += [(7, base + dt.timedelta(days=10), base + dt.timedelta(days=11)), (8, base, None), (8, base, None)]
    df = spark.createDataFrame(rows, "listing_id long, valid_from timestamp, valid_to timestamp")
    got = sorted((r.listing_id, r.valid_from, r.violation) for r in location_range_overlaps(df).collect())
    expected = brute_force([dict(listing_id=a, valid_from=b, valid_to=c) for a, b, c in rows])
    assert got == sorted((a, b, v) for a, b, _, v in expected)
