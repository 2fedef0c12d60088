"""Listing periods, release differences and position gaps on hand-made rows."""

from __future__ import annotations

import datetime as dt
import random

from roomledger.operators.intervals import range_gaps
from roomledger.plans.history import build_listing_history
from roomledger.plans.releases import listing_changes

LISTING = ("id long, listing_url string, name string, room_type string, minimum_nights int, host_id long, price string, "
           "created_at timestamp, updated_at timestamp")


def day(n, month=1, year=2025):
    return dt.datetime(year, month, n)


def version(spark_id=1, name="Loft", host=5, price="80", created=day(1), updated=None, nights=2):
    return (spark_id, "u", name, "entire", nights, host, price, created, updated)


def test_only_changes_begin_a_period(spark):
    rows = [version(), version(updated=day(3)), version(updated=day(5), price="90"), version(updated=day(5), price="90"),
            # Of two versions with one time the greater title counts.
            version(updated=day(7), name="Attic", price="90"), version(updated=day(7), name="Zoo view", price="90"),
            version(updated=day(9), name="Zoo view", price="90", host=None), version(created=None, updated=None, name="lost"),
            version(None), version(2, name=None, host=None, price=None, nights=None)]
    history = build_listing_history(spark.createDataFrame(rows, LISTING))
    got = sorted((r.listing_id, r.effective_date, r.end_date, r.listing_name, r.price and int(r.price), r.host_id, r.is_current)
                 for r in history.collect())
    assert got == [(1, day(1), day(5), "Loft", 80, 5, False), (1, day(5), day(7), "Loft", 90, 5, False),
                   (1, day(7), day(9), "Zoo view", 90, 5, False), (1, day(9), None, "Zoo view", 90, None, True),
                   (2, day(1), None, None, None, None, True)]


def test_release_differences(spark):
    november = day(2, 11)
    rows = [version(1), version(1, price="95.5", name="Den", updated=november), version(2, updated=november),
            version(3), version(3, host=None, updated=november), version(4), version(4), version(5, created=None),
            version(6, name=None), version(6, updated=november)]
    table = spark.createDataFrame(rows, LISTING)
    got = sorted(map(tuple, listing_changes(table).collect()), key=repr)
    # Listing 2 was created before the release but has only a later version.
    assert got == [(1, "changed", "listing_name", "Loft", "Den"), (1, "changed", "price", "80.00", "95.50"),
                   (2, "added", None, None, None), (3, "removed", None, None, None),
                   (6, "changed", "listing_name", None, "Loft")]
    assert listing_changes(table, day(1, 1, 2030)).count() == 0


def test_gaps_equal_a_count_of_days(spark):
    rng = random.Random(3)
    start = dt.datetime(2020, 1, 1)
    ranges = []
    for listing in range(30):
        for _ in range(rng.choice([1, 4, 60])):
            first = rng.randint(0, 900)
            last = rng.choice([None] + [first + rng.randint(-2, 12)] * 60 + [first + 200])
            ranges.append((listing, first, last))
    ranges += [(50, None, 4), (50, 1, 2), (50, 2, 3), (50, 9, None), (50, 5, 9), (50, 5, 9), (50, 20, 21)]
    wanted = set()
    for listing in {r[0] for r in ranges}:
        own = [(a, 2000 if b is None else b) for x, a, b in ranges if x == listing and a is not None]
        covered = sorted({d for a, b in own for d in range(a, b)})
        wanted |= {(listing, a + 1, b) for a, b in zip(covered, covered[1:]) if b > a + 1}

    def moment(n):
        return None if n is None else start + dt.timedelta(days=n)
    table = spark.createDataFrame([(x, moment(a), moment(b)) for x, a, b in ranges],
                                  "listing_id long, valid_from timestamp, valid_to timestamp")
    got = range_gaps(table, ["listing_id"], "valid_from", "valid_to").collect()
    assert {(r.listing_id, (r.gap_from - start).days, (r.gap_to - start).days) for r in got} == wanted
    assert len(got) == len(wanted)
