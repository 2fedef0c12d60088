"""Price comparables against a measurement of every pair of listings."""

from __future__ import annotations

import random
import statistics
from decimal import Decimal

import pytest

from roomledger.plans.comparables import price_comparables
from roomledger.sources.schemas import raw_schema
from tests.test_landmarks import city, distance_km

LISTINGS = "listing_id bigint, room_type string, price decimal(10,2), is_bookable boolean"


def compare(spark, listings, places, most=20):
    located = [(i, *p, None, None) for i, p in places.items()]
    return {r.listing_id: r for r in price_comparables(
        spark.createDataFrame(listings, LISTINGS),
        spark.createDataFrame(located * 2, raw_schema("listing_locations")), most).collect()}


def test_comparables_equal_measuring_all(spark):
    """A crowded block, a city, one shared position, and listings far from all others."""
    rng = random.Random(11)
    spots = (city(rng, 250) + city(rng, 150, width=0.0001) + [(52.5, 13.4)] * 60 + city(rng, 5, lat=13.4, lon=52.5)
             + [(89.99, 10.0), (89.99, -170.0), (-40.0, -75.0), (10.0, 179.999), (10.0, -179.999)])
    places = dict(enumerate(spots))
    listings = [(i, "Private room" if i % 5 else "Hotel room", Decimal(rng.randint(1000, 90000)) / 100, True)
                for i in places]
    got = compare(spark, listings, places)
    assert len(got) == len(listings)
    for i, room, price, _ in listings:
        near = sorted((round(distance_km(places[i], places[j]), 9), j, float(p))
                      for j, other, p, _ in listings if other == room and j != i)[:20]
        row = got[i]
        assert (row.room_type, row.price, row.comparables) == (room, price, 20)
        assert row.farthest_km == pytest.approx(near[-1][0], abs=1e-6)
        assert row.median_price == pytest.approx(statistics.median(p for _, _, p in near))
        assert row.price_ratio == pytest.approx(float(price) / row.median_price)


def test_few_and_unfit_listings(spark):
    """Too few listings are all compared; unbookable and unplaced ones are left out."""
    places = {1: (52.5, 13.4), 2: (52.5, 13.4), 3: (-52.0, -166.0), 4: (52.5, 13.4), 5: (52.5, 13.4),
              6: (52.5, float("nan")), 7: (52.5, float("inf"))}
    listings = [(i, "Shared room" if i == 5 else "Private room", Decimal(i * 10), i != 4) for i in range(1, 9)]
    got = compare(spark, listings, places)
    assert set(got) == {1, 2, 3, 5}
    assert [(got[i].comparables, got[i].median_price) for i in (1, 2, 3, 5)] == [(2, 25.0), (2, 20.0), (2, 15.0), (0, None)]
    assert got[5].farthest_km is None and got[5].price_ratio is None
    assert compare(spark, listings, {}) == {}
