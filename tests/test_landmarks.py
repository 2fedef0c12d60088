"""Landmark jobs against a measurement of every listing and every landmark."""

from __future__ import annotations

import math
import random

import pytest

from roomledger.plans.geo import landmark_listing_counts, nearest_landmark
from roomledger.sources.schemas import raw_schema


def distance_km(a, b):
    (lat1, lon1), (lat2, lon2) = ([math.radians(x) for x in p] for p in (a, b))
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * 3961 * math.asin(min(1.0, math.sqrt(h))) * 1.60934


def city(rng, count, lat=52.5, lon=13.4, width=0.2):
    return [(lat + rng.uniform(-width, width), lon + rng.uniform(-width, width)) for _ in range(count)]


@pytest.fixture(scope="module")
def places():
    """Listings and landmarks in a city, around the world, at a pole and at the date line."""
    rng = random.Random(5)
    far = [(0.0, 0.0001), (89.99, 10.0), (-89.99, 5.0), (10.0, 179.999), (-40.0, -75.0)]
    world = [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(100)]
    landmarks = city(rng, 2000) + [(89.99, -170.0), (10.0, -179.999)]
    landmarks += landmarks[:20]  # ties: the smaller id is nearest
    return city(rng, 300) + landmarks[:50] + far + world, landmarks


def tables(spark, listings, landmarks):
    return (spark.createDataFrame([(i, *p, None, None) for i, p in enumerate(listings)],
                                  raw_schema("listing_locations")),
            spark.createDataFrame([(i, f"place {i}", "park", *p) for i, p in enumerate(landmarks)],
                                  raw_schema("landmarks")))


def test_nearest_landmark_equals_measuring_all(spark, places):
    listings, landmarks = places
    got = {r.listing_id: r for r in nearest_landmark(*tables(spark, listings, landmarks)).collect()}
    assert len(got) == len(listings)
    for i, place in enumerate(listings):
        least, landmark = min((distance_km(place, p), k) for k, p in enumerate(landmarks))
        assert got[i].distance_km == pytest.approx(least, abs=1e-6)
        assert got[i].landmark_id == landmark and got[i].landmark_name == f"place {landmark}"


def test_counts_equal_measuring_all(spark, places):
    listings, landmarks = places
    reviews = spark.createDataFrame([(i,) for i in range(0, len(listings), 3)] * 2, "listing_id bigint")
    got = landmark_listing_counts(*tables(spark, listings, landmarks), reviews).collect()
    assert len(got) == len(landmarks)
    for r in got:
        near = {i: distance_km(p, landmarks[r.landmark_id]) for i, p in enumerate(listings)}
        within = [i for i, d in near.items() if d <= 3]
        assert (r.listings_1km, r.listings_3km, r.reviewed_listings_3km) == (
            sum(d <= 1 for d in near.values()), len(within), sum(i % 3 == 0 for i in within))


def test_no_landmarks(spark):
    located, none = tables(spark, [(52.5, 13.4)], [])
    assert nearest_landmark(located, none).collect() == []
