"""Listing positions against landmarks: nearest landmark and proximity counts.

Points are placed on the unit sphere and dealt into cubes.  Two points closer
than a cube's edge lie in the same or in neighbouring cubes, at the poles and
the date line as well, so both questions are joins on equal cubes: landmarks
stand in their own cube and the 26 around it, listings in one.  Neither table
has to be small, and a listing is only measured against landmarks around it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roomledger.functions.geo import EARTH_RADIUS_MILES, KM_PER_MILE, haversine_distance
from roomledger.operators.dedup import deduplicate
from roomledger.plans.staging import staged_tables
from roomledger.sources.tables import read_raw

# Proximity radii in kilometres.
RADII_KM = (1, 3)
#: Sizes of cubes for the nearest landmark, each four times the one before.  Edges go from about
#: 50 metres to twice the earth's radius, where all cubes are neighbours.
RINGS = 10


def current_positions(locations: DataFrame) -> DataFrame:
    """Each listing's current position: open-ended, valid coordinates, latest start."""
    lat, lon = F.col("latitude"), F.col("longitude")
    valid = (F.col("valid_to").isNull() & lat.isNotNull() & lon.isNotNull()
             & ~((lat == 0) & (lon == 0)) & lat.between(-90, 90))
    return deduplicate(locations.where(valid), ["listing_id"],
                       [F.col("valid_from").desc_nulls_last(), lat.desc(), lon.desc()]) \
        .select("listing_id", "latitude", "longitude")


def cube_of(edge: Column, shift: tuple[int, int, int] = (0, 0, 0)) -> Column:
    """The cube with this edge (in earth radii) that a row's coordinates fall in."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    places = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    return F.struct(*[(F.floor(place / edge) + by).alias(axis)
                      for (axis, place), by in zip(places.items(), shift)])


def cubes_around(edge: Column) -> Column:
    """A row's own cube and the 26 next to it."""
    steps = (-1, 0, 1)
    return F.array(*[cube_of(edge, (x, y, z)) for x in steps for y in steps for z in steps])


def _ring_edge(ring: Column) -> Column:
    return F.lit(2.0) * F.pow(F.lit(4.0), ring - (RINGS - 1))


def _sites(landmarks: DataFrame) -> DataFrame:
    """Landmarks that have a position, once each."""
    return landmarks.where("latitude is not null and longitude is not null").dropDuplicates(["landmark_id"])


def _distance_km() -> Column:
    return haversine_distance("latitude", "longitude", "site_latitude", "site_longitude", unit="km")


def nearest_landmark(locations: DataFrame, landmarks: DataFrame) -> DataFrame:
    """Each listing's current position and its nearest landmark (ties: smaller id).

    The smallest ring with a landmark in or next to the listing's cube bounds
    the distance by 2 * sqrt(3) edges.  The next ring's edge is longer than
    that, so its neighbouring cubes hold the nearest landmark.  Without
    landmarks there are no rows.
    """
    def rings(last: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(last))).alias("ring")

    around = (_sites(landmarks).select("*", rings(RINGS))
              .select("ring", F.explode(cubes_around(_ring_edge(F.col("ring")))).alias("cube"), "landmark_id",
                      F.col("name").alias("landmark_name"), F.col("latitude").alias("site_latitude"),
                      F.col("longitude").alias("site_longitude")))
    listing = ["listing_id", "latitude", "longitude"]
    first = (current_positions(locations).select(*listing, rings(RINGS - 1))
             .withColumn("cube", cube_of(_ring_edge(F.col("ring"))))
             .join(around.select("ring", "cube").distinct(), ["ring", "cube"], "left_semi")
             .groupBy(*listing).agg((F.min("ring") + 1).alias("ring")))
    candidates = first.withColumn("cube", cube_of(_ring_edge(F.col("ring")))).join(around, ["ring", "cube"])
    return (candidates.groupBy(*listing)
            .agg(F.min(F.struct(_distance_km().alias("distance_km"), "landmark_id", "landmark_name")).alias("b"))
            .select(*listing, "b.landmark_id", "b.landmark_name", "b.distance_km"))


def landmark_listing_counts(locations: DataFrame, landmarks: DataFrame,
                            stg_reviews: DataFrame, radii=RADII_KM) -> DataFrame:
    """Listings and reviewed listings within each radius of every landmark."""
    near, far = radii
    # A little longer than the radius, so that rounding can't move a point too many cubes away.
    edge = F.lit(far / (EARTH_RADIUS_MILES * KM_PER_MILE) * 1.001)
    around = _sites(landmarks).select(
        "landmark_id", F.col("latitude").alias("site_latitude"), F.col("longitude").alias("site_longitude"),
        F.explode(cubes_around(edge)).alias("cube"))
    reviewed = stg_reviews.select("listing_id").distinct().withColumn("reviewed", F.lit(True))
    close = (current_positions(locations).join(reviewed, "listing_id", "left")
             .withColumn("cube", cube_of(edge)).join(around, "cube")
             .withColumn("distance_km", _distance_km()).where(F.col("distance_km") <= far))
    # A listing has one position and a landmark one site, so every pair occurs once.
    counts = close.groupBy("landmark_id").agg(
        F.count_if(F.col("distance_km") <= near).alias("listings_1km"),
        F.count(F.lit(1)).alias("listings_3km"),
        F.count("reviewed").alias("reviewed_listings_3km"))
    return (landmarks.select("landmark_id", "name").join(counts, "landmark_id", "left")
            .fillna(0, ["listings_1km", "listings_3km", "reviewed_listings_3km"])
            .select("landmark_id", "name", "listings_1km", "listings_3km", "reviewed_listings_3km"))


def nearest_landmark_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return nearest_landmark(read_raw(spark, source_dir, "listing_locations"),
                            read_raw(spark, source_dir, "landmarks"))


def landmark_listing_counts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return landmark_listing_counts(read_raw(spark, source_dir, "listing_locations"),
                                   read_raw(spark, source_dir, "landmarks"),
                                   staged_tables(spark, source_dir)["stg_reviews"])
