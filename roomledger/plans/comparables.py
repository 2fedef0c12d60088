"""How a listing's price compares with the nearest listings of its room type.

Listings at one position share one search, of which the few smallest ids are
enough.  Positions are dealt into cubes of doubling size (see
``roomledger.plans.geo``).  The smallest cube that surely holds enough listings
bounds how far a search has to go, and the search then measures only listings in
cubes of about that size.  Few positions need a large cube, since a cube can
hold only few positions with sparse surroundings, so the work grows with the
rows and not with their square, in crowded and in empty areas alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roomledger.functions.geo import EARTH_RADIUS_MILES, KM_PER_MILE, haversine_distance
from roomledger.operators.dedup import first_rows
from roomledger.plans.geo import cube_of, cubes_around, current_positions
from roomledger.plans.staging import staged_tables
from roomledger.sources.sinks import materialize
from roomledger.sources.tables import read_raw

COMPARABLES = 20
#: Sizes of cubes, each twice the one before: edges from about 6 metres to twice the earth's
#: radius, where all cubes are neighbours.
SIZES = 22
#: Listings of a cube that are measured to bound a search, for each one that is wanted.
SAMPLES = 4
PLACE = ["room_type", "latitude", "longitude"]


def _edge(size: Column) -> Column:
    return F.lit(2.0) * F.pow(F.lit(2.0), size - (SIZES - 1))


def _distance_km() -> Column:
    return haversine_distance("latitude", "longitude", "site_latitude", "site_longitude", unit="km")


def _search_size(reach_km: Column) -> Column:
    """The smallest size whose cubes are at least as long as ``reach_km``; the largest if it is NULL."""
    # A little longer, so that rounding can't move a listing too many cubes away.
    reach = reach_km / (EARTH_RADIUS_MILES * KM_PER_MILE) * 1.001
    size = F.ceil(F.log2(F.greatest(reach, F.lit(1e-12)) / 2)) + (SIZES - 1)
    # greatest and least skip a NULL, so it has a branch of its own.
    return (F.when(reach_km.isNull(), F.lit(SIZES - 1))
            .otherwise(F.least(F.greatest(size, F.lit(0)), F.lit(SIZES - 1))).cast("int"))


def nearest_of_type(candidates: DataFrame, most: int) -> DataFrame:
    """The ``most`` listings nearest to each position and room type, those at the position included.

    One row per room type and position with ``nearest``, an array of
    ``(distance_km, listing_id, price)`` by distance and id.
    """
    sites = materialize(first_rows(candidates, PLACE, [F.col("listing_id")], most))
    places = sites.select(*PLACE).distinct()
    sizes = F.explode(F.sequence(F.lit(0), F.lit(SIZES - 1))).alias("size")
    dealt = (sites.select("*", sizes).withColumn("cube", cube_of(_edge(F.col("size"))))
             .withColumnsRenamed({"latitude": "site_latitude", "longitude": "site_longitude"}))

    # Any ``most`` listings bound the distance to the nearest ones.  Take them from the smallest cube with so many.
    cube = ["room_type", "size", "cube"]
    samples = materialize(first_rows(dealt, cube, [F.xxhash64("listing_id")], SAMPLES * most)
                          .groupBy(*cube).agg(F.collect_list(F.struct("site_latitude", "site_longitude")).alias("samples"))
                          .where(F.size("samples") >= most))
    smallest = (places.select("*", sizes).withColumn("cube", cube_of(_edge(F.col("size"))))
                .join(samples, cube, "left_semi").groupBy(*PLACE).agg(F.min("size").alias("size")))
    distances = F.transform("samples", lambda site: haversine_distance(
        "latitude", "longitude", site["site_latitude"], site["site_longitude"], unit="km"))
    reach = (smallest.withColumn("cube", cube_of(_edge(F.col("size")))).join(samples, cube)
             .select(*PLACE, F.sort_array(distances)[most - 1].alias("reach_km")))

    searches = (places.join(reach, PLACE, "left").withColumn("size", _search_size(F.col("reach_km")))
                .withColumn("cube", F.explode(cubes_around(_edge(F.col("size"))))))
    found = (searches.join(dealt, cube).withColumn("distance_km", _distance_km())
             .where(F.col("reach_km").isNull() | (F.col("distance_km") <= F.col("reach_km"))))
    return (first_rows(found, PLACE, [F.col("distance_km"), F.col("listing_id")], most).groupBy(*PLACE)
            .agg(F.sort_array(F.collect_list(F.struct("distance_km", "listing_id", "price"))).alias("nearest")))


def price_comparables(stg_listings: DataFrame, locations: DataFrame, most: int = COMPARABLES) -> DataFrame:
    """Each bookable listing's price against the median of the ``most`` nearest of its room type.

    Listings without a current position are left out.  Where a room type has
    fewer listings, all others are compared; a listing without any has 0
    ``comparables`` and NULL measures.
    """
    infinity = F.lit(float("inf"))
    positions = current_positions(locations).where(
        ~F.isnan("longitude") & (F.abs("longitude") < infinity))
    candidates = materialize(stg_listings.where("is_bookable").select("listing_id", "room_type", "price")
                     .join(positions, "listing_id"))
    # One more than wanted, since a listing is among those nearest to its own position.
    others = F.slice(F.filter("nearest", lambda x: x["listing_id"] != F.col("listing_id")), 1, most)
    prices = F.sort_array(F.transform("others", lambda x: x["price"].cast("double")))
    compared = (candidates.join(nearest_of_type(candidates, most + 1), PLACE)
                .withColumn("others", others).withColumn("prices", prices)
                .withColumn("comparables", F.size("others").cast("bigint")))
    middle = (F.get("prices", F.expr("cast((comparables - 1) div 2 as int)"))
              + F.get("prices", F.expr("cast(comparables div 2 as int)"))) / 2
    return (compared.withColumn("median_price", F.when(F.col("comparables") > 0, middle))
            .select("listing_id", "room_type", "price", "comparables",
                    F.try_element_at("others", F.lit(-1))["distance_km"].alias("farthest_km"), "median_price",
                    (F.col("price").cast("double") / F.col("median_price")).alias("price_ratio")))


def listing_price_comparables_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return price_comparables(staged_tables(spark, source_dir)["stg_listings"],
                             read_raw(spark, source_dir, "listing_locations"))
