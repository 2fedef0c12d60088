"""Price profiling of staged listings and completeness of the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomledger.operators import profiling as P
from roomledger.plans.staging import staged_tables
from roomledger.session import table_location
from roomledger.sources.schemas import RAW_TABLES
from roomledger.sources.sinks import overwrite_table
from roomledger.sources.tables import read_raw

# Quantiles reported per room type: output column and quantile.
PRICE_QUANTILES = {"p25": 0.25, "median": 0.5, "p75": 0.75, "p95": 0.95}
# Histogram of prices: lower bound, upper bound and number of equal-width bins.
PRICE_BINS = (0, 500, 10)


def price_outliers(stg_listings: DataFrame) -> DataFrame:
    """Every staged listing with the price quartiles and an IQR outlier flag."""
    return P.detect_outliers(stg_listings.select("listing_id", "price"), "price") \
        .select("listing_id", "price", "q1", "q3", "is_outlier")


def price_quantiles(stg_listings: DataFrame) -> DataFrame:
    """Exact price quartiles, median and 95th percentile per room type."""
    return P.exact_quantiles(stg_listings, "price", PRICE_QUANTILES, ["room_type"])


def approx_price_quantiles(stg_listings: DataFrame, relative_error: float = 0.001) -> DataFrame:
    """Sketch-based price quantiles per room type, for inputs too large for exact ones."""
    return P.approx_quantiles(stg_listings, "price", PRICE_QUANTILES, ["room_type"], relative_error)


def price_histogram(stg_listings: DataFrame, bins=PRICE_BINS) -> DataFrame:
    """Listings per price bin with under- and overflow bins."""
    lo, hi, n = bins
    h = P.histogram(stg_listings, "price", lo, hi, n)
    return h.select(F.col("bucket").cast("bigint"), F.col("lower").cast("int"),
                    F.col("upper").cast("int"), F.col("rows").alias("listings"))


def _listings(spark, source_dir):
    return staged_tables(spark, source_dir)["stg_listings"]


def price_outliers_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return price_outliers(_listings(spark, source_dir))


def price_quantiles_by_room_type_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return price_quantiles(_listings(spark, source_dir))


def approx_price_quantiles_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_price_quantiles(_listings(spark, source_dir))


def price_histogram_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return price_histogram(_listings(spark, source_dir))


def raw_table_completeness_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Completeness of every column of the seven raw tables, written as a report."""
    tables = {t: read_raw(spark, source_dir, t) for t in RAW_TABLES}
    out, _ = overwrite_table(P.quality_report(tables),
                             table_location(spark, source_dir, "raw_table_completeness"))
    return out
