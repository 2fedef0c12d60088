"""Before a release: whether the build may go live, and what it changes in the listings."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roomledger.operators.quality.gate import GateCheck, run_gate
from roomledger.plans.settings import DEFAULT_SETTINGS, UTC, RunSettings
from roomledger.plans.staging import stage_listings, staged_tables
from roomledger.session import table_location
from roomledger.sources.sinks import overwrite_table
from roomledger.sources.tables import read_raw

#: Price above which a bookable listing is implausible, and days of reviews that a release is judged by.
MAX_PRICE, RECENT_DAYS = 50_000, 30
#: When the last release was built, and the listing columns compared with it.
LAST_RELEASE = dt.datetime(2025, 11, 1, tzinfo=UTC)
COMPARED = ["listing_url", "listing_name", "room_type", "host_id", "price", "minimum_nights", "is_bookable"]


def _unknown(column: str, parent: DataFrame, key: str):
    """Different values of ``column`` that ``parent`` doesn't have."""
    return lambda rows: rows.select(column).where(F.col(column).isNotNull()).distinct().join(
        parent.select(F.col(key).alias(column)), column, "left_anti")


def _repeated(columns: Sequence[str]):
    """Rows beyond the first of each combination, NULLs equal."""
    def find(rows: DataFrame) -> DataFrame:
        place = F.row_number().over(Window.partitionBy(*columns).orderBy(*columns))
        return rows.select(*columns, place.alias("occurrence")).where("occurrence > 1")
    return find


def release_checks(staged: dict[str, DataFrame], settings: RunSettings = DEFAULT_SETTINGS) -> list[GateCheck]:
    """The checks that a new build of the staged tables must pass."""
    last = settings.as_of_date
    bookable = staged["stg_listings"].where("is_bookable")
    recent = staged["stg_reviews"].where(
        F.col("review_date").between(F.lit(last - dt.timedelta(days=RECENT_DAYS)), F.lit(last)))
    return [
        GateCheck("price_range", bookable, lambda rows: rows.where(F.col("price") > MAX_PRICE)),
        GateCheck("known_owner", bookable, _unknown("host_id", staged["stg_hosts"], "host_id"), 0, 100),
        GateCheck("known_listing", recent, _unknown("listing_id", staged["stg_listings"], "listing_id"), 0, 100),
        GateCheck("repeated_review", recent, _repeated(["listing_id", "review_date", "reviewer_name"]), 10, 1000),
    ]


def table_changes(old: DataFrame, new: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Added and removed keys, and every changed value as text: ``key, change, column_name, old_value, new_value``.

    ``key`` is unique in both tables.  NULLs equal each other and differ from any value.
    """
    sides = [t.select(key, F.struct(*[F.col(c).cast("string").alias(c) for c in columns]).alias(side))
             for t, side in ((old, "old"), (new, "new"))]
    none = F.lit(None).cast("string")
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed")
    differing = F.filter(F.array(*[F.struct(
        F.lit("changed").alias("change"), F.lit(c).alias("column_name"), F.col("old")[c].alias("old_value"),
        F.col("new")[c].alias("new_value")) for c in columns]), lambda x: ~x.old_value.eqNullSafe(x.new_value))
    whole = F.array(F.struct(change.alias("change"), none.alias("column_name"), none.alias("old_value"),
                             none.alias("new_value")))
    return (sides[0].join(sides[1], key, "full")
            .select(key, F.explode(F.when(change.isNotNull(), whole).otherwise(differing)).alias("c")).select(key, "c.*"))


def listing_changes(raw_listings: DataFrame, since: dt.datetime = LAST_RELEASE) -> DataFrame:
    """What versions dated ``since`` the last release, or later, changed in the staged listings."""
    dated = F.coalesce("updated_at", "created_at")
    before = raw_listings.where(dated.isNull() | (dated < F.lit(since)))
    return table_changes(stage_listings(before), stage_listings(raw_listings), "listing_id", COMPARED)


def release_gate_report_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the release checks, keep their failing records and write the report."""
    target = table_location(spark, source_dir, "release_gate")
    report = run_gate(release_checks(staged_tables(spark, source_dir)), f"{target}/failures")
    table = spark.createDataFrame(report, "check_name string, rows_checked bigint, failures bigint, status string")
    return overwrite_table(table, f"{target}/report")[0]


def listing_release_diff_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return listing_changes(read_raw(spark, source_dir, "raw_listings"))
