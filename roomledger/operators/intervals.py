"""Unions of time ranges, and the gaps that they leave."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def merge_ranges(ranges: DataFrame, by: Sequence[str], start: str, end: str) -> DataFrame:
    """Overlapping and touching ranges of a group joined into one: ``by, start, end``.

    A range includes its start and excludes its end; a NULL end means that it
    never ends.  Ranges without a start, or that end before they cover
    anything, are ignored.
    """
    before = Window.partitionBy(*by).orderBy(start, end).rowsBetween(Window.unboundedPreceding, -1)
    so_far = Window.partitionBy(*by).orderBy(start, end).rowsBetween(Window.unboundedPreceding, 0)
    covering = ranges.select(*by, start, end).where(
        F.col(start).isNotNull() & (F.col(end).isNull() | (F.col(end) > F.col(start)))).distinct()
    endless = F.coalesce(F.bool_or(F.col(end).isNull()).over(before), F.lit(False))
    begins = ~endless & F.coalesce(F.col(start) > F.max(end).over(before), F.lit(True))
    return (covering.withColumn("__begins", begins.cast("int"))
            .withColumn("__stretch", F.sum("__begins").over(so_far))
            .groupBy(*by, "__stretch")
            .agg(F.min(start).alias(start), F.when(~F.bool_or(F.col(end).isNull()), F.max(end)).alias(end))
            .drop("__stretch"))


def range_gaps(ranges: DataFrame, by: Sequence[str], start: str, end: str) -> DataFrame:
    """Stretches between a group's ranges that none of them covers: ``by, gap_from, gap_to``.

    Ranges are first merged within the month they start in, so that a group
    with very many of them is spread over tasks, and only the merged ones meet.
    """
    monthly = ranges.withColumn("__month", F.date_trunc("month", start))
    merged = merge_ranges(merge_ranges(monthly, [*by, "__month"], start, end), by, start, end)
    return (merged.select(*by, F.lag(end).over(Window.partitionBy(*by).orderBy(start)).alias("gap_from"),
                          F.col(start).alias("gap_to"))
            .where("gap_from is not null"))
