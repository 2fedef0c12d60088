"""Aggregate checks: statistics of a column, per group or over the table.

Every statistic is a single aggregate with partial (map-side) aggregation,
except exact quantiles, which must see every value of a group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roomledger.operators.ordered import global_rank
from roomledger.operators.quality.rows import expect_between, expect_expression, filtered


def _stat(df, stat: Column, min_value, max_value, group_by, row_condition, strictly):
    return expect_between(df, stat, min_value, max_value, group_by, row_condition, strictly,
                          aggregate=True)


def distinct_count_equal(df, column, value, group_by=None, row_condition=None):
    stat = F.count_distinct(column)
    if group_by:
        return expect_expression(df, stat, f"= {value}", group_by, row_condition)
    return _global(df, stat, f"= {value}", row_condition)


def _global(df, stat: Column, test_condition: str, row_condition) -> DataFrame:
    scored = filtered(df, row_condition).agg(stat.alias("expression"))
    return scored.where(~F.expr(f"expression {test_condition}"))


def distinct_count_greater_than(df, column, value, group_by=None, row_condition=None):
    stat = F.count_distinct(column)
    if group_by:
        return expect_expression(df, stat, f"> {value}", group_by, row_condition)
    return _global(df, stat, f"> {value}", row_condition)


def distinct_count_less_than(df, column, value, group_by=None, row_condition=None):
    stat = F.count_distinct(column)
    if group_by:
        return expect_expression(df, stat, f"< {value}", group_by, row_condition)
    return _global(df, stat, f"< {value}", row_condition)


def distinct_values_in_set(df: DataFrame, column: str, value_set: Sequence,
                           row_condition=None) -> DataFrame:
    """Distinct values outside the set, NULL included."""
    c = F.col(column)
    return (filtered(df, row_condition).select(column).distinct()
            .where(~F.coalesce(c.isin(list(value_set)), F.lit(False))))


def _set_frame(df: DataFrame, column: str, value_set: Sequence) -> DataFrame:
    dtype = df.schema[column].dataType
    spark = df.sparkSession
    rows = [(v,) for v in value_set]
    return spark.createDataFrame(rows, f"`{column}` {dtype.simpleString()}")


def distinct_values_contain_set(df: DataFrame, column: str, value_set: Sequence,
                                row_condition=None) -> DataFrame:
    """Members of the set that never occur in the column."""
    present = filtered(df, row_condition).select(column).distinct()
    return _set_frame(df, column, value_set).join(present, column, "left_anti")


def distinct_values_equal_set(df: DataFrame, column: str, value_set: Sequence,
                              row_condition=None) -> DataFrame:
    """Values present on one side only (``side`` is ``column`` or ``set``); NULL included."""
    present = filtered(df, row_condition).select(column).distinct()
    wanted = _set_frame(df, column, value_set)
    extra = present.join(wanted, present[column].eqNullSafe(wanted[column]), "left_anti") \
        .withColumn("side", F.lit("column"))
    missing = wanted.join(present, wanted[column].eqNullSafe(present[column]), "left_anti") \
        .withColumn("side", F.lit("set"))
    return extra.unionByName(missing)


def max_between(df, column, min_value=None, max_value=None, group_by=None, row_condition=None,
                strictly=False):
    return _stat(df, F.max(column), min_value, max_value, group_by, row_condition, strictly)


def min_between(df, column, min_value=None, max_value=None, group_by=None, row_condition=None,
                strictly=False):
    return _stat(df, F.min(column), min_value, max_value, group_by, row_condition, strictly)


def mean_between(df, column, min_value=None, max_value=None, group_by=None, row_condition=None,
                 strictly=False):
    return _stat(df, F.avg(column), min_value, max_value, group_by, row_condition, strictly)


def median_between(df, column, min_value=None, max_value=None, group_by=None, row_condition=None,
                   strictly=False):
    return _stat(df, F.median(column), min_value, max_value, group_by, row_condition, strictly)


def quantile_between(df, column, quantile, min_value=None, max_value=None, group_by=None,
                     row_condition=None, strictly=False):
    return _stat(df, F.percentile(F.col(column), quantile), min_value, max_value, group_by,
                 row_condition, strictly)


def stdev_between(df, column, min_value=None, max_value=None, group_by=None, row_condition=None,
                  strictly=False):
    return _stat(df, F.stddev_samp(column), min_value, max_value, group_by, row_condition, strictly)


def sum_between(df, column, min_value=None, max_value=None, group_by=None, row_condition=None,
                strictly=False):
    return _stat(df, F.sum(column), min_value, max_value, group_by, row_condition, strictly)


def unique_value_count_between(df, column, min_value=None, max_value=None, group_by=None,
                               row_condition=None, strictly=False):
    return _stat(df, F.count_distinct(column), min_value, max_value, group_by, row_condition,
                 strictly)


def proportion_unique_between(df, column, min_value=None, max_value=None, group_by=None,
                              row_condition=None, strictly=False):
    """Distinct values divided by non-NULL values, out of bounds."""
    stat = F.try_divide(F.count_distinct(column), F.count(column))
    return _stat(df, stat, min_value, max_value, group_by, row_condition, strictly)


def most_common_value_in_set(df: DataFrame, column: str, value_set: Sequence, top_n: int,
                             row_condition=None) -> DataFrame:
    """The value ranked exactly ``top_n`` by frequency, if it is outside the set.

    Ties in frequency are broken by the value, ascending.  Returns the value,
    its row count as ``rows`` and ``rank``.
    """
    counts = filtered(df, row_condition).groupBy(column).agg(F.count(F.lit(1)).alias("rows"))
    order = [F.col("rows").desc(), F.col(column).asc_nulls_last()]
    # A distributed top-k keeps ``top_n`` rows; only those are ranked.
    top = counts.orderBy(*order).limit(top_n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.where((F.col("rank") == top_n)
                        & ~F.coalesce(F.col(column).isin(list(value_set)), F.lit(False)))


def column_value_counts(df: DataFrame, column: str, max_records: int | None = None,
                        where: str | Column | None = None) -> DataFrame:
    """Distinct values with their row counts, most frequent first (ties by value).

    ``max_records`` keeps only the top k, as a top-k report.
    """
    counts = filtered(df, where).groupBy(column).agg(F.count(F.lit(1)).alias("rows"))
    order = [F.col("rows").desc(), F.col(column).asc_nulls_last()]
    if max_records:
        counts = counts.orderBy(*order).limit(max_records)
    return global_rank(counts, order, "rank")


# --- project-level aggregate checks ----------------------------------------

def null_counts(df: DataFrame, columns: Sequence[str], only_failing: bool = True) -> DataFrame:
    """One row of ``<column>_null_count`` values, kept only if any is positive."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"{c}_null_count") for c in columns])
    if not only_failing:
        return counts
    any_positive = None
    for c in columns:
        cond = F.col(f"{c}_null_count") > 0
        any_positive = cond if any_positive is None else (any_positive | cond)
    return counts.where(any_positive)


def at_least_one(df: DataFrame, column: str, group_by: Sequence[str] = ()) -> DataFrame:
    """Groups (or the table) in which the column has no non-NULL value."""
    cols = [F.count(column).alias("n_values")]
    counted = df.groupBy(*group_by).agg(*cols) if group_by else df.agg(*cols)
    return counted.where(F.col("n_values") == 0)


def not_constant(df: DataFrame, column: str, group_by: Sequence[str] = ()) -> DataFrame:
    """Groups with exactly one distinct non-NULL value (all-NULL passes)."""
    cols = [F.count_distinct(column).alias("distinct_values")]
    counted = df.groupBy(*group_by).agg(*cols) if group_by else df.agg(*cols)
    return counted.where(F.col("distinct_values") == 1)


def not_null_proportion(df: DataFrame, column: str, at_least: float, at_most: float = 1.0,
                        group_by: Sequence[str] = ()) -> DataFrame:
    """Groups whose share of non-NULL values is outside [at_least, at_most]."""
    share = F.try_divide(F.count(column), F.count(F.lit(1))).alias("not_null_proportion")
    counted = df.groupBy(*group_by).agg(share) if group_by else df.agg(share)
    p = F.col("not_null_proportion")
    return counted.where((p < at_least) | (p > at_most))
