"""Profiling operators: completeness, outliers, quantiles and histograms."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def completeness(df: DataFrame, columns: Sequence[str] | None = None,
                 table_name: str | None = None) -> DataFrame:
    """Rows, non-NULL rows and completeness percentage for each column.

    One aggregate over the table computes every column's count; the result
    is unpivoted to one row per column.  The percentage is NULL for an
    empty table.
    """
    cols = list(columns or df.columns)
    aggs = [F.count(F.lit(1)).alias("__total")] + [F.count(F.col(f"`{c}`")).alias(f"__n{i}")
                                                   for i, c in enumerate(cols)]
    counted = df.agg(*aggs)
    stack = ", ".join(f"'{c}', __n{i}" for i, c in enumerate(cols))
    long = counted.selectExpr("__total as total_rows",
                              f"stack({len(cols)}, {stack}) as (column_name, non_null_rows)")
    pct = F.expr("CAST(ROUND(CAST(non_null_rows AS DECIMAL(20,0)) * 100 / NULLIF(total_rows, 0), 2) "
                 "AS DECIMAL(5,2))")
    out = long.select(F.lit(table_name).cast("string").alias("table_name"), "column_name",
                      F.col("total_rows").cast("bigint"), F.col("non_null_rows").cast("bigint"),
                      pct.alias("completeness_pct"))
    return out if table_name is not None else out.drop("table_name")


def quality_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Completeness of every column of every table, unioned."""
    parts = [completeness(df, table_name=name) for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def quartiles(df: DataFrame, column: str, group_by: Sequence[str] = ()) -> DataFrame:
    """Exact 0.25 and 0.75 quantiles (linear interpolation) as ``q1``, ``q3``."""
    value = F.col(column).cast("double")
    aggs = [F.percentile(value, 0.25).alias("q1"), F.percentile(value, 0.75).alias("q3")]
    return df.groupBy(*group_by).agg(*aggs) if group_by else df.agg(*aggs)


def detect_outliers(df: DataFrame, column: str, factor: float = 1.5) -> DataFrame:
    """All rows with ``q1``, ``q3`` and ``is_outlier`` (strictly beyond factor x IQR).

    The quartiles are one aggregate row, joined back on a constant key.
    NULL values are never outliers.
    """
    q = quartiles(df, column).withColumn("__one", F.lit(1))
    joined = df.withColumn("__one", F.lit(1)).join(F.broadcast(q), "__one").drop("__one")
    iqr = F.col("q3") - F.col("q1")
    v = F.col(column).cast("double")
    outlier = (v < F.col("q1") - factor * iqr) | (v > F.col("q3") + factor * iqr)
    return joined.withColumn("is_outlier", F.coalesce(outlier, F.lit(False)))


def exact_quantiles(df: DataFrame, column: str, quantiles: Mapping[str, float],
                    group_by: Sequence[str] = ()) -> DataFrame:
    """Exact quantiles by linear interpolation between closest ranks, per group.

    Exact quantiles need every value of a group; for very large groups use
    :func:`approx_quantiles`.
    """
    value = F.col(column).cast("double")
    aggs = [F.count(value).alias("n")] + [F.percentile(value, q).alias(name)
                                          for name, q in quantiles.items()]
    base = df.where(F.col(column).isNotNull())
    return base.groupBy(*group_by).agg(*aggs) if group_by else base.agg(*aggs)


def approx_quantiles(df: DataFrame, column: str, quantiles: Mapping[str, float],
                     group_by: Sequence[str] = (), relative_error: float = 0.001) -> DataFrame:
    """Quantiles from a mergeable sketch: values that occur in the data.

    ``percentile_approx`` keeps a bounded summary per group and merges the
    partial summaries, so a large group needs no single task to hold its
    values.  The rank error is at most ``relative_error`` times the count.
    """
    accuracy = max(int(round(1.0 / relative_error)), 1)
    aggs = [F.count(F.col(column)).alias("n")]
    aggs += [F.percentile_approx(F.col(column), q, accuracy).alias(name) for name, q in quantiles.items()]
    base = df.where(F.col(column).isNotNull())
    return base.groupBy(*group_by).agg(*aggs) if group_by else base.agg(*aggs)


def histogram(df: DataFrame, column: str, min_value: float, max_value: float,
              num_buckets: int) -> DataFrame:
    """Counts per equal-width bin; bin 0 is below ``min_value``, ``n + 1`` at or above max."""
    bucket = F.width_bucket(F.col(column), F.lit(min_value), F.lit(max_value), F.lit(num_buckets))
    width = (max_value - min_value) / num_buckets
    counts = (df.where(F.col(column).isNotNull()).groupBy(bucket.alias("bucket"))
              .agg(F.count(F.lit(1)).alias("rows")))
    inner = (F.col("bucket") >= 1) & (F.col("bucket") <= num_buckets)
    lower = F.when(inner, F.lit(min_value) + (F.col("bucket") - 1) * F.lit(width))
    return counts.select("bucket", lower.alias("lower"), (lower + F.lit(width)).alias("upper"), "rows")
