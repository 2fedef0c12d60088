"""Ordered and time-series checks: ranges, sequences, freshness, gaps, anomalies.

Checks that compare a row with its predecessor use a window ``lag`` when
they have a grouping key, and :func:`roomledger.operators.ordered.with_previous`
when they do not, so an ungrouped check never runs in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roomledger.operators.calendars import date_spine
from roomledger.operators.ordered import with_previous
from roomledger.operators.quality.rows import filtered

_UNITS = {"second", "minute", "hour", "day", "week", "month", "quarter", "year"}


def _shift(ts: Column, datepart: str, n) -> Column:
    if datepart not in _UNITS:
        raise ValueError(f"unsupported datepart {datepart!r}")
    amount = n if isinstance(n, Column) else F.lit(n)
    return F.timestamp_add(datepart.upper(), amount, ts)


def mutually_exclusive_ranges(df: DataFrame, lower_bound_column: str, upper_bound_column: str,
                              partition_by: Sequence[str] = (), gaps: str = "allowed",
                              zero_length_range_allowed: bool = False) -> DataFrame:
    """Ranges that are inverted, zero-length, have a NULL bound, or break the gap rule.

    Ranges are ordered by (lower, upper) within ``partition_by``; each
    range's upper bound is compared with the next lower bound: ``allowed``
    needs ``upper <= next``, ``not_allowed`` ``upper = next`` and
    ``required`` ``upper < next``.  The last range skips that rule.  Returns
    the offending rows with a ``violation`` label.
    """
    lo, hi = F.col(lower_bound_column), F.col(upper_bound_column)
    order = [lo.asc(), hi.asc()]
    nxt = "__next_lower"
    if partition_by:
        w = Window.partitionBy(*partition_by).orderBy(*order)
        with_next = df.withColumn(nxt, F.lead(lower_bound_column).over(w))
    else:
        reversed_order = [lo.desc(), hi.desc()]
        with_next = with_previous(df, reversed_order, [lower_bound_column], prefix="__next_") \
            .withColumnRenamed(f"__next_{lower_bound_column}", nxt)
    nx = F.col(nxt)
    gap_ok = {"allowed": hi <= nx, "not_allowed": hi == nx, "required": hi < nx}[gaps]
    violation = (F.when(lo.isNull() | hi.isNull(), "null_bound")
                 .when(lo > hi, "inverted")
                 .when((lo == hi) & F.lit(not zero_length_range_allowed), "zero_length")
                 .when(nx.isNotNull() & ~gap_ok, "gap_rule"))
    return with_next.withColumn("violation", violation).where(F.col("violation").isNotNull()) \
        .drop(nxt)


def recency(df: DataFrame, field: str, datepart: str, interval: int, as_of,
            ignore_time_component: bool = False, group_by: Sequence[str] = ()) -> DataFrame:
    """Groups whose latest ``field`` is older than ``as_of`` minus the interval.

    An empty table passes.
    """
    value = F.to_date(field).cast("timestamp") if ignore_time_component else F.col(field)
    now = F.lit(as_of).cast("timestamp")
    threshold = _shift(F.to_date(now).cast("timestamp") if ignore_time_component else now,
                       datepart, -interval)
    cols = [F.max(value).alias("most_recent")]
    latest = df.groupBy(*group_by).agg(*cols) if group_by else df.agg(*cols)
    return (latest.withColumn("threshold", threshold)
            .where(F.col("most_recent") < F.col("threshold")))


def sequential_values(df: DataFrame, column_name: str, interval: int = 1,
                      datepart: str | None = None, group_by: Sequence[str] = ()) -> DataFrame:
    """Rows whose value is not the previous value plus ``interval``.

    Numeric by default; with ``datepart`` the step is a calendar interval.
    """
    prev = f"previous_{column_name}"
    ordered = with_previous(df, [F.col(column_name).asc()], [column_name], partition_by=group_by)
    if datepart:
        expected = _shift(F.col(prev).cast("timestamp"), datepart, interval)
        actual = F.col(column_name).cast("timestamp")
    else:
        expected = F.col(prev) + F.lit(interval)
        actual = F.col(column_name)
    return ordered.where(F.col(prev).isNotNull() & (actual != expected))


def _monotonic(df, column_name, sort_column, strictly, row_condition, group_by, increasing):
    sort_column = sort_column or column_name
    base = filtered(df, row_condition)
    ordered = with_previous(base, [F.col(sort_column).asc()], list(dict.fromkeys([column_name, sort_column])),
                            partition_by=list(group_by or []))
    prev = F.col(f"previous_{column_name}")
    cur = F.col(column_name)
    if increasing:
        ok = (cur > prev) if strictly else (cur >= prev)
    else:
        ok = (cur < prev) if strictly else (cur <= prev)
    return ordered.where(cur.isNotNull() & prev.isNotNull() & ~ok)


def values_increasing(df, column_name, sort_column=None, strictly=True, row_condition=None,
                      group_by=None):
    """Rows not above their predecessor in ``sort_column`` order, with its ``previous_`` values; NULLs pass."""
    return _monotonic(df, column_name, sort_column, strictly, row_condition, group_by, True)


def values_decreasing(df, column_name, sort_column=None, strictly=True, row_condition=None,
                      group_by=None):
    """Rows not below their predecessor in ``sort_column`` order, with its ``previous_`` values; NULLs pass."""
    return _monotonic(df, column_name, sort_column, strictly, row_condition, group_by, False)


def within_n_stdevs(df: DataFrame, column_name: str, group_by: Sequence[str] | None = None,
                    sigma_threshold: float = 3.0) -> DataFrame:
    """Values (or per-group sums) whose absolute z-score exceeds the threshold.

    Without ``group_by`` every row is scored.  Mean and deviation come from
    one global aggregate joined back on a constant key.
    """
    if group_by:
        values = df.groupBy(*group_by).agg(F.sum(column_name).alias("value"))
    else:
        values = df.withColumn("value", F.col(column_name))
    stats = values.agg(F.avg("value").alias("mean"), F.stddev_samp("value").alias("sd"))
    scored = (values.withColumn("__one", F.lit(1))
              .join(F.broadcast(stats.withColumn("__one", F.lit(1))), "__one").drop("__one")
              .withColumn("z_score", F.try_divide(F.col("value") - F.col("mean"), F.col("sd"))))
    return scored.where(F.abs("z_score") > sigma_threshold)


def within_n_moving_stdevs(df: DataFrame, column_name: str, date_column_name: str,
                           as_of, group_by: Sequence[str] = (), period: str = "day",
                           lookback_periods: int = 1, trend_periods: int = 7,
                           test_periods: int = 14, sigma_threshold: float = 3.0,
                           sigma_threshold_upper: float | None = None,
                           sigma_threshold_lower: float | None = None,
                           take_diffs: bool = True, take_logs: bool = True) -> DataFrame:
    """Periods whose metric is anomalous against the previous ``trend_periods`` rows.

    The metric is the per-period sum, optionally logged (NULL or ln 0 count
    as 0) and differenced at ``lookback_periods``, where a missing earlier
    value counts as 0.  Scores in the last
    ``test_periods`` complete periods before ``as_of`` are reported when
    outside [-lower, upper] deviations; zero deviation passes.
    """
    upper = sigma_threshold_upper if sigma_threshold_upper is not None else sigma_threshold
    lower = sigma_threshold_lower if sigma_threshold_lower is not None else -sigma_threshold
    bucket = F.date_trunc(period, F.col(date_column_name)).alias("metric_period")
    series = df.groupBy(*group_by, bucket).agg(F.sum(column_name).alias("metric"))
    value = F.col("metric")
    if take_logs:
        value = F.coalesce(F.ln(F.when(value > 0, value)), F.lit(0.0))
    series = series.withColumn("metric_value", value.cast("double"))
    w = Window.partitionBy(*group_by).orderBy("metric_period")
    if take_diffs:
        series = series.withColumn(
            "metric_value", F.col("metric_value") - F.lag("metric_value", lookback_periods, 0.0).over(w))
    trend = w.rowsBetween(-trend_periods, -1)
    scored = (series.withColumn("previous_metric", F.lag("metric", lookback_periods).over(w))
              .withColumn("metric_mean", F.avg("metric_value").over(trend))
              .withColumn("metric_sd", F.stddev_samp("metric_value").over(trend))
              .withColumn("z_score", F.try_divide(F.col("metric_value") - F.col("metric_mean"),
                                                  F.col("metric_sd"))))
    end = F.date_trunc(period, F.lit(as_of).cast("timestamp"))
    start = _shift(end, period, -test_periods)
    recent = scored.where((F.col("metric_period") >= start) & (F.col("metric_period") < end))
    return recent.where((F.col("z_score") > upper) | (F.col("z_score") < lower))


def data_for_every_n_datepart(df: DataFrame, date_col: str, date_part: str = "day",
                              interval: int | None = None, row_condition=None,
                              test_start_date=None, test_end_date=None) -> DataFrame:
    """Periods (or n-period buckets) between the bounds that hold no rows.

    Bounds default to the data's first and last period; the end is excluded.
    Both the spine and the data are truncated to the period, so unaligned
    starts do not report every period.
    """
    base = filtered(df, row_condition)
    spark = df.sparkSession
    periods = base.select(F.date_trunc(date_part, F.col(date_col)).cast("date").alias("period")) \
        .where(F.col("period").isNotNull()).distinct()
    if test_start_date is None or test_end_date is None:
        bounds = periods.agg(F.min("period").alias("lo"), F.max("period").alias("hi")).first()
        if bounds["lo"] is None:
            return periods.limit(0)
        test_start_date = test_start_date or bounds["lo"]
        test_end_date = test_end_date or bounds["hi"]
    spine = date_spine(spark, date_part, test_start_date, test_end_date) \
        .select(F.col(f"date_{date_part}").alias("period"))
    if interval and interval > 1:
        first = spine.agg(F.min("period")).first()[0]
        idx = F.floor(F.datediff("period", F.lit(first)) / interval) if date_part == "day" else \
            F.floor(F.months_between("period", F.lit(first)) / interval)
        spine = spine.withColumn("bucket", idx)
        periods = periods.withColumn("bucket", idx)
        return spine.join(periods.select("bucket").distinct(), "bucket", "left_anti") \
            .groupBy("bucket").agg(F.min("period").alias("period"))
    return spine.join(periods, "period", "left_anti")


def recent_data(df: DataFrame, column_name: str, datepart: str, interval: int, as_of,
                row_condition=None) -> DataFrame:
    """One row if the latest non-future value is older than ``as_of`` minus the interval.

    An empty input fails.
    """
    now = F.lit(as_of).cast("timestamp")
    latest = (filtered(df, row_condition).where(F.col(column_name) <= now)
              .agg(F.max(column_name).alias("latest")))
    return latest.where(F.col("latest").isNull() | (F.col("latest") < _shift(now, datepart, -interval)))


def grouped_recent_data(df: DataFrame, group_by: Sequence[str], timestamp_column: str,
                        datepart: str, interval: int, as_of, row_condition=None) -> DataFrame:
    """Groups whose latest non-future value is too old (groups with no rows are not seen)."""
    now = F.lit(as_of).cast("timestamp")
    latest = (filtered(df, row_condition).where(F.col(timestamp_column) <= now)
              .groupBy(*group_by).agg(F.max(timestamp_column).alias("latest")))
    return latest.where(F.col("latest") < _shift(now, datepart, -interval))
