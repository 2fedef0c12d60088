"""Reconciliation of two tables: row counts, set equality and aggregates.

Grouped comparisons aggregate each side first and then full-join the small
per-group results on NULL-safe keys, so a group missing on one side counts
as 0 instead of disappearing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomledger.operators.quality.rows import filtered


def _expr(e: Column | str) -> Column:
    return F.expr(e) if isinstance(e, str) else e


def _grouped(df: DataFrame, value: Column, group_by: Sequence[str], name: str) -> DataFrame:
    cols = [value.alias(name)]
    return df.groupBy(*group_by).agg(*cols) if group_by else df.agg(*cols)


def _full_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    if not keys:
        # Both sides are single aggregate rows: join them on a constant key.
        return (left.withColumn("__one", F.lit(1))
                .join(right.withColumn("__one", F.lit(1)), "__one", "full").drop("__one"))
    l = left.select(*[F.col(k).alias(f"__l_{k}") for k in keys], *[c for c in left.columns if c not in keys])
    r = right.select(*[F.col(k).alias(f"__r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        eq = F.col(f"__l_{k}").eqNullSafe(F.col(f"__r_{k}"))
        cond = eq if cond is None else (cond & eq)
    joined = l.join(r, cond, "full")
    return joined.select(*[F.coalesce(f"__l_{k}", f"__r_{k}").alias(k) for k in keys],
                         *[c for c in joined.columns if not c.startswith(("__l_", "__r_"))])


def equal_rowcount(df: DataFrame, other: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Groups whose row counts differ, with both counts and ``difference``.

    A group missing on one side counts 0 there.
    """
    a = _grouped(df, F.count(F.lit(1)), group_by, "model_rows")
    b = _grouped(other, F.count(F.lit(1)), group_by, "compare_rows")
    joined = _full_join(a, b, list(group_by)).fillna(0, ["model_rows", "compare_rows"])
    return (joined.withColumn("difference", F.abs(F.col("model_rows") - F.col("compare_rows")))
            .where(F.col("difference") != 0))


def fewer_rows_than(df: DataFrame, other: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Groups where ``df`` is not strictly smaller; ``failures`` is the excess (1 if equal)."""
    a = _grouped(df, F.count(F.lit(1)), group_by, "model_rows")
    b = _grouped(other, F.count(F.lit(1)), group_by, "compare_rows")
    joined = _full_join(a, b, list(group_by)).fillna(0, ["model_rows", "compare_rows"])
    excess = F.col("model_rows") - F.col("compare_rows")
    return (joined.withColumn("failures", F.when(excess >= 0, excess + 1).otherwise(0))
            .where(F.col("failures") > 0))


def equality(df: DataFrame, other: DataFrame, compare_columns: Sequence[str] | None = None,
             keep_duplicates: bool = False) -> DataFrame:
    """Rows found on only one side, tagged ``a_minus_b`` or ``b_minus_a``.

    Set semantics by default (NULLs equal, repeats ignored); with
    ``keep_duplicates`` each surplus occurrence is reported.
    """
    cols = list(compare_columns or df.columns)
    a, b = df.select(*cols), other.select(*cols)
    if keep_duplicates:
        a_minus_b, b_minus_a = a.exceptAll(b), b.exceptAll(a)
    else:
        a_minus_b, b_minus_a = a.subtract(b), b.subtract(a)
    return (a_minus_b.withColumn("which", F.lit("a_minus_b"))
            .unionByName(b_minus_a.withColumn("which", F.lit("b_minus_a"))))


def equal_expression(df: DataFrame, expression: str | Column, compare_model: DataFrame | None = None,
                     compare_expression: str | Column | None = None,
                     group_by: Sequence[str] | None = None, compare_group_by: Sequence[str] | None = None,
                     row_condition=None, compare_row_condition=None,
                     tolerance: float = 0.0, tolerance_percent: float | None = None) -> DataFrame:
    """Groups whose aggregate ``expression`` differs from the compare side's.

    Missing sides count as 0.  A group fails when the absolute difference
    exceeds ``tolerance``, or ``tolerance_percent`` times the absolute left
    value when that is given.
    """
    compare_model = compare_model if compare_model is not None else df
    compare_expression = compare_expression if compare_expression is not None else expression
    group_by = list(group_by or [])
    compare_group_by = list(compare_group_by or group_by)
    a = _grouped(filtered(df, row_condition), _expr(expression), group_by, "expression")
    b = filtered(compare_model, compare_row_condition)
    b = _grouped(b, _expr(compare_expression), compare_group_by, "compare_expression")
    if compare_group_by != group_by:
        b = b.select(*[F.col(c).alias(g) for c, g in zip(compare_group_by, group_by)],
                     "compare_expression")
    joined = _full_join(a, b, group_by).fillna(0, ["expression", "compare_expression"])
    diff = F.abs(F.col("expression") - F.col("compare_expression"))
    if tolerance_percent is not None:
        allowed = F.abs(F.col("expression")) * F.lit(tolerance_percent)
    else:
        allowed = F.lit(tolerance)
    return joined.where(diff > allowed)


def table_aggregation_equal(df, expression, compare_model, compare_expression=None, group_by=None,
                            compare_group_by=None, row_condition=None, compare_row_condition=None,
                            tolerance=0.0, tolerance_percent=None):
    return equal_expression(df, expression, compare_model, compare_expression, group_by,
                            compare_group_by, row_condition, compare_row_condition, tolerance,
                            tolerance_percent)


def row_count_between(df, min_value=None, max_value=None, group_by=None, row_condition=None,
                      strictly=False):
    from roomledger.operators.quality.rows import expect_between
    return expect_between(df, F.count(F.lit(1)), min_value, max_value, group_by, row_condition,
                          strictly, aggregate=True)


def row_count_equal(df, value, group_by=None, row_condition=None):
    base = filtered(df, row_condition)
    counted = _grouped(base, F.count(F.lit(1)), list(group_by or []), "expression")
    return counted.where(F.col("expression") != value)


def row_count_equal_other_table(df, compare_model, group_by=None, compare_group_by=None, factor=1,
                                row_condition=None, compare_row_condition=None):
    """Groups whose row count differs from the other's count times ``factor``."""
    return equal_expression(df, F.count(F.lit(1)), compare_model, F.count(F.lit(1)) * factor,
                            group_by, compare_group_by, row_condition, compare_row_condition)


def row_count_equal_other_table_times_factor(df, compare_model, factor, group_by=None,
                                             compare_group_by=None, row_condition=None,
                                             compare_row_condition=None):
    return row_count_equal_other_table(df, compare_model, group_by, compare_group_by, factor,
                                       row_condition, compare_row_condition)


def distinct_count_equal_other_table(df, compare_model, column_name, compare_column_name,
                                     row_condition=None, compare_row_condition=None):
    return equal_expression(df, F.count_distinct(column_name), compare_model,
                            F.count_distinct(compare_column_name), None, None, row_condition,
                            compare_row_condition)
