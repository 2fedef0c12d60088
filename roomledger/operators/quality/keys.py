"""Key checks: orphans, uniqueness of combinations and matching cardinalities."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomledger.operators.quality.rows import filtered


def referential_integrity(df: DataFrame, column: str, parent: DataFrame, field: str,
                          message: str | None = None) -> DataFrame:
    """Distinct non-NULL orphan keys as ``child_key`` with an ``error_message``."""
    keys = parent.select(F.col(field).alias("__parent_key")).where(F.col("__parent_key").isNotNull())
    orphans = (df.select(F.col(column).alias("child_key")).where(F.col("child_key").isNotNull())
               .distinct()
               .join(keys, F.col("child_key") == F.col("__parent_key"), "left_anti"))
    text = message or f"Referential integrity violation: {column} not found in {field}"
    return orphans.withColumn("error_message", F.lit(text))


def relationships_where(df: DataFrame, column: str, parent: DataFrame, field: str,
                        from_condition: str | Column = "1=1",
                        to_condition: str | Column = "1=1") -> DataFrame:
    """Non-NULL orphans after filtering the child and the parent side."""
    child = filtered(df, from_condition).where(F.col(column).isNotNull())
    keys = (filtered(parent, to_condition).select(F.col(field).alias("__parent_key"))
            .where(F.col("__parent_key").isNotNull()))
    return child.join(keys, F.col(column) == F.col("__parent_key"), "left_anti")


def unique_combination_of_columns(df: DataFrame, combination_of_columns: Sequence[str]) -> DataFrame:
    """Repeated tuples (NULLs equal) with ``n_records``."""
    return (df.groupBy(*combination_of_columns).agg(F.count(F.lit(1)).alias("n_records"))
            .where(F.col("n_records") > 1))


def cardinality_equality(df: DataFrame, column: str, other: DataFrame, field: str) -> DataFrame:
    """(value, count) pairs found in only one table, tagged by ``side``.

    NULL values are not counted.  Both sides aggregate before the comparison,
    so only one row per distinct value is shuffled.
    """
    left = (df.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value"))
            .agg(F.count(F.lit(1)).alias("rows")))
    right = (other.where(F.col(field).isNotNull()).groupBy(F.col(field).alias("value"))
             .agg(F.count(F.lit(1)).alias("rows")))
    only_left = left.join(right, ["value", "rows"], "left_anti").withColumn("side", F.lit("model"))
    only_right = right.join(left, ["value", "rows"], "left_anti").withColumn("side", F.lit("compare"))
    return only_left.unionByName(only_right)
