"""Keeping the first rows per key under an ordering."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_rows(df: DataFrame, partition_by: Sequence[str | Column], order_by: Sequence[Column],
               most: int) -> DataFrame:
    """The first ``most`` rows per ``partition_by`` key under ``order_by``.

    NULL keys compare equal to each other.  The filter on ``row_number()``
    lets Spark insert a partial window-group limit before the shuffle, so a
    key repeated on a large share of the rows is cut down to ``most`` rows per
    map task before it is exchanged.  Give an ordering that leaves no ties if
    the survivors must be reproducible.
    """
    window = Window.partitionBy(*partition_by).orderBy(*order_by)
    rank_col = "__row_rank"
    return (df.withColumn(rank_col, F.row_number().over(window))
              .where(F.col(rank_col) <= most)
              .drop(rank_col))


def deduplicate(df: DataFrame, partition_by: Sequence[str | Column],
                order_by: Sequence[Column]) -> DataFrame:
    """First row per ``partition_by`` key under ``order_by`` (see :func:`first_rows`)."""
    return first_rows(df, partition_by, order_by, 1)


def latest_version(df: DataFrame, key: str, order_columns: Sequence[str]) -> DataFrame:
    """Latest version per ``key``: every ordering column descending, NULLs last."""
    return deduplicate(df, [key], [F.col(c).desc_nulls_last() for c in order_columns])
