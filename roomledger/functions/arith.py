"""NULL-safe arithmetic across columns and equal-width binning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_add(columns: Sequence[Column | str]) -> Column:
    """Sum of the columns with NULL read as 0."""
    if not columns:
        raise ValueError("safe_add needs at least one column")
    total = None
    for c in columns:
        term = F.coalesce(_col(c), F.lit(0))
        total = term if total is None else total + term
    return total


def safe_subtract(columns: Sequence[Column | str]) -> Column:
    """First column minus all the others, with NULL read as 0."""
    if len(columns) < 2:
        raise ValueError("safe_subtract needs at least two columns")
    result = F.coalesce(_col(columns[0]), F.lit(0))
    for c in columns[1:]:
        result = result - F.coalesce(_col(c), F.lit(0))
    return result


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Quotient, or NULL when the divisor is 0 or NULL."""
    return F.try_divide(_col(numerator), _col(denominator))


def width_bucket(value: Column | str, min_value: float, max_value: float,
                 num_buckets: int) -> Column:
    """Equal-width bin over [min, max): 0 below, ``num_buckets + 1`` at or above max."""
    return F.width_bucket(_col(value), F.lit(min_value), F.lit(max_value), F.lit(num_buckets))
