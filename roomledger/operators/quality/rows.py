"""Row-level checks: each returns the offending rows (or values) as a DataFrame.

A check passes when its result is empty.  Unless a check says otherwise a
NULL predicate is not a violation.  ``row_condition`` (a SQL predicate or
``Column``) filters the model first.

Checks marked ``row_check`` also give their condition as ``check.broken(...)``,
with the same arguments but for the table, to count many checks in one pass.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomledger.sources.sinks import materialize

#: Most repeated hashes that are sent to every task.
FEW_HASHES = 200_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _expr(e: Column | str) -> Column:
    return F.expr(e) if isinstance(e, str) else e


def filtered(df: DataFrame, row_condition: Column | str | None) -> DataFrame:
    """Apply an optional ``row_condition`` before a check."""
    return df if row_condition is None else df.where(_expr(row_condition))


def row_check(broken: Callable[..., Column]) -> Callable[..., DataFrame]:
    """A check of single rows, made from the condition that says whether a row breaks it."""
    @functools.wraps(broken)
    def failing_rows(df: DataFrame, *args, row_condition: Column | str | None = None, **options) -> DataFrame:
        return filtered(df, row_condition).where(broken(*args, **options))
    failing_rows.broken = broken
    return failing_rows


def in_range(value: Column, min_value=None, max_value=None, strictly: bool = False) -> Column:
    """Predicate for ``min <= value <= max`` (strict with ``strictly``); a missing bound is open."""
    if min_value is None and max_value is None:
        raise ValueError("give min_value, max_value or both")
    cond = F.lit(True)
    if min_value is not None:
        cond = cond & ((value > F.lit(min_value)) if strictly else (value >= F.lit(min_value)))
    if max_value is not None:
        cond = cond & ((value < F.lit(max_value)) if strictly else (value <= F.lit(max_value)))
    return cond


# --- declared column checks -------------------------------------------------

def not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is NULL."""
    return df.where(F.col(column).isNull())


def unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values of ``column`` that occur on more than one row, with counts."""
    return (df.where(F.col(column).isNotNull()).groupBy(column)
            .agg(F.count(F.lit(1)).alias("n_records")).where(F.col("n_records") > 1))


def unique_in_long_table(df: DataFrame, column: str, values_per_task: int = 4_000_000) -> DataFrame:
    """The rows of :func:`unique`, for very many values of which few are repeated.

    Only 64-bit hashes of all values are shuffled.  Values whose hash occurs
    more than once are then compared themselves, so the result is exact.
    ``df`` is read three times instead of being kept.
    """
    values = df.where(F.col(column).isNotNull()).select(column)
    tasks = max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-values.count() // values_per_task))
    hashed = F.xxhash64(column)
    repeated = materialize(values.select(hashed.alias("__hash")).repartition(tasks, "__hash")
                           .groupBy("__hash").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1).select("__hash"))
    few = repeated.limit(FEW_HASHES + 1).count() <= FEW_HASHES
    return unique(values.join(F.broadcast(repeated) if few else repeated, hashed == F.col("__hash"), "left_semi"), column)


def accepted_values(df: DataFrame, column: str, values: Sequence) -> DataFrame:
    """Distinct non-NULL values outside ``values``, with how often each occurs."""
    c = F.col(column)
    return (df.where(c.isNotNull() & ~c.isin(list(values))).groupBy(column)
            .agg(F.count(F.lit(1)).alias("n_records")))


def relationships(df: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """Rows whose non-NULL ``column`` has no matching ``field`` in ``parent``."""
    keys = parent.select(F.col(field).alias("__parent_key")).where(F.col("__parent_key").isNotNull())
    return (df.where(F.col(column).isNotNull())
            .join(keys, F.col(column) == F.col("__parent_key"), "left_anti"))


def accepted_range(df: DataFrame, column: str, min_value=None, max_value=None,
                   inclusive: bool = True) -> DataFrame:
    """Rows whose non-NULL value lies outside either bound."""
    ok = in_range(F.col(column), min_value, max_value, strictly=not inclusive)
    return df.where(F.col(column).isNotNull() & ~ok)


def expression_is_true(df: DataFrame, expression: str | Column,
                       column_name: str | None = None) -> DataFrame:
    """Rows where the expression is false (NULL passes).

    With ``column_name`` the expression is written relative to the column,
    e.g. ``'>= 0'``.
    """
    if column_name is not None and isinstance(expression, str):
        expression = f"`{column_name}` {expression}"
    return df.where(~_expr(expression))


def not_accepted_values(df: DataFrame, column: str, values: Sequence) -> DataFrame:
    """Distinct values found in a deny list."""
    return df.where(F.col(column).isin(list(values))).select(column).distinct()


def not_empty_string(df: DataFrame, column: str, trim_whitespace: bool = True) -> DataFrame:
    """Rows holding the empty string, optionally after trimming spaces."""
    value = F.trim(F.col(column)) if trim_whitespace else F.col(column)
    return df.where(value == "")


# --- general expectation forms ---------------------------------------------

def expect_expression(df: DataFrame, expression: str | Column, test_condition: str = "= true",
                      group_by: Sequence[str] | None = None,
                      row_condition: Column | str | None = None) -> DataFrame:
    """Rows (or groups) whose expression fails ``test_condition``; NULL passes.

    With ``group_by`` the expression is an aggregate evaluated per group and
    the offending groups are returned with the value as ``expression``.
    """
    base = filtered(df, row_condition)
    value = _expr(expression)
    if group_by:
        scored = base.groupBy(*group_by).agg(value.alias("expression"))
    else:
        scored = base.withColumn("expression", value)
    passed = F.expr(f"expression {test_condition}")
    return scored.where(~passed)


def expect_between(df: DataFrame, expression: str | Column, min_value=None, max_value=None,
                   group_by: Sequence[str] | None = None,
                   row_condition: Column | str | None = None,
                   strictly: bool = False, aggregate: bool = False) -> DataFrame:
    """Rows or groups whose expression is out of bounds (NULL passes).

    ``aggregate`` marks an aggregate expression; without ``group_by`` it is
    then evaluated once over the whole (filtered) table.
    """
    base = filtered(df, row_condition)
    value = _expr(expression)
    if group_by:
        scored = base.groupBy(*group_by).agg(value.alias("expression"))
    elif aggregate:
        scored = base.agg(value.alias("expression"))
    else:
        scored = base.withColumn("expression", value)
    ok = in_range(F.col("expression"), min_value, max_value, strictly)
    return scored.where(~ok)


# --- column values ---------------------------------------------------------

@row_check
def values_between(column: str, min_value=None, max_value=None, strictly: bool = False) -> Column:
    return ~in_range(F.col(column), min_value, max_value, strictly)


@row_check
def values_in_set(column: str, value_set: Sequence) -> Column:
    """Rows whose value is outside the set; NULL counts as outside."""
    c = F.col(column)
    return ~F.coalesce(c.isin(list(value_set)), F.lit(False))


@row_check
def values_not_in_set(column, value_set) -> Column:
    return F.col(column).isin(list(value_set))


@row_check
def values_null(column) -> Column:
    return F.col(column).isNotNull()


@row_check
def values_not_null(column) -> Column:
    return F.col(column).isNull()


def values_unique(df, column, row_condition=None) -> DataFrame:
    return unique(filtered(df, row_condition), column)


def consistent_casing(df: DataFrame, column: str) -> DataFrame:
    """Distinct non-NULL values that differ from another value only by case.

    Returns the value, its lower-cased form and how many distinct values
    share that form.
    """
    values = df.where(F.col(column).isNotNull()).select(column).distinct()
    lowered = F.lower(F.col(column))
    counted = values.groupBy(lowered.alias("lowered")).agg(F.count(F.lit(1)).alias("variants"))
    return (values.withColumn("lowered", lowered)
            .join(counted.where(F.col("variants") > 1), "lowered")
            .select(column, "lowered", "variants"))


# --- strings ---------------------------------------------------------------

def value_lengths_between(df, column, min_value=None, max_value=None, row_condition=None,
                          strictly=False):
    return expect_between(df, F.length(column), min_value, max_value, None, row_condition, strictly)


@row_check
def value_lengths_equal(column, value) -> Column:
    return F.length(column) != value


def _combine(conditions: list[Column], match_on: str) -> Column:
    if match_on not in ("any", "all"):
        raise ValueError("match_on must be 'any' or 'all'")
    out = conditions[0]
    for c in conditions[1:]:
        out = (out | c) if match_on == "any" else (out & c)
    return out


@row_check
def match_like(column, like_pattern) -> Column:
    return ~F.col(column).like(like_pattern)


@row_check
def match_like_list(column, like_pattern_list, match_on="any") -> Column:
    hits = [F.col(column).like(p) for p in like_pattern_list]
    return ~_combine(hits, match_on)


@row_check
def not_match_like(column, like_pattern) -> Column:
    return F.col(column).like(like_pattern)


@row_check
def not_match_like_list(column, like_pattern_list, match_on="any") -> Column:
    """``any``: rows matching every pattern; ``all``: rows matching at least one."""
    misses = [~F.col(column).like(p) for p in like_pattern_list]
    return ~_combine(misses, match_on)


def _with_flags(regex: str, flags: str) -> str:
    return f"(?{flags}){regex}" if flags else regex


@row_check
def match_regex(column, regex, flags: str = "") -> Column:
    """Rows with no (unanchored) match of ``regex``; ``flags`` are inline flags like ``i``."""
    return ~F.col(column).rlike(_with_flags(regex, flags))


@row_check
def match_regex_list(column, regex_list, match_on="any", flags="") -> Column:
    hits = [F.col(column).rlike(_with_flags(r, flags)) for r in regex_list]
    return ~_combine(hits, match_on)


@row_check
def not_match_regex(column, regex, flags="") -> Column:
    return F.col(column).rlike(_with_flags(regex, flags))


@row_check
def not_match_regex_list(column, regex_list, match_on="any", flags="") -> Column:
    misses = [~F.col(column).rlike(_with_flags(r, flags)) for r in regex_list]
    return ~_combine(misses, match_on)


# --- several columns -------------------------------------------------------

@row_check
def pair_a_greater_than_b(column_a, column_b, or_equal=False) -> Column:
    a, b = F.col(column_a), F.col(column_b)
    ok = (a >= b) if or_equal else (a > b)
    return ~ok


@row_check
def pair_equal(column_a, column_b) -> Column:
    return F.col(column_a) != F.col(column_b)


@row_check
def pair_in_set(column_a, column_b, value_pairs_set) -> Column:
    """Rows whose (a, b) pair is not in the list of allowed pairs; a pair that can't be compared for a NULL passes."""
    a, b = F.col(column_a), F.col(column_b)
    allowed = _combine([(a == F.lit(x)) & (b == F.lit(y)) for x, y in value_pairs_set], "any")
    return ~allowed


def _skip_rows(columns: Sequence[str], ignore_row_if: str) -> Column:
    nulls = [F.col(c).isNull() for c in columns]
    if ignore_row_if == "all_values_are_missing":
        return _combine(nulls, "all")
    if ignore_row_if == "any_value_is_missing":
        return _combine(nulls, "any")
    raise ValueError("ignore_row_if must be all_values_are_missing or any_value_is_missing")


def compound_columns_unique(df: DataFrame, column_list: Sequence[str],
                            ignore_row_if: str = "all_values_are_missing",
                            row_condition=None) -> DataFrame:
    """Repeated tuples with ``n_records``; NULLs compare equal."""
    base = filtered(df, row_condition).where(~_skip_rows(column_list, ignore_row_if))
    return (base.groupBy(*column_list).agg(F.count(F.lit(1)).alias("n_records"))
            .where(F.col("n_records") > 1))


def unique_within_record(df: DataFrame, column_list: Sequence[str],
                         ignore_row_if: str = "all_values_are_missing",
                         row_condition=None) -> DataFrame:
    """Rows with fewer distinct non-NULL values than columns (no shuffle)."""
    base = filtered(df, row_condition).where(~_skip_rows(column_list, ignore_row_if))
    distinct = F.size(F.array_distinct(F.array_compact(F.array(*[F.col(c) for c in column_list]))))
    return base.where(distinct < len(column_list))


def multicolumn_sum_equal(df: DataFrame, column_list: Sequence[str], sum_total,
                          group_by: Sequence[str] | None = None, row_condition=None) -> DataFrame:
    """Groups where the sum of the column totals differs from ``sum_total``.

    ``sum_total`` is a number or the name of a column whose total is compared.
    """
    base = filtered(df, row_condition)
    total = None
    for c in column_list:
        term = F.sum(c)
        total = term if total is None else total + term
    target = F.sum(sum_total) if isinstance(sum_total, str) else F.lit(sum_total)
    cols = [total.alias("column_sum"), target.alias("sum_total")]
    scored = base.groupBy(*group_by).agg(*cols) if group_by else base.agg(*cols)
    return scored.where(F.col("column_sum") != F.col("sum_total"))
