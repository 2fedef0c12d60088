"""Column expressions that clean and classify raw text values.

Every helper returns a ``Column`` built from Spark's built-in functions, so it
stays inside whole-stage code generation; none runs Python per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: ColumnOrName) -> Column:
    """Remove leading and trailing U+0020 spaces only (tabs are kept)."""
    return F.trim(_col(c))


def normalized_token(c: ColumnOrName) -> Column:
    """Lower-cased, space-trimmed text used to match free-text tokens."""
    return F.lower(F.trim(_col(c)))


def parse_boolean(c: ColumnOrName, true_tokens: Sequence[str] = ("t", "true", "yes", "1"),
                  false_tokens: Sequence[str] = ("f", "false", "no", "0")) -> Column:
    """Free-text flag to a nullable boolean; unknown tokens become NULL."""
    token = normalized_token(c)
    return (F.when(token.isin(*true_tokens), F.lit(True))
            .when(token.isin(*false_tokens), F.lit(False))
            .otherwise(F.lit(None).cast("boolean")))


def parse_money(c: ColumnOrName, precision: int = 10, scale: int = 2) -> Column:
    """Currency text to a decimal.

    Everything but digits and dots is dropped (so signs and thousands
    separators vanish), an empty result reads as 0, and text that still is
    no number, or does not fit the decimal, becomes NULL.
    """
    digits = F.regexp_replace(_col(c), r"[^0-9.]", "")
    filled = F.when(digits == "", F.lit("0")).otherwise(digits)
    return filled.try_cast(f"decimal({precision},{scale})")


def clamp(c: ColumnOrName, lo, hi) -> Column:
    """Bound a number to [lo, hi], keeping NULL as NULL."""
    value = _col(c)
    return (F.when(value <= lo, F.lit(lo))
            .when(value > hi, F.lit(hi))
            .otherwise(value))


def band(c: ColumnOrName, bands: Sequence[tuple], default: str) -> Column:
    """Label a number by ordered, inclusive ranges.

    ``bands`` holds ``(low, high, label)`` triples; ``None`` leaves a side
    open.  The first matching band wins, and a value in no band (or NULL)
    gets ``default``.
    """
    value = _col(c)
    expr = None
    for low, high, label in bands:
        cond = F.lit(True)
        if low is not None:
            cond = cond & (value >= F.lit(low))
        if high is not None:
            cond = cond & (value <= F.lit(high))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)


def map_synonyms(c: ColumnOrName, mapping: Sequence[tuple[str, Sequence[str]]],
                 default: str) -> Column:
    """Map normalized tokens to canonical labels; anything else is ``default``."""
    token = normalized_token(c)
    expr = None
    for label, tokens in mapping:
        cond = token.isin(*tokens)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default))


def classify_keywords(c: ColumnOrName, rules: Sequence[tuple[str, Sequence[str]]],
                      default: str, lower: bool = True) -> Column:
    """First rule whose keyword occurs in the text; ``default`` otherwise.

    The text is lower-cased once and every rule tests plain substrings.
    """
    text = F.lower(_col(c)) if lower else _col(c)
    expr = None
    for label, keywords in rules:
        cond = None
        for keyword in keywords:
            hit = text.contains(keyword)
            cond = hit if cond is None else (cond | hit)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default))


def contains_any_case(c: ColumnOrName, keyword: str) -> Column:
    """True when ``keyword`` occurs in the text ignoring case; false for NULL."""
    return F.coalesce(F.lower(_col(c)).contains(keyword.lower()), F.lit(False))


def ends_with_any_case(c: ColumnOrName, keyword: str) -> Column:
    """True when the text ends with ``keyword`` ignoring case; false for NULL."""
    return F.coalesce(F.lower(_col(c)).endswith(keyword.lower()), F.lit(False))


def word_count(c: ColumnOrName) -> Column:
    """Pieces after splitting on single spaces; a double space adds a piece."""
    return F.size(F.split(_col(c), " "))


def indicator(condition: Column) -> Column:
    """A condition as an additive 0/1 integer (NULL counts as 0)."""
    return F.when(condition, F.lit(1)).otherwise(F.lit(0))


def empty_to_null(c: ColumnOrName) -> Column:
    """The empty string becomes NULL; everything else is kept as is."""
    value = _col(c)
    return F.when(value == "", F.lit(None).cast("string")).otherwise(value)
