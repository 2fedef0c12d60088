"""Surrogate keys: MD5 fingerprints of one or more columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text hashed in place of a NULL key part by the standard surrogate-key recipe.
NULL_KEY_TOKEN = "_dbt_utils_surrogate_key_null_"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def surrogate_key(columns: Sequence[Column | str], null_token: str = NULL_KEY_TOKEN,
                  separator: str = "-") -> Column:
    """Lower-case hex MD5 of the columns as text joined by ``separator``.

    A NULL part is written as ``null_token``.  Dates hash as ``yyyy-MM-dd``.
    Parts that contain the separator can collide, as with any such recipe.
    """
    parts = [F.coalesce(_col(c).cast("string"), F.lit(null_token)) for c in columns]
    return F.md5(F.concat_ws(separator, *parts))


def concat_key(columns: Sequence[Column | str], separator: str = "||") -> Column:
    """MD5 of the non-NULL parts joined by ``separator``; NULL parts are skipped.

    All-NULL input hashes the empty string.  ``(a, NULL)`` and ``(NULL, a)``
    give one key.
    """
    parts = [_col(c).cast("string") for c in columns]
    return F.md5(F.concat_ws(separator, *parts))
