"""Parsing logged web addresses into host, path and query parameters.

The parsers work on the text as logged: nothing is decoded, fragments stay,
and addresses without a scheme are handled (``parse_url`` would return NULL
for those).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scheme prefixes removed before the host is read.
HOST_SCHEMES = ("android-app://", "http://", "https://")
# Scheme prefixes removed before the path is read.
PATH_SCHEMES = ("http://", "https://")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _strip(value: Column, prefixes) -> Column:
    for prefix in prefixes:
        value = F.replace(value, F.lit(prefix), F.lit(""))
    return value


def url_host(c: Column | str) -> Column:
    """Host part: schemes removed, then cut at the first ``/`` and ``?``.

    Ports and letter case are kept.
    """
    rest = _strip(_col(c), HOST_SCHEMES)
    before_slash = F.split_part(rest, F.lit("/"), F.lit(1))
    return F.split_part(before_slash, F.lit("?"), F.lit(1))


def url_path(c: Column | str) -> Column:
    """Text after the first ``/`` up to the first ``?``, without the slash.

    With no ``/`` the path is the empty string when a query exists, else NULL.
    """
    rest = _strip(_col(c), PATH_SCHEMES)
    slash = F.instr(rest, "/")
    after = F.substring(rest, slash + 1, 1 << 30)
    with_slash = F.split_part(after, F.lit("?"), F.lit(1))
    return (F.when(rest.isNull(), F.lit(None).cast("string"))
            .when(slash > 0, with_slash)
            .when(F.instr(rest, "?") > 0, F.lit(""))
            .otherwise(F.lit(None).cast("string")))


def url_parameter(c: Column | str, name: str) -> Column:
    """Value of query parameter ``name``; empty or missing gives NULL.

    The name must directly follow ``?`` or ``&`` and matches case-sensitively,
    so ``source`` does not match ``utm_source``.  The first occurrence wins and
    the value runs to the next ``&`` or the end.
    """
    pattern = r"[?&]" + _regex_escape(name) + r"=([^&]*)"
    value = F.regexp_extract(_col(c), pattern, 1)
    return F.when(value == "", F.lit(None).cast("string")).otherwise(value)


def _regex_escape(text: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() and ch != "_" else ch for ch in text)
