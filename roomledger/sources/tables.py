"""Reading raw sources and finding relations in the session catalog."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from roomledger.session import apply_defaults
from roomledger.sources.schemas import RAW_TABLES, raw_schema


def table_path(source_dir: str, table: str) -> str:
    """Location of one raw table's Parquet data inside ``source_dir``."""
    return f"{source_dir.rstrip('/')}/{table}.parquet"


def read_raw(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Scan a raw table with its declared schema (no inference).

    Sets the session to UTC first, in which all times of the tables are.
    """
    apply_defaults(spark)
    return spark.read.schema(raw_schema(table)).parquet(table_path(source_dir, table))


def stream_path(path: str) -> str:
    """``path`` as a stream reads it: one file or a folder of them.

    A stream refuses a single file unless its path is a pattern.
    """
    return f"{path[:-1]}[{path[-1]}]"


def read_as_is(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Scan a table with the schema stored in its files (for schema audits)."""
    return spark.read.parquet(table_path(source_dir, table))


def register_sources(spark: SparkSession, source_dir: str,
                     tables: tuple[str, ...] = RAW_TABLES) -> list[str]:
    """Expose the raw tables as temporary views named after the tables."""
    for table in tables:
        read_raw(spark, source_dir, table).createOrReplaceTempView(table)
    return list(tables)


def _like_to_regex(pattern: str) -> re.Pattern:
    out = []
    for ch in pattern:
        if ch == "%":
            out.append(".*")
        elif ch == "_":
            out.append(".")
        else:
            out.append(re.escape(ch))
    return re.compile("^" + "".join(out) + "$", re.IGNORECASE)


def relations_by_pattern(spark: SparkSession, table_pattern: str,
                         exclude: str = "", database: str | None = None) -> list[str]:
    """Names of catalog tables and views matching a SQL LIKE pattern.

    Matching ignores case, and names matching ``exclude`` are dropped.  The
    result is sorted so that unions built from it are reproducible.
    """
    wanted = _like_to_regex(table_pattern)
    dropped = _like_to_regex(exclude) if exclude else None
    names = set()
    for table in spark.catalog.listTables(dbName=database) if database else spark.catalog.listTables():
        if wanted.match(table.name) and not (dropped and dropped.match(table.name)):
            names.add(table.name)
    return sorted(names)


def relations_by_prefix(spark: SparkSession, prefix: str, exclude: str = "",
                        database: str | None = None) -> list[str]:
    """Catalog tables whose name starts with ``prefix`` (case-insensitive).

    The prefix is taken literally, so an underscore in it is not a wildcard.
    """
    lowered = prefix.lower()
    return [name for name in relations_by_pattern(spark, "%", exclude, database)
            if name.lower().startswith(lowered)]
