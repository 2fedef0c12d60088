"""Declared schemas of the raw rental tables.

Raw exports arrive as Parquet files.  Every job reads them with these schemas
instead of inferring types, so a file that drifts from the contract is caught
by :mod:`roomledger.operators.quality.contracts` rather than silently changing
the meaning of a model.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Column inventory of every raw table, in file order: (name, Spark type name).
RAW_COLUMNS: dict[str, list[tuple[str, str]]] = {
    "raw_hosts": [
        ("id", "bigint"), ("name", "string"), ("is_superhost", "string"),
        ("created_at", "timestamp"), ("updated_at", "timestamp"),
    ],
    "raw_listings": [
        ("id", "bigint"), ("listing_url", "string"), ("name", "string"),
        ("room_type", "string"), ("minimum_nights", "int"), ("host_id", "bigint"),
        ("price", "string"), ("created_at", "timestamp"), ("updated_at", "timestamp"),
    ],
    "raw_reviews": [
        ("listing_id", "bigint"), ("date", "timestamp"), ("reviewer_name", "string"),
        ("comments", "string"), ("sentiment", "string"),
    ],
    "raw_reviews_archive": [
        ("review_id", "bigint"), ("listing_id", "bigint"), ("review_date", "date"),
        ("reviewer", "string"), ("comments", "string"), ("rating", "int"),
        ("sentiment", "string"), ("exported_at", "timestamp"),
    ],
    "listing_views": [
        ("view_id", "bigint"), ("viewed_at", "timestamp"), ("listing_id", "bigint"),
        ("page_url", "string"), ("referrer_url", "string"), ("device", "string"),
    ],
    "listing_locations": [
        ("listing_id", "bigint"), ("latitude", "double"), ("longitude", "double"),
        ("valid_from", "timestamp"), ("valid_to", "timestamp"),
    ],
    "landmarks": [
        ("landmark_id", "int"), ("name", "string"), ("category", "string"),
        ("latitude", "double"), ("longitude", "double"),
    ],
}

RAW_TABLES = tuple(RAW_COLUMNS)


_TYPES = {
    "bigint": T.LongType(), "int": T.IntegerType(), "string": T.StringType(),
    "double": T.DoubleType(), "date": T.DateType(), "timestamp": T.TimestampType(),
    "boolean": T.BooleanType(),
}


def struct_for(columns: list[tuple[str, str]]) -> T.StructType:
    """Build a nullable ``StructType`` from (name, type name) pairs."""
    return T.StructType([
        T.StructField(name, _TYPES[type_name], True) for name, type_name in columns
    ])


def raw_schema(table: str) -> T.StructType:
    """Declared schema of one raw table."""
    return struct_for(RAW_COLUMNS[table])
