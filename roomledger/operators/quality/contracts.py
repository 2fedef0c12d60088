"""Schema contracts: compare the columns tables actually have with a documented list.

The actual columns of any number of tables form one small inventory
DataFrame ``(table_name, position, column_name, data_type)``; a contract has
the same shape.  Every schema expectation is a join between the two, so one
audit covers all tables and all rule kinds at once.  Names compare without
regard to case.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

INVENTORY_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("data_type", T.StringType()),
])


def column_inventory(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per column of each table, from the tables' schemas."""
    rows = [(name, i + 1, f.name, f.dataType.simpleString())
            for name, df in tables.items() for i, f in enumerate(df.schema.fields)]
    return spark.createDataFrame(rows, INVENTORY_SCHEMA)


def contract_frame(spark: SparkSession, contract: Mapping[str, Sequence[tuple[str, str]]]) -> DataFrame:
    """Contract rows from ``{table: [(column, type), ...]}`` in column order."""
    rows = [(table, i + 1, name, dtype)
            for table, cols in contract.items() for i, (name, dtype) in enumerate(cols)]
    return spark.createDataFrame(rows, INVENTORY_SCHEMA)


def audit_schema(actual: DataFrame, contract: DataFrame) -> DataFrame:
    """Every mismatch between actual columns and the contract.

    Violations: ``missing``, ``unexpected``, ``position``, ``type`` and
    ``column_count`` (with a NULL column name).  ``expected`` and ``actual``
    hold the contract's and the table's value as text.
    """
    a = actual.select("table_name", F.lower("column_name").alias("key"),
                      F.col("column_name").alias("a_name"), F.col("position").alias("a_pos"),
                      F.col("data_type").alias("a_type"))
    c = contract.select("table_name", F.lower("column_name").alias("key"),
                        F.col("column_name").alias("c_name"), F.col("position").alias("c_pos"),
                        F.col("data_type").alias("c_type"))
    tables = contract.select("table_name").distinct()
    a = a.join(tables, "table_name", "left_semi")
    both = a.join(c, ["table_name", "key"], "full")
    name = F.coalesce("c_name", "a_name")
    missing = both.where(F.col("a_name").isNull()).select(
        "table_name", name.alias("column_name"), F.lit("missing").alias("violation"),
        F.col("c_type").alias("expected"), F.lit(None).cast("string").alias("actual"))
    unexpected = both.where(F.col("c_name").isNull()).select(
        "table_name", name.alias("column_name"), F.lit("unexpected").alias("violation"),
        F.lit(None).cast("string").alias("expected"), F.col("a_type").alias("actual"))
    present = both.where(F.col("a_name").isNotNull() & F.col("c_name").isNotNull())
    position = present.where(F.col("a_pos") != F.col("c_pos")).select(
        "table_name", name.alias("column_name"), F.lit("position").alias("violation"),
        F.col("c_pos").cast("string").alias("expected"), F.col("a_pos").cast("string").alias("actual"))
    dtype = present.where(F.lower("a_type") != F.lower("c_type")).select(
        "table_name", name.alias("column_name"), F.lit("type").alias("violation"),
        F.col("c_type").alias("expected"), F.col("a_type").alias("actual"))
    a_count = a.groupBy("table_name").agg(F.count(F.lit(1)).alias("a_n"))
    c_count = c.groupBy("table_name").agg(F.count(F.lit(1)).alias("c_n"))
    counts = (c_count.join(a_count, "table_name", "left").fillna(0, ["a_n"])
              .where(F.col("a_n") != F.col("c_n"))
              .select("table_name", F.lit(None).cast("string").alias("column_name"),
                      F.lit("column_count").alias("violation"),
                      F.col("c_n").cast("string").alias("expected"),
                      F.col("a_n").cast("string").alias("actual")))
    return missing.unionByName(unexpected).unionByName(position).unionByName(dtype).unionByName(counts)


def columns_exist(actual: DataFrame, table: str, columns: Sequence[str]) -> DataFrame:
    """Required column names missing from ``table``."""
    spark = actual.sparkSession
    wanted = spark.createDataFrame([(table, c.lower()) for c in columns], "table_name string, key string")
    have = actual.select("table_name", F.lower("column_name").alias("key"))
    return wanted.join(have, ["table_name", "key"], "left_anti")


def columns_absent(actual: DataFrame, table: str, columns: Sequence[str]) -> DataFrame:
    """Forbidden column names present in ``table``."""
    spark = actual.sparkSession
    banned = spark.createDataFrame([(table, c.lower()) for c in columns], "table_name string, key string")
    have = actual.select("table_name", F.lower("column_name").alias("key"))
    return banned.join(have, ["table_name", "key"], "left_semi")


def column_count_between(actual: DataFrame, min_value=None, max_value=None) -> DataFrame:
    """Tables whose column count is out of bounds; a bound of 0 or None is ignored."""
    counts = actual.groupBy("table_name").agg(F.count(F.lit(1)).alias("column_count"))
    cond = F.lit(False)
    if min_value:
        cond = cond | (F.col("column_count") < min_value)
    if max_value:
        cond = cond | (F.col("column_count") > max_value)
    return counts.where(cond)


def columns_of_type(actual: DataFrame, table: str, column: str, column_type_list: Sequence[str]) -> DataFrame:
    """The column's row if its type is not listed (a missing column passes)."""
    allowed = [t.lower() for t in column_type_list]
    return actual.where((F.col("table_name") == table) & (F.lower("column_name") == column.lower())
                        & ~F.lower("data_type").isin(allowed))
