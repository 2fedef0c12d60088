"""Writing models: full replacement, partitioned facts, appends and merges.

Appends and partition rewrites go through Spark's file committers: if they fail
part way, the previous rows stay readable.  A full replacement removes the old
files first, so after a failure it has to be run again.  Partition rewrites use
dynamic partition overwrite, which replaces only the partitions present in the
written data.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from roomledger.session import ensure_checkpoint_dir


#: Partitions that a task may write side by side; with more of them it sorts its rows first.
OPEN_PARTITIONS = 64


@contextmanager
def partitions_side_by_side(spark: SparkSession, most: int = OPEN_PARTITIONS) -> Iterator[None]:
    """Writes inside keep up to ``most`` partitions open per task, so wide rows aren't sorted and spilled."""
    key = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(key)
    spark.conf.set(key, most)
    try:
        yield
    finally:
        spark.conf.set(key, before)


def write_counted(df: DataFrame, path: str, mode: str = "overwrite",
                  partition_by: list[str] | None = None,
                  partition_overwrite: str = "static", file_options: dict[str, str] | None = None) -> int:
    """Write ``df`` as Parquet and return the number of rows written.

    The count is collected with an observed metric during the write itself,
    so the data is produced once.  An overwrite replaces the whole table
    (``static``) unless ``partition_overwrite`` is ``dynamic``, in which case
    only the partitions present in ``df`` are replaced.  Files are compressed
    with Zstandard, which halves the hexadecimal keys; Snappy leaves them whole.
    ``file_options`` are further options of the Parquet writer.
    """
    observation = Observation("rows_written")
    observed = df.observe(observation, F.count(F.lit(1)).alias("rows"))
    writer = (observed.write.mode(mode).option("partitionOverwriteMode", partition_overwrite)
              .option("compression", "zstd").options(**(file_options or {})))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return int(observation.get.get("rows", 0) or 0)


def read_table(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """Read a written table, optionally keeping only ``columns`` in that order."""
    df = spark.read.parquet(path)
    return df.select(*columns) if columns else df


def try_read_table(spark: SparkSession, path: str) -> DataFrame | None:
    """Read a table if it exists, else ``None``."""
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def overwrite_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                    partition_columns: dict | None = None,
                    file_options: dict[str, str] | None = None) -> tuple[DataFrame, int]:
    """Replace the table at ``path`` with ``df`` and return it read back.

    ``partition_columns`` maps extra partition column names to expressions
    that are added only for the layout; the returned frame has ``df``'s
    columns.
    """
    columns = df.columns
    out = df
    for name, expr in (partition_columns or {}).items():
        out = out.withColumn(name, expr)
    rows = write_counted(out, path, "overwrite", partition_by, file_options=file_options)
    return read_table(df.sparkSession, path, columns), rows


def high_water_mark(spark: SparkSession, path: str, column: str):
    """Largest value of ``column`` in the table at ``path``.

    Returns ``None`` for a missing or empty table, in which case an
    incremental load has no lower bound.  The aggregate is computed by the
    executors; only one value returns to the driver.
    """
    existing = try_read_table(spark, path)
    if existing is None:
        return None
    return existing.agg(F.max(column).alias("m")).first()["m"]


def append_rows(df: DataFrame, path: str, partition_by: list[str] | None = None,
                file_options: dict[str, str] | None = None) -> int:
    """Append ``df`` to the table at ``path``; returns rows appended."""
    return write_counted(df, path, "append", partition_by, file_options=file_options)


def replace_partitions(df: DataFrame, path: str, partition_by: list[str]) -> int:
    """Overwrite only the partitions of ``path`` that ``df`` holds rows for.

    ``df`` must not read from ``path`` itself; callers cut that lineage with
    :func:`materialize` first.
    """
    return write_counted(df, path, "overwrite", partition_by, partition_overwrite="dynamic")


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage with a reliable checkpoint in the session's shared folder."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
