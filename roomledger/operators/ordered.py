"""Row order over a whole table without funnelling it through one task.

A window with an ``ORDER BY`` but no ``PARTITION BY`` makes Spark move every
row into a single partition.  Here the table is range-partitioned and sorted
instead; each row's position inside its partition comes from
``monotonically_increasing_id`` (which encodes partition index and row
index), and the partition offsets come from a per-partition count that has
one row per partition.  The positions are pinned with a reliable checkpoint
so that every later use sees the same partitioning.  The previous row is found within each range, and
every range hands its last row on to the next one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roomledger.sources.sinks import materialize

_LOCAL_BITS = 33


def global_rank(df: DataFrame, order_by: Sequence[Column | str], name: str = "rank",
                partitions: int | None = None) -> DataFrame:
    """Add a 1-based position in the total order ``order_by`` (ties get distinct ranks).

    Ties are ordered arbitrarily; include a unique column in ``order_by``
    when the position must be reproducible.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cols = [F.col(c) if isinstance(c, str) else c for c in order_by]
    sorted_df = df.repartitionByRange(n, *cols).sortWithinPartitions(*cols)
    ids = sorted_df.withColumn("__mid", F.monotonically_increasing_id())
    ids = (ids.withColumn("__part", F.shiftright("__mid", _LOCAL_BITS))
              .withColumn("__local", F.col("__mid").bitwiseAND((1 << _LOCAL_BITS) - 1)))
    # Positions depend on the sampled range bounds, so both uses below must
    # see the same rows: a reliable checkpoint pins them.
    ids = materialize(ids)
    # One row per partition, so ordering these counts is cheap.
    sizes = ids.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"))
    offsets = sizes.withColumn(
        "__offset",
        F.coalesce(F.sum("__n").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0))).select("__part", "__offset")
    ranked = ids.join(F.broadcast(offsets), "__part")
    return (ranked.withColumn(name, F.col("__offset") + F.col("__local") + 1)
            .drop("__mid", "__part", "__local", "__offset"))


def with_previous(df: DataFrame, order_by: Sequence[Column | str], value_columns: Sequence[str],
                  partition_by: Sequence[str] = (), prefix: str = "previous_") -> DataFrame:
    """Attach the previous row's ``value_columns`` in ``order_by`` order.

    With ``partition_by`` this is an ordinary window ``lag`` per group.
    Without it the rows are dealt into ranges, so no single task holds the
    table; only the last row of each range travels to the range after it.
    """
    previous = {prefix + c: F.lag(c) for c in value_columns}
    if partition_by:
        w = Window.partitionBy(*partition_by).orderBy(*order_by)
        return df.select("*", *[lag.over(w).alias(name) for name, lag in previous.items()])
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    w = Window.partitionBy("__range").orderBy(*order_by)
    # The bounds of the ranges are sampled: a reliable checkpoint pins them for both uses.
    placed = materialize(
        df.repartitionByRange(n, *order_by).withColumn("__range", F.spark_partition_id())
        .select("*", *[lag.over(w).alias(name) for name, lag in previous.items()],
                (F.row_number().over(w) == 1).alias("__first"), F.lead(F.lit(True)).over(w).isNull().alias("__last")))
    # One row per range, so ordering these takes one small task.
    ranges = Window.orderBy("__range")
    handed = placed.where("__last").select(
        F.lead("__range").over(ranges).alias("__range"), F.struct(*value_columns).alias("__handed"))
    return placed.join(F.broadcast(handed), "__range", "left").select(
        *df.columns, *[F.when(F.col("__first"), F.col("__handed")[c]).otherwise(F.col(name)).alias(name)
                       for c, name in zip(value_columns, previous)])
