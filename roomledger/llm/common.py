"""Helpers shared by the text operators: lineage cuts, row keys and connected components."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roomledger.session import ensure_checkpoint_dir

#: White space that separates words: space, tab, line feed, vertical tab, form feed, return.
WHITE_SPACE = " \t\n\x0b\f\r"


def pinned(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared checkpoint folder, its lineage cut.

    Spark removes the files when the frame is no longer used, provided
    ``spark.cleaner.referenceTracking.cleanCheckpoints`` is on.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


@contextmanager
def arrow_batch_rows(spark: SparkSession, rows: int) -> Iterator[None]:
    """Jobs run inside pass at most ``rows`` rows at a time to Python workers, which keeps them small for long texts."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key)
    spark.conf.set(key, rows)
    try:
        yield
    finally:
        spark.conf.set(key, before)


def spread(df: DataFrame) -> DataFrame:
    """``df`` dealt evenly over all shuffle partitions, however few rows it has.

    Adaptive execution merges small partitions; work that makes many rows of
    each one would then run in a single task.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def size_checked(keys: DataFrame, most: int = 200_000) -> DataFrame:
    """``keys`` marked for a broadcast if it has at most ``most`` rows, else for a merge join.

    Spark's estimates don't know how many rows an ``explode`` made.
    """
    return F.broadcast(keys) if keys.limit(most + 1).count() <= most else keys.hint("merge")


def text_key(text: str = "text") -> Column:
    """Hash of a text by which its copies find each other.

    Rows without a text, or with an empty one, get keys of their own, so that they don't all meet in one task.
    """
    return F.when(F.col(text) != "", F.xxhash64(text)).otherwise(F.xxhash64(F.monotonically_increasing_id()))


def carried(docs: DataFrame) -> Column:
    """All columns but ``text`` as one, so that none can clash with those that an operator adds."""
    others = [c for c in docs.columns if c != "text"]
    return (F.struct(*others) if others else F.lit(None)).alias("doc")


def hash_slot(key: Column, slots: int) -> Column:
    """``crc32`` of the key written as text, modulo ``slots``: a stable split of the rows."""
    return F.pmod(F.crc32(key.cast("string")), F.lit(slots))


def connected_components(links: DataFrame) -> DataFrame:
    """Components of an undirected graph given as rows ``(a, b)`` of bigint nodes.

    Returns ``(node, component)`` for every node that has a link to another
    node; ``component`` is the smallest node reachable.  Each pass hangs the
    neighbours of every node on the smallest one (once upwards, once
    downwards), so long chains fold in a logarithmic number of passes and a
    node with very many links only ever sends one minimum.  Rows with a NULL
    end and links of a node to itself count for nothing.
    """
    stars = pinned(links.where("a <> b")
                   .select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("low"))
                   .distinct())
    while not _is_settled(stars):
        stars = pinned(_hang_lower(_hang_higher(stars)))
    return stars.select("node", F.col("low").alias("component")).unionByName(
        stars.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct())


def _is_settled(stars: DataFrame) -> bool:
    """Whether every node hangs on one other node, which hangs on none itself."""
    ends = stars.select(F.explode(F.array(
        F.struct(F.col("node").alias("id"), F.lit(1).alias("hangs"), F.lit(0).alias("holds")),
        F.struct(F.col("low").alias("id"), F.lit(0).alias("hangs"), F.lit(1).alias("holds")))).alias("end"))
    return (ends.groupBy("end.id").agg(F.sum("end.hangs").alias("hangs"), F.max("end.holds").alias("holds"))
            .where("hangs > 1 or (hangs = 1 and holds = 1)").isEmpty())


def _hang_higher(stars: DataFrame) -> DataFrame:
    """Link every higher neighbour of a node to the smallest node next to it."""
    both = stars.unionByName(stars.select(F.col("low").alias("node"), F.col("node").alias("low")))
    least = both.groupBy("node").agg(F.min("low").alias("least"))
    return (both.join(least.hint("merge"), "node").where("low > node")
            .select(F.col("low").alias("node"), F.least("node", "least").alias("low"))
            .distinct())


def _hang_lower(stars: DataFrame) -> DataFrame:
    """Link a node and its lower neighbours to the smallest of them."""
    least = stars.groupBy("node").agg(F.min("low").alias("least"))
    moved = (stars.join(least.hint("merge"), "node").where("low <> least")
             .select(F.col("low").alias("node"), F.col("least").alias("low")))
    return moved.unionByName(least.select("node", F.col("least").alias("low"))).distinct()
