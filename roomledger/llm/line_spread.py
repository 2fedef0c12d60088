"""Cross-site boilerplate: lines that many sites repeat are removed from the documents.

Every line is hashed; one HyperLogLog sketch per line counts the sites it
occurs on, and the sketches merge in the aggregation, so no line's sites are
ever gathered.  Lines whose estimate lies near the limit get an exact distinct
count.  Removal needs only built-in functions.

A text that would lose most of its characters may be a copy, whose lines are on
many sites only for that.  It loses just the lines that are on enough sites
without such texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomledger.llm.common import WHITE_SPACE, carried, pinned, size_checked, text_key

#: Sites a line must occur on to be boilerplate.
MIN_SITES = 5
#: Relative distance from the limit within which an estimate isn't trusted.
DOUBT = 0.25
#: A document may be a copy of another one if more of its characters than this would go.
MAX_REMOVED_SHARE = 0.5
_LOG_REGISTERS = 10


def line_key(line: Column) -> Column:
    """Hash of a line without regard to case and surrounding white space."""
    return F.xxhash64(F.lower(F.btrim(line, F.lit(WHITE_SPACE))))


def _lines(text: Column) -> Column:
    """Lines with at least one character that isn't white space."""
    return F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(WHITE_SPACE)) != "")


def _line_keys(docs: DataFrame, *columns: Column) -> DataFrame:
    """One row for each different line of a document."""
    return docs.select(*columns, F.explode(F.array_distinct(F.transform(_lines(F.col("text")), line_key)))
                       .alias("line"))


def boilerplate_lines(docs: DataFrame, site: str = "source", min_sites: int = MIN_SITES) -> DataFrame:
    """Keys of the lines found on at least ``min_sites`` sites, as ``(line)``.

    Documents without a site count for none.
    """
    return _on_many_sites(_line_keys(docs, F.col(site).cast("string").alias("site")), min_sites)


def _on_many_sites(placed: DataFrame, min_sites: int) -> DataFrame:
    """Lines that ``(site, line)`` rows place on at least ``min_sites`` sites, as ``(line)``."""
    placed = placed.where("site is not null")
    spread = pinned(placed.groupBy("line")
                    .agg(F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(_LOG_REGISTERS))).alias("sites"))
                    .where(F.col("sites") >= min_sites * (1 - DOUBT)))
    doubtful = spread.where(F.col("sites") <= min_sites * (1 + DOUBT)).select("line")
    exact = (placed.join(size_checked(doubtful), "line", "left_semi").distinct()
             .groupBy("line").agg(F.count(F.lit(1)).alias("sites")).where(F.col("sites") >= min_sites))
    return (spread.where(F.col("sites") > min_sites * (1 + DOUBT)).select("line")
            .unionByName(exact.select("line")))


def _lines_to_remove(docs: DataFrame, site: str, min_sites: int) -> DataFrame:
    """``(boilerplate_text_key, boilerplate_keys)`` of the texts that lose lines."""
    docs = docs.where("text <> ''")
    key = text_key().alias("boilerplate_text_key")
    listed = (_line_keys(docs, key).join(size_checked(pinned(boilerplate_lines(docs, site, min_sites))), "line")
              .groupBy("boilerplate_text_key").agg(F.collect_set("line").alias("boilerplate_keys")))
    # Keys and lengths of the lines are enough to tell how much would go; the texts stay where they are.
    sized = F.transform(_lines(F.col("text")), lambda x: F.struct(
        line_key(x).alias("line"), (F.length(x) + 1).alias("chars")))
    gone = F.aggregate("sized", F.lit(0), lambda total, x: total + F.when(
        F.array_contains("boilerplate_keys", x.line), x.chars).otherwise(0))
    marked = pinned(docs.select(key, F.col(site).cast("string").alias("site"), F.length("text").alias("chars"),
                                sized.alias("sized"))
                    .join(listed, "boilerplate_text_key")
                    .select("boilerplate_text_key", "site", "boilerplate_keys",
                            (gone > MAX_REMOVED_SHARE * F.col("chars")).alias("maybe_copy")))
    pages = marked.where("not maybe_copy")
    own = pinned(_on_many_sites(pages.select("site", F.explode("boilerplate_keys").alias("line")), min_sites))
    copies = marked.where("maybe_copy").groupBy("boilerplate_text_key").agg(
        F.first("boilerplate_keys").alias("boilerplate_keys"))
    return (pages.groupBy("boilerplate_text_key").agg(F.first("boilerplate_keys").alias("boilerplate_keys"))
            .unionByName(copies.select("boilerplate_text_key", F.explode("boilerplate_keys").alias("line"))
                         .join(own, "line")
                         .groupBy("boilerplate_text_key").agg(F.collect_set("line").alias("boilerplate_keys"))))


def remove_boilerplate(docs: DataFrame, site: str = "source", min_sites: int = MIN_SITES) -> DataFrame:
    """``docs`` without their boilerplate lines, with ``n_lines`` and ``n_removed_lines``.

    The other columns, row count and order of lines stay; blank lines stay,
    too.  Columns with the names of the two counts are replaced.  NULL and
    empty texts are returned as they are, with no lines.
    """
    keyed = docs.select(carried(docs), "text", text_key().alias("boilerplate_text_key")).join(
        _lines_to_remove(docs, site, min_sites), "boilerplate_text_key", "left")
    kept = F.filter(F.split("text", "\n"), lambda x: ~F.array_contains("boilerplate_keys", line_key(x)))
    goes = F.col("boilerplate_keys").isNotNull()
    out = keyed.withColumn("left_text", F.when(goes, F.array_join(kept, "\n")).otherwise(F.col("text")))
    counts = {"n_lines": F.when(F.col("text").isNull(), 0).otherwise(F.size(_lines(F.col("text")))),
              "n_left": F.when(goes, F.size(_lines(F.col("left_text"))))}
    own = [c for c in docs.columns if c not in ("n_lines", "n_removed_lines")]
    return out.withColumns(counts).select(
        *[(F.col("left_text") if c == "text" else F.col("doc")[c]).alias(c) for c in own], "n_lines",
        F.when(goes, F.col("n_lines") - F.col("n_left")).otherwise(0).alias("n_removed_lines"))
