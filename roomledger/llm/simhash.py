"""SimHash fingerprints and near-duplicate groups by ball hashing.

Texts are cut into shingles of consecutive words; a fingerprint bit is set if
it is set in more than half of the shingles' 64-bit hashes.  Two texts are
linked if their fingerprints differ in few bits.

Links are found by meeting in the middle: two fingerprints at a distance of at
most three have a common variant within half of it.  Three is odd, so one
third of the bits is masked out in turn: at least one masking hides one of the
differing bits, and the other two meet when each fingerprint emits itself and
every variant with one flipped bit.  Fingerprints that share a key are
verified.  Keys shared by more than two fingerprints would need a comparison
of all pairs; their fingerprints instead emit every variant within two flipped
bits, where whoever is within two flips of a variant is certainly linked to
whoever is within one, so links go to one hub and no pair is compared.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from roomledger.llm.common import connected_components, pinned, size_checked, spread

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
#: Shingle hashes whose bits are counted at a time.
_BLOCK = 1 << 15
_BITS = 64


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit fingerprint of a text, unsigned; 0 for a text without words.

    A-Z are lower-cased and words are separated by ASCII white space.  A text
    with fewer words than a shingle is one shingle.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    total = max(1, len(words) - shingle_words + 1)
    digest, ones = xxhash.xxh64_intdigest, np.zeros(_BITS, dtype=np.int64)
    for start in range(0, total, _BLOCK):
        hashes = np.array([digest(b" ".join(words[i:i + shingle_words]), HASH_SEED)
                           for i in range(start, min(start + _BLOCK, total))], dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > total, bitorder="little").view("<u8")[0])


@F.pandas_udf(LongType())
def fingerprint_column(texts: pd.Series) -> pd.Series:
    """Fingerprints of whole texts as signed 64-bit numbers."""
    return pd.Series(np.array([fingerprint(t) for t in texts], dtype=np.uint64).view(np.int64))


#: Masks that keep all but one third of the bits: 0-20, 21-41 or 42-63 are hidden.
_KEEP = [~((1 << 21) - 1), ~(((1 << 21) - 1) << 21), (1 << 42) - 1]
#: Every single bit of a fingerprint, as SQL.
_SINGLE_BITS = "transform(sequence(0, 63), i -> shiftleft(1L, i))"
#: What to keep and which bit to flip, if any, for the variants within half of the distance.
_MASKED_FLIPS = f"""flatten(transform(array({", ".join(f"{k}L" for k in _KEEP)}), keep ->
    transform(concat(array(0L), filter({_SINGLE_BITS}, bit -> (bit & keep) <> 0)),
              flip -> struct(keep, flip))))"""
#: All flips of up to two bits.
_DOUBLE_FLIPS = """concat(array(0L), flatten(transform(sequence(0, 63), i ->
    transform(sequence(i, 63), j -> shiftleft(1L, i) | shiftleft(1L, j)))))"""


def close_pairs(prints: DataFrame) -> DataFrame:
    """Links ``(a, b)`` that join all distinct ``fp`` at most three bits apart.

    Every link is at most three bits long, and two fingerprints that close are
    always connected, if not always directly.
    """
    variants = spread(prints.select("fp")).select("fp", F.explode(F.expr(_MASKED_FLIPS)).alias("m")).select(
        F.col("fp").bitwiseAND(F.col("m.keep")).bitwiseXOR(F.col("m.flip")).alias("key"), "fp")
    met = (variants.repartition("key").groupBy("key")
           .agg(F.count(F.lit(1)).alias("n"), F.min("fp").alias("a"), F.max("fp").alias("b"))
           .where("n > 1"))
    met = pinned(met)
    pairs = met.where((F.col("n") == 2) & _within("a", "b")).select("a", "b").distinct()
    crowded = (variants.join(size_checked(met.where("n > 2").select("key")), "key", "left_semi")
               .select("fp").distinct())
    return pairs.unionByName(_hub_links(crowded))


def _within(a: str, b: str):
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b))) <= MAX_DISTANCE


def _hub_links(prints: DataFrame) -> DataFrame:
    """Links of each fingerprint to one hub per variant, which it is surely close to."""
    around = (spread(prints).select("fp", F.explode(F.expr(_DOUBLE_FLIPS)).alias("flip"))
              .select(F.col("fp").bitwiseXOR(F.col("flip")).alias("variant"), "fp", "flip"))
    hubs = around.where(F.bit_count("flip") <= 1).groupBy("variant").agg(F.min("fp").alias("b"))
    return (around.join(hubs.hint("merge"), "variant").where("fp <> b")
            .select(F.col("fp").alias("a"), "b").distinct())


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id, fingerprint, component_id, text_key``.

    ``component_id`` is the smallest id among all documents reachable over
    links, itself included; it is NULL only if none of them has an id.  Texts
    without words have fingerprint zero and are linked like any other.
    ``text_key`` is a hash of the text that tells rows with one id apart.
    """
    prints = pinned(docs.select("doc_id", F.xxhash64("text").alias("text_key"),
                                fingerprint_column("text").alias("fp")))
    classes = prints.groupBy("fp").agg(F.min("doc_id").alias("first_id"))
    found = connected_components(close_pairs(classes))
    roots = pinned(classes.join(found, classes["fp"] == found["node"])
                   .select("fp", "first_id", "component"))
    groups = roots.join(roots.groupBy("component").agg(F.min("first_id").alias("component_id")),
                        "component").select("fp", "component_id")
    named = (classes.join(groups, "fp", "left")
             .select("fp", F.coalesce("component_id", "first_id").alias("component_id")))
    return prints.join(named, "fp", "left").select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id", "text_key")


def keep_one_of_each_group(docs: DataFrame) -> DataFrame:
    """``docs`` with one document left of each near-duplicate group: its smallest id.

    Documents without an id cannot stand for a group; they stay if no document
    with an id is close to them, and repeated rows are reduced to one.
    """
    groups = near_duplicate_groups(docs)
    first = (groups.groupBy("component_id", F.when(F.col("component_id").isNull(), F.col("fingerprint")))
             .agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_key")).alias("first"))
             .select(F.col("first.doc_id").alias("kept_id"), F.col("first.text_key").alias("kept_key")))
    keyed = docs.withColumn("kept_text_key", F.xxhash64("text"))
    return (keyed.join(first, keyed["doc_id"].eqNullSafe(first["kept_id"])
                       & (keyed["kept_text_key"] == first["kept_key"]), "left_semi")
            .dropDuplicates(["doc_id", "kept_text_key"]).drop("kept_text_key"))
