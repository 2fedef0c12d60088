"""Language identification by rank-order profiles of character n-grams.

A language's profile ranks its most frequent n-grams (1 to 3 letters, spaces
as word ends).  A document's own most frequent n-grams are compared with each
profile: the distance is the sum of how far each n-gram is out of its place,
and the nearest language wins.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Labelled texts a language's profile is learned from, about; more are sampled by hash.
MAX_TEXTS_PER_LANGUAGE = 5_000
_HASH_SLOTS = 1 << 40
PROFILE_SIZE = 400
DOCUMENT_NGRAMS = 300
UNKNOWN = "und"
BUCKETS = 1 << 16
_SLICE_CHARS = 1 << 20
_SAMPLE_PARTITIONS = 12
_MULTIPLIERS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], dtype=np.uint32)


@dataclass(frozen=True)
class Profiles:
    """Languages in alphabetical order and the n-gram buckets of each, most frequent first."""

    languages: list[str]
    ranked: list[np.ndarray]


def _letters() -> np.ndarray:
    return np.array([chr(c).isalpha() for c in range(BUCKETS)])


def ngram_counts(text: str, letters: np.ndarray) -> np.ndarray:
    """How often each n-gram bucket occurs; whatever isn't a letter counts as one space."""
    counts = np.zeros(BUCKETS, dtype=np.int64)
    text, tail = text.lower(), np.empty(0, dtype=np.uint32)
    for start in range(0, len(text), _SLICE_CHARS):
        end = start + _SLICE_CHARS
        codes = np.frombuffer(text[start:end].encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        codes = np.where(letters[np.minimum(codes, BUCKETS - 1)], codes, np.uint32(32))
        gap = codes == 32
        codes = codes[~(gap & np.concatenate([[start == 0 or tail[-1] == 32], gap[:-1]]))]
        # A slice begins with the end of the one before it, whose n-grams aren't counted again.
        codes = np.concatenate([tail if start else [32], codes, [32] if end >= len(text) else []]).astype(np.uint32)
        mixed = np.zeros(len(codes), dtype=np.uint32)
        for size, multiplier in enumerate(_MULTIPLIERS, 1):
            places = len(codes) - size + 1
            if places <= 0:
                break
            mixed = mixed[:places] + codes[size - 1:] * multiplier
            fresh = mixed[max(0, len(tail) - size + 1):]
            bucket = ((fresh ^ (fresh >> np.uint32(15))) * np.uint32(0x2C1B3C6D)) >> np.uint32(16)
            counts += np.bincount(bucket, minlength=BUCKETS)
        tail = codes[1 - len(_MULTIPLIERS):]
    return counts


def most_frequent(counts: np.ndarray, size: int) -> np.ndarray:
    """Buckets by falling count, ties by bucket."""
    found = np.flatnonzero(counts)
    return found[np.argsort(-counts[found], kind="stable")[:size]]


def learn(labelled: DataFrame) -> Profiles:
    """Profiles from ``(text, lang)`` rows; rows without text or language are ignored.

    Every language is sampled by itself, so rare ones keep all their texts.
    """
    known = labelled.where("text is not null and lang is not null").select(
        "text", "lang", F.pmod(F.xxhash64("text"), F.lit(_HASH_SLOTS)).alias("slot"))
    sizes = known.groupBy("lang").agg(F.count(F.lit(1)).alias("texts"), F.min("slot").alias("first")).collect()
    # The first slot is always in, should a language have one text in very many copies.
    ends = [(r.lang, max(r.first + 1, _HASH_SLOTS * MAX_TEXTS_PER_LANGUAGE // max(r.texts, MAX_TEXTS_PER_LANGUAGE)))
            for r in sizes]
    limits = labelled.sparkSession.createDataFrame(ends, "lang string, slot_end bigint")
    sample = (known.join(F.broadcast(limits), "lang").where("slot < slot_end").select("text", "lang")
              .repartition(_SAMPLE_PARTITIONS))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        letters, totals = _letters(), defaultdict(lambda: np.zeros(BUCKETS, dtype=np.int64))
        for batch in batches:
            for text, lang in zip(batch["text"], batch["lang"]):
                totals[lang] += ngram_counts(text, letters)
        if totals:
            yield pd.DataFrame({"lang": list(totals), "counts": [c.tobytes() for c in totals.values()]})

    totals: dict[str, np.ndarray] = {}
    for row in sample.mapInPandas(count, "lang string, counts binary").toLocalIterator():
        totals[row["lang"]] = totals.get(row["lang"], 0) + np.frombuffer(row["counts"], dtype=np.int64)
    languages = sorted(totals)
    return Profiles(languages, [most_frequent(totals[x], PROFILE_SIZE) for x in languages])


def language_column(profiles: Profiles):
    """A column function: text to ``struct<lang, score>``.

    ``score`` is 1 for a text whose n-grams are all in their place.  NULL and
    texts without a letter are ``und`` with score 0, as is every text if no
    language was learned.
    """
    @F.pandas_udf("struct<lang:string,score:double>")
    def identify(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        letters = _letters()
        place = np.full((len(profiles.languages), BUCKETS), PROFILE_SIZE, dtype=np.int32)
        for row, ranked in enumerate(profiles.ranked):
            place[row, ranked] = np.arange(len(ranked))

        def nearest(text: str | None) -> tuple[str, float]:
            if not text or not profiles.languages or not any(map(str.isalpha, text)):
                return UNKNOWN, 0.0
            own = most_frequent(ngram_counts(text, letters), DOCUMENT_NGRAMS)
            distance = np.abs(place[:, own] - np.arange(len(own))).sum(axis=1)
            best = int(distance.argmin())
            return profiles.languages[best], max(0.0, 1 - distance[best] / (PROFILE_SIZE * max(len(own), 1)))

        for batch in texts:
            yield pd.DataFrame([nearest(t) for t in batch], columns=["lang", "score"])
    return identify
