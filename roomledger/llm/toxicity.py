"""Toxicity scores from character n-grams weighted by naive Bayes log-count ratios.

A text is described by which of its character n-grams (3 to 5 characters,
lower case, hashed to buckets) occur in it.  Each feature is scaled by the
logarithm of how much more often it occurs in toxic than in clean training
texts, and a logistic regression is fitted on the scaled features.  The
n-grams make the score robust to inflected, glued or misspelt insults.

Fitting uses a bounded sample of the labelled texts (``MAX_TRAINING_TEXTS``);
scoring is one pass over the documents without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomledger.llm.common import hash_slot

#: Labelled texts a model is fitted on at most; a larger set is sampled by key.
MAX_TRAINING_TEXTS = 20_000
#: Features kept: those that tell the classes apart best.
MAX_FEATURES = 8_192
NGRAM_SIZES = (3, 4, 5)
BUCKET_BITS = 18
#: Characters hashed at a time, so that a very long text needs little memory.
SLICE_CHARS = 1 << 20
_SAMPLE_PARTITIONS = 12
#: Training texts whose features are unfolded at a time in a gradient step.
_TEXTS_TOGETHER = 500
_MULTIPLIERS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F, 0x165667B1], dtype=np.uint32)


@dataclass(frozen=True)
class ToxicityModel:
    """Selected n-gram buckets, their weights and the intercept."""

    buckets: np.ndarray
    weights: np.ndarray
    intercept: float


def ngram_buckets(text: str) -> Iterator[np.ndarray]:
    """Bucket of every character n-gram of ``text``, by size and slice."""
    longest = max(NGRAM_SIZES)
    text = text.lower()
    for start in range(0, len(text), SLICE_CHARS):
        codes = np.frombuffer(text[start:start + SLICE_CHARS + longest - 1]
                              .encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        for size in NGRAM_SIZES:
            places = len(codes) - size + 1
            if places <= 0:
                continue
            mixed = codes[:places] * _MULTIPLIERS[0]
            for k in range(1, size):
                mixed += codes[k:k + places] * _MULTIPLIERS[k]
            mixed ^= mixed >> np.uint32(15)
            mixed *= np.uint32(0x2C1B3C6D + 2 * size)
            yield mixed >> np.uint32(32 - BUCKET_BITS)


def _present(text: str | None, position: np.ndarray) -> np.ndarray:
    """Distinct selected features in a text; ``position`` maps buckets to features or -1."""
    found = [hit[hit >= 0] for hit in (position[b] for b in ngram_buckets(text or ""))]
    return np.unique(np.concatenate(found)) if found else np.empty(0, dtype=np.int32)


def _positions(buckets: np.ndarray) -> np.ndarray:
    position = np.full(1 << BUCKET_BITS, -1, dtype=np.int32)
    position[buckets] = np.arange(len(buckets), dtype=np.int32)
    return position


def labelled_sample(docs: DataFrame, labels: DataFrame,
                    max_texts: int = MAX_TRAINING_TEXTS) -> DataFrame:
    """Texts with their label: ``(text, toxic)``, about ``max_texts`` rows at most.

    ``labels`` holds ``doc_id`` and ``toxic`` (0 or 1).  Repeated labels of a
    document count as toxic if one of them is; missing ones are ignored.  The
    sample is drawn by a hash of the id, so it is the same on every run, and
    only its ids and labels are broadcast.
    """
    known = (labels.where("doc_id is not null and toxic is not null")
             .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic")))
    total = known.count()
    slots = 1_000_000
    kept = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(slots))
                       < F.lit(int(slots * min(1.0, max_texts / max(total, 1)))))
    return docs.select("doc_id", "text").join(F.broadcast(kept), "doc_id").select("text", "toxic")


def fit(sample: DataFrame) -> ToxicityModel:
    """Fit a model on ``(text, toxic)`` rows; the caller bounds their number.

    Without texts of both classes the model gives every text the share of
    toxic texts (0 if there is none).
    """
    sample = sample.repartition(_SAMPLE_PARTITIONS).persist()
    try:
        counts = np.zeros((2, 1 << BUCKET_BITS), dtype=np.int64)
        texts = np.zeros(2, dtype=np.int64)
        for row in sample.mapInPandas(_count_buckets, "counts binary, texts binary").toLocalIterator():
            counts += np.frombuffer(row["counts"], dtype=np.int32).reshape(2, -1)
            texts += np.frombuffer(row["texts"], dtype=np.int64)
        if not texts.all():
            return ToxicityModel(np.empty(0, np.int64), np.empty(0), -30.0 if not texts[1] else 30.0)
        buckets, ratios = _select(counts, texts)
        position = _positions(buckets)

        def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                yield pd.DataFrame({
                    "toxic": batch["toxic"],
                    "features": [_present(t, position).astype(np.uint16).tobytes() for t in batch["text"]]})

        rows = sample.mapInPandas(features, "toxic int, features binary").collect()
    finally:
        sample.unpersist()
    weights, intercept = _logistic([np.frombuffer(r["features"], dtype=np.uint16) for r in rows],
                                   np.array([r["toxic"] for r in rows], dtype=float), ratios)
    return ToxicityModel(buckets, weights * ratios, intercept)


def _count_buckets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Texts of each class that hold a bucket, for one partition."""
    counts = np.zeros((2, 1 << BUCKET_BITS), dtype=np.int32)
    texts = np.zeros(2, dtype=np.int64)
    for batch in batches:
        for text, toxic in zip(batch["text"], batch["toxic"]):
            seen = np.zeros(1 << BUCKET_BITS, dtype=bool)
            for buckets in ngram_buckets(text or ""):
                seen[buckets] = True
            counts[toxic] += seen
            texts[toxic] += 1
    yield pd.DataFrame({"counts": [counts.tobytes()], "texts": [texts.tobytes()]})


def _select(counts: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The buckets that separate the classes best, with their log-count ratios."""
    share = (counts + 1.0) / (texts[:, None] + 2.0)
    ratio = np.log(share[1] / share[0])
    overall = (counts.sum(0) + 1.0) / (texts.sum() + 2.0)
    spread = np.sqrt(overall * (1 - overall) * (1.0 / texts).sum())
    evidence = np.where(counts.sum(0) >= 5, np.abs(share[1] - share[0]) / np.maximum(spread, 1e-9), 0)
    best = np.argsort(-evidence, kind="stable")[:MAX_FEATURES]
    best = np.sort(best[evidence[best] > 3])
    return best, ratio[best]


def _sums(present: list[np.ndarray], products: np.ndarray) -> np.ndarray:
    """Sum of ``products`` over the features of each text."""
    sizes = np.array([len(p) for p in present])
    filled, sums = np.flatnonzero(sizes), np.zeros(len(present))
    if len(filled):
        starts = np.concatenate([[0], np.cumsum(sizes[filled])[:-1]]).astype(np.int64)
        sums[filled] = np.add.reduceat(products[np.concatenate(present)], starts)
    return sums


def _logistic(present: list[np.ndarray], toxic: np.ndarray, ratios: np.ndarray,
              penalty: float = 1e-4, passes: int = 200) -> tuple[np.ndarray, float]:
    """Logistic regression on features ``ratios[f]``, by accelerated gradient steps.

    A step goes through the texts in blocks, so that beside ``present`` it
    needs the same memory for any number of texts.
    """
    blocks = [slice(first, first + _TEXTS_TOGETHER) for first in range(0, len(present), _TEXTS_TOGETHER)]
    values = ratios.astype(np.float32)

    def by_text(products: np.ndarray) -> np.ndarray:
        return np.concatenate([_sums(present[block], products) for block in blocks])

    def by_feature(errors: np.ndarray) -> np.ndarray:
        sums = np.zeros(len(ratios))
        for block in blocks:
            columns = np.concatenate(present[block]).astype(np.intp)
            repeated = np.repeat(errors[block], [len(p) for p in present[block]])
            np.add.at(sums, columns, (values[columns] * repeated).astype(float))
        return sums

    norm = by_text(values * values).mean() + 1.0
    weights, bias = np.zeros(len(ratios)), 0.0
    ahead, ahead_bias = weights, bias
    for step in range(1, passes + 1):
        margin = by_text(values * ahead.astype(np.float32)) + ahead_bias
        error = 1 / (1 + np.exp(-np.clip(margin, -30, 30))) - toxic
        slope = by_feature(error.astype(np.float32)) / len(toxic) + penalty * ahead
        new, new_bias = ahead - 2 / norm * slope, ahead_bias - 2 / norm * error.mean() * 4
        momentum = step / (step + 3)
        ahead, ahead_bias = new + momentum * (new - weights), new_bias + momentum * (new_bias - bias)
        weights, bias = new, new_bias
    return weights, float(bias)


def score_column(model: ToxicityModel):
    """A column function: text to the probability (0 to 1) that it is toxic.

    NULL counts as an empty text, whose score comes from the intercept alone.
    """
    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        position = _positions(model.buckets)
        for batch in texts:
            margins = np.array([model.weights[_present(t, position)].sum() for t in batch], dtype=float)
            yield pd.Series(1 / (1 + np.exp(-np.clip(margins + model.intercept, -30, 30))))
    return score


def toxicity_scores(docs: DataFrame, labels: DataFrame, threshold: float = 0.7,
                    folds: int = 3, held_out_fold: int = 1) -> DataFrame:
    """Score every document with a model that never saw the held-out fold.

    Returns ``docs`` with ``held_out``, ``score`` and ``predicted`` (1 from
    ``threshold``); columns of ``docs`` with these names are replaced.  A
    document without an id is never held out and never trained on.
    """
    fold = hash_slot(F.col("doc_id"), folds)
    model = fit(labelled_sample(docs, labels.where(fold != held_out_fold)))
    score = score_column(model)
    return (docs.withColumn("held_out", F.coalesce(fold == held_out_fold, F.lit(False)))
            .withColumn("score", score(F.col("text")))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))
