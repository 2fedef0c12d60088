"""Spelling variants: words one letter apart, grouped under their most frequent form.

Words one edit apart have nearly the same letters: the squared distance between
their letter counts is 2 if a letter was replaced and 1 if one was added.  So
the words are dealt into blocks by how many letters of four kinds they hold,
and only blocks that one edit can connect are compared.  A product of two
blocks' letter counts gives all squared distances at once; pairs at most two
apart are verified letter by letter.  Each comparison returns one row for a
word, with the number of its neighbours and the best of them, never its pairs.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomledger.llm.common import arrow_batch_rows, pinned, size_checked

MIN_LETTERS = 5
MIN_OCCURRENCES = 3
#: How many times as frequent as a word its form must be.
FORM_RATIO = 2
#: Letters of words; each has one byte in Latin-1.
_RUN = re.compile("[A-Za-zÀ-ÿ]+")
_LETTERS = [*map(chr, range(ord("a"), ord("z") + 1)), *map(chr, range(0xC0, 0x100))]
_KINDS = 4
#: Letters of the words that are compared at a time with those of another block.
_BLOCK_LETTERS = 1 << 16
#: Texts passed to a task at a time, different words that it counts before it passes their counts on, and rows
#: of a product at a time.
_TEXTS_TOGETHER, _COUNTED, _ROWS = 500, 250_000, 512


def ascii_lower(text: str) -> str:
    """``text`` with A-Z in lower case and all other characters as they are."""
    return text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")


def word_counts(docs: DataFrame, min_letters: int = MIN_LETTERS, min_occurrences: int = MIN_OCCURRENCES) -> DataFrame:
    """``(word, n)`` for the words of all texts that are long and frequent enough.

    A NULL text has no words.  Repeated rows count each time.
    """
    def emit(counts: Counter[str]) -> pa.RecordBatch:
        words = [w for w in counts if len(w) >= min_letters]
        return pa.RecordBatch.from_arrays([pa.array(words, pa.string()),
                                           pa.array([counts[w] for w in words], pa.int64())], ["word", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column(0):
                counts.update(_RUN.findall(ascii_lower(text.as_py() or "")))
                if len(counts) >= _COUNTED:
                    yield emit(counts)
                    counts = Counter()
        yield emit(counts)

    return (docs.select("text").mapInArrow(count, "word string, n bigint")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_occurrences))


def _kind_counts(word: Column) -> Column:
    """How many letters of each kind a word has; all words of a block agree in this."""
    kinds = ["".join(_LETTERS[kind::_KINDS]) for kind in range(_KINDS)]
    return F.array(*[F.length(word) - F.length(F.translate(word, letters, "")) for letters in kinds])


def _reachable() -> list[list[int]]:
    """What one edit can add to a block's counts, with one of two opposite directions left out."""
    unit = np.eye(_KINDS, dtype=int)
    return [[0] * _KINDS, *unit.tolist(), *[(unit[i] - unit[j]).tolist() for i in range(_KINDS) for j in range(i)]]


def _blocks(words: DataFrame) -> DataFrame:
    """One row for each block of words, large ones cut in parts: ``kinds, part, letters, counts``.

    ``letters`` holds the words in code-point order without anything between them.
    """
    placed = words.withColumn("kinds", _kind_counts(F.col("word")))
    parts = placed.groupBy("kinds").agg(
        F.ceil(F.sum(F.length("word")) / _BLOCK_LETTERS).cast("int").alias("parts"))
    return (placed.join(size_checked(parts), "kinds")
            .groupBy("kinds", F.pmod(F.xxhash64("word"), F.col("parts")).cast("int").alias("part"))
            .agg(F.array_sort(F.collect_list(F.struct("word", "n"))).alias("sorted"))
            .select("kinds", "part", F.array_join("sorted.word", "").alias("letters"), F.col("sorted.n").alias("counts")))


def _letter_counts(codes: np.ndarray, letters: np.ndarray) -> np.ndarray:
    """How often each of ``letters`` occurs in each row of codes."""
    column = np.zeros(256, dtype=np.int64)
    column[letters] = np.arange(len(letters))
    places = column[codes] + np.arange(len(codes))[:, None] * len(letters)
    return np.bincount(places.ravel(), minlength=len(codes) * len(letters)).reshape(len(codes), -1)


def _one_edit(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether rows of codes are one edit apart; those of ``b`` are as long or one letter longer."""
    if a.shape[1] == b.shape[1]:
        return (a != b).sum(1) == 1
    begins = np.logical_and.accumulate(a == b[:, :-1], axis=1).sum(1)
    ends = np.logical_and.accumulate((a == b[:, 1:])[:, ::-1], axis=1).sum(1)
    return begins + ends >= a.shape[1]


def near_pairs(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indexes of all pairs of rows one edit apart; those of ``b`` are as long or one letter longer."""
    letters = np.unique(np.concatenate([np.unique(a), np.unique(b)]))
    # Sums of squares of letter counts are exact in 32-bit floats up to 2048 letters.
    kind = np.float32 if b.shape[1] <= 2048 else np.float64
    left, right = _letter_counts(a, letters).astype(kind), _letter_counts(b, letters).astype(kind)
    # With the squared lengths as two more columns, the product is the squared distance itself.
    left = np.column_stack([-2 * left, (left ** 2).sum(1), np.ones(len(left), kind)])
    right = np.column_stack([right, np.ones(len(right), kind), (right ** 2).sum(1)]).T
    distance, found = 2 - (b.shape[1] - a.shape[1]), []
    for start in range(0, len(a), _ROWS):
        # Flat places are found several times faster than pairs of indexes.
        i, j = np.divmod(np.flatnonzero(left[start:start + _ROWS] @ right == distance), len(b))
        real = _one_edit(a[i + start], b[j])
        found.append((i[real] + start, j[real]))
    return tuple(np.concatenate(side) for side in zip(*found))


def _neighbours(i: np.ndarray, j: np.ndarray, words: list[str], others: list[str], counts: np.ndarray) -> tuple:
    """For each word ``i`` the number of its neighbours ``j`` and the most frequent, smallest one."""
    order = np.lexsort((j, -counts[j], i))
    i, j = i[order], j[order]
    word, first, near = np.unique(i, return_index=True, return_counts=True)
    best = j[first]
    return [words[k] for k in word], near, counts[best], [others[k] for k in best]


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        # One batch out for each one in: most pairs of blocks find few words.
        found: list[tuple] = [([], [], [], [])]
        for row in zip(*(batch.column(c) for c in ("a_letters", "a_counts", "b_letters", "b_counts", "same"))):
            texts, counts = [row[0].as_py(), row[2].as_py()], [row[k].values.to_numpy() for k in (1, 3)]
            words = [[t[k:k + len(t) // len(n)] for k in range(0, len(t), len(t) // len(n))]
                     for t, n in zip(texts, counts)]
            codes = [np.frombuffer(t.encode("latin-1"), np.uint8).reshape(len(n), -1) for t, n in zip(texts, counts)]
            i, j = near_pairs(*codes)
            if len(i):
                found.append(_neighbours(i, j, *words, counts[1]))
                if not row[4].as_py():
                    found.append(_neighbours(j, i, *words[::-1], counts[0]))
        columns = [[value for part in column for value in part] for column in zip(*found)]
        yield pa.RecordBatch.from_arrays(
            [pa.array(column, kind) for column, kind in zip(columns, (pa.string(), pa.int64(), pa.int64(), pa.string()))],
            ["word", "near", "form_n", "form"])


def near_words(words: DataFrame) -> DataFrame:
    """``word, near, form_n, form`` for words with neighbours one edit away, from ``(word, n)`` rows.

    ``near`` counts the neighbours; ``form`` is the most frequent one, the first in code-point order among equals.
    """
    blocks = pinned(_blocks(words))
    numbers = blocks.select(F.col("kinds").alias("b_kinds"), F.col("part").alias("b_part"))
    steps = F.array(*[F.array(*map(F.lit, step)) for step in _reachable()])
    towards = blocks.select("*", F.explode(steps).alias("step")).select(
        F.zip_with("kinds", "step", lambda x, y: x + y).alias("b_kinds"),
        *[F.col(c).alias(f"a_{c}") for c in blocks.columns])
    pairs = (towards.join(size_checked(numbers), "b_kinds")
             .where("a_kinds <> b_kinds or a_part <= b_part")
             .join(blocks.select(*[F.col(c).alias(f"b_{c}") for c in blocks.columns]).hint("shuffle_hash"),
                   ["b_kinds", "b_part"])
             .select("a_letters", "a_counts", "b_letters", "b_counts",
                     ((F.col("a_kinds") == F.col("b_kinds")) & (F.col("a_part") == F.col("b_part"))).alias("same")))
    found = pairs.mapInArrow(_compare, "word string, near bigint, form_n bigint, form string")
    return (found.groupBy("word")
            .agg(F.sum("near").alias("near"), F.min(F.struct((-F.col("form_n")).alias("rank"), "form")).alias("best"))
            .select("word", "near", (-F.col("best.rank")).alias("form_n"), "best.form"))


def _roots(forms: DataFrame) -> DataFrame:
    """``(word, root)``: where the forms of ``(word, root)`` rows lead in the end.

    A form is more frequent than its word, so there are no circles, and each pass doubles the steps taken.
    """
    while True:
        ahead = forms.select(F.col("word").alias("root"), F.col("root").alias("next"))
        forms = pinned(forms.join(ahead, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        if forms.where("moved").isEmpty():
            return forms.select("word", "root")
        forms = forms.select("word", "root")


def spelling_variants(docs: DataFrame, min_letters: int = MIN_LETTERS, min_occurrences: int = MIN_OCCURRENCES,
                      ratio: float = FORM_RATIO) -> DataFrame:
    """One row per word of the texts: ``word, form, root, n, n_near, form_n``.

    A word's ``form`` is the most frequent word one edit away, if that occurs
    at least ``ratio`` times as often; ``root`` is the last of a chain of
    forms.  Only the ``text`` of ``docs`` is read.  Without words there are no rows.
    """
    with arrow_batch_rows(docs.sparkSession, _TEXTS_TOGETHER):
        words = pinned(word_counts(docs, min_letters, min_occurrences))
    near = near_words(words)
    holds = F.col("form_n") >= ratio * F.col("n")
    formed = pinned(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("near", F.lit(0)).alias("n_near"),
        F.when(holds, F.col("form")).alias("form"), F.when(holds, F.col("form_n")).alias("form_n")))
    roots = _roots(formed.where("form is not null").select("word", F.col("form").alias("root")))
    return (formed.join(roots, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
