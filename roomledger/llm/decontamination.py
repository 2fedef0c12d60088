"""Passages of benchmark items in training texts, found by a broadcast hash set of word windows.

Every run of ten words of a benchmark item is a window; an item with fewer words
is one window.  Workers hold the windows' hashes as a flat table, slide over the
words of each text, and compare the words themselves wherever a hash is in the
table, so a hit is never a collision.  Hit passages can be cut out, and texts
that consist mostly of them dropped.

The windows are broadcast in blocks of bounded size: a larger benchmark takes
another pass over the texts for each block.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from roomledger.llm.common import pinned
from roomledger.llm.licenses import words_of

WINDOW_WORDS = 10
#: Windows that are broadcast, and held by a worker, at a time.
MAX_WINDOWS = 500_000
#: Texts of which more than this share of words belongs to benchmark items are dropped whole.
MAX_HIT_SHARE = 0.5
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
#: The same words as ``words_of`` finds, in the text as it is written.
_WORD = re.compile("[0-9A-Za-z\x80-\U0010ffff]+")
_FOUND = "struct<n_words:bigint,places:array<int>,items:array<string>>"


def window_hashes(words: list[bytes], sizes: Iterable[int]) -> Iterator[tuple[int, np.ndarray]]:
    """Hashes of all windows of each of the ``sizes``, which must rise."""
    single = np.fromiter(map(zlib.crc32, words), dtype=np.uint64, count=len(words))
    mixed, length = np.zeros(len(words), dtype=np.uint64), 0
    for size in sizes:
        if size > len(words):
            return
        while length < size:
            mixed = mixed[:len(words) - length] * _FACTOR + single[length:]
            length += 1
        yield size, mixed


def windows_of(text: str | None, window_words: int = WINDOW_WORDS) -> list[bytes]:
    """The windows of an item as words with single spaces; none if it has no words."""
    words = words_of(text)
    size = min(window_words, len(words))
    return [b" ".join(words[i:i + size]) for i in range(len(words) - size + 1)] if words else []


def window_blocks(benchmark: DataFrame, window_words: int = WINDOW_WORDS,
                  max_windows: int = MAX_WINDOWS) -> Iterator[dict[bytes, list[str]]]:
    """The benchmark's windows, each with the ids of its items, in blocks of at most ``max_windows``."""
    block: dict[bytes, list[str]] = {}
    for row in benchmark.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        for window in windows_of(row["text"], window_words):
            if len(block) >= max_windows and window not in block:
                yield block
                block = {}
            block.setdefault(window, []).append(row["item_id"])
    yield block


def _hash_table(windows: Iterable[bytes]) -> tuple[dict[int, np.ndarray], int]:
    """For each number of words, which leading bits of a hash occur; and how many bits that is."""
    split = [window.split() for window in windows]
    bits = max(16, (64 * len(split)).bit_length())
    sizes = {len(words) for words in split}
    tables = {size: np.zeros(1 << bits, dtype=bool) for size in sorted(sizes)}
    for words in split:
        for size, hashes in window_hashes(words, [len(words)]):
            tables[size][hashes >> np.uint64(64 - bits)] = True
    return tables, bits


def find_windows(words: list[bytes], windows: dict[bytes, list[str]], tables: dict[int, np.ndarray],
                 bits: int) -> tuple[np.ndarray, set[str]]:
    """Places of the words inside any of the windows, and the items whose windows occur."""
    ends, seen = None, set()
    for size, hashes in window_hashes(words, tables):
        for place in np.flatnonzero(tables[size][hashes >> np.uint64(64 - bits)]).tolist():
            window = b" ".join(words[place:place + size])
            if window in windows:
                if ends is None:
                    ends = np.zeros(len(words) + 1, dtype=np.int32)
                ends[place] += 1
                ends[place + size] -= 1
                seen.add(window)
    if ends is None:
        return np.empty(0, dtype=np.int64), set()
    return np.flatnonzero(np.cumsum(ends)), {item for window in seen for item in windows[window] if item is not None}


def _scan_column(docs: DataFrame, windows: dict[bytes, list[str]]):
    """Function from a text column to its number of words, the places of hit words and the items found."""
    shared = docs.sparkSession.sparkContext.broadcast((windows, *_hash_table(windows)))

    @F.pandas_udf(_FOUND)
    def scan(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            rows = []
            for text in batch:
                words = words_of(text)
                places, items = find_windows(words, *shared.value)
                rows.append((len(words), places, sorted(items)))
            yield pd.DataFrame(rows, columns=["n_words", "places", "items"])
    return scan


def find_passages(docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS,
                  max_windows: int = MAX_WINDOWS) -> DataFrame:
    """``docs`` with ``n_words``, ``hit_words`` (their places, rising) and ``found_items`` (ids as text, sorted).

    Columns of ``docs`` with these names are replaced; rows stay as they are,
    repeated ones included.  NULL and empty texts have no words and no hits.
    Rows of ``benchmark`` with the same ``item_id`` are one item; one without
    an id marks words but isn't listed.  Without items nothing is hit.
    """
    rows = docs.select(F.struct("*").alias("doc"), F.lit(None).cast(_FOUND).alias("found"))
    for number, windows in enumerate(window_blocks(benchmark, window_words, max_windows)):
        if number:
            # A worker holds one block at a time.
            rows = pinned(rows)
        rows = rows.withColumn("more", _scan_column(docs, windows)("doc.text"))
        if number:
            rows = rows.withColumn("more", F.struct(
                "more.n_words",
                F.array_sort(F.array_union("found.places", "more.places")).alias("places"),
                F.array_sort(F.array_union("found.items", "more.items")).alias("items")))
        rows = rows.select("doc", F.col("more").alias("found"))
    replaced = ("n_words", "hit_words", "found_items")
    return rows.select(*[F.col("doc")[c].alias(c) for c in docs.columns if c not in replaced],
                       "found.n_words", F.col("found.places").alias("hit_words"),
                       F.col("found.items").alias("found_items"))


def without_words(text: str, places: np.ndarray) -> str:
    """``text`` without the words at ``places`` and what stands between neighbouring ones."""
    hit, kept, start, previous = set(places.tolist()), [], 0, False
    for number, word in enumerate(_WORD.finditer(text)):
        if number in hit:
            if not previous:
                kept.append(text[start:word.start()])
            start = word.end()
        previous = number in hit
    return "".join([*kept, text[start:]])


@F.pandas_udf(StringType())
def _cut_column(texts: pd.Series, places: pd.Series) -> pd.Series:
    return pd.Series([without_words(t, p) if p is not None and len(p) else t for t, p in zip(texts, places)],
                     dtype=object)


def remove_passages(docs: DataFrame, benchmark: DataFrame, max_share: float = MAX_HIT_SHARE,
                    window_words: int = WINDOW_WORDS, max_windows: int = MAX_WINDOWS) -> DataFrame:
    """``docs`` without benchmark passages, and without the texts that mostly consist of them.

    All columns but ``text`` stay as they are.  Texts without a hit are
    returned unchanged, NULL and empty ones included.
    """
    found = find_passages(docs.select(F.struct("*").alias("row"), "text"), benchmark, window_words, max_windows)
    kept = found.where(F.size("hit_words") <= max_share * F.col("n_words"))
    text = _cut_column("text", "hit_words")
    return kept.withColumn("clean_text", text).select(
        *[(F.col("clean_text") if c == "text" else F.col("row")[c]).alias(c) for c in docs.columns])
