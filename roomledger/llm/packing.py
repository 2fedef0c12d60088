"""Packing of tokenized documents into training sequences of fixed capacity.

Only documents longer than a sequence are cut.  What must be packed is then
described by how many pieces there are of each length: at most ``capacity``
numbers, however many documents there are.  The plan is made from these
numbers: pieces above a third of the capacity are matched greedily, at most
two to a sequence, and smaller ones go where they leave the least room.  A
plan line covers a whole range of equal pieces, so the placement of each piece
is a join of its length and rank with a small table.
"""

from __future__ import annotations

import os
import re
import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roomledger.llm.common import pinned

CAPACITY = 1024
END_OF_TEXT = 2
#: Words whose ids a worker remembers at most, and characters of text that are tokenized together.
_REMEMBERED, _TOGETHER = 500_000, 2_000_000
#: New words that are encoded as one text; the tokenizer needs many times the memory of what it encodes.
_ENCODED = 5_000
#: Between two characters that aren't white space, a space always begins a new token.
_CUT = re.compile(r"(?<=\S)(?= \S)")
#: White space besides single spaces and line feeds between words.
_ODD_SPACE = ("  ", " \n", "\n ", "\n\n", *map(chr, (
    9, 11, 12, 13, 28, 29, 30, 31, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)))
_PIECES = "array<struct<piece:int,start:bigint,length:bigint,ids_crc32:bigint>>"
_ARROW_PIECES = pa.list_(pa.struct(
    {"piece": pa.int32(), "start": pa.int64(), "length": pa.int64(), "ids_crc32": pa.int64()}))


class TokenIds:
    """Token ids of texts as little-endian 32-bit numbers, put together from those of their words.

    A word is kept without the space before it.  One that follows a line feed
    has its own ids and is kept with the line feed, which is always a token.
    """

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        #: Texts that are one token wherever they stand, inside of words, too.
        self._added = [token.content for token in self._tokenizer.get_added_tokens_decoder().values()]
        self._line_feed = self._encode(["\n"])[0]
        self._marks = dict(zip(".,;:!?", self._encode([*".,;:!?"])))
        begins = [text.startswith(("\u0120", "\u010a")) for text, _ in
                  sorted(self._tokenizer.get_vocab().items(), key=lambda item: item[1])]
        self._begins_word = np.array(begins)
        self._known: dict[str, bytes] = {}

    def _encode(self, texts: list[str]) -> list[bytes]:
        encoded = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, dtype="<u4").tobytes() for e in encoded]

    def _encode_words(self, words: set[str]) -> dict[str, bytes]:
        """Ids of words that aren't known yet.

        Many are encoded as one text and told apart by the space or line feed
        before them.  A mark after a letter or digit is a token of its own, so
        it is left to the word without it.
        """
        known, marked = self._known, {w: w[:-1] for w in words if w[-1] in self._marks and w[-2:-1].isalnum()}
        bare = [*{marked.get(w, w) for w in words}.difference(known)]
        new = {}
        for first in range(0, len(bare), _ENCODED):
            some = bare[first:first + _ENCODED]
            ids = self._encode(["".join(w if w[0] == "\n" else " " + w for w in some)])[0]
            starts = np.flatnonzero(self._begins_word[np.frombuffer(ids, "<u4")]) * 4
            ends = [*starts[1:].tolist(), len(ids)]
            new.update((w, ids[a:b]) for w, a, b in zip(some, starts.tolist(), ends, strict=True))
        new.update({w: (new.get(body) or known[body]) + self._marks[w[-1]] for w, body in marked.items()})
        return new

    def _words(self, text: str) -> list[str] | None:
        """The words of a text with a line feed before the first; None if it has other white space or added tokens."""
        if (not text or text[0].isspace() or text[-1].isspace() or any(odd in text for odd in _ODD_SPACE)
                or any(token in text for token in self._added)):
            return None
        return ("\n" + text.replace("\n", " \n")).split(" ")

    def _odd_text(self, text: str) -> bytes:
        """Ids of a text with any white space: only what holds some besides single spaces is encoded anew."""
        if not text or any(token in text for token in self._added):
            return self._encode([text])[0]
        parts = _CUT.split(text)
        # Only the space is white space and printable.
        plain = [part[1:] if part[0] == " " and part[1:].isprintable() and " " not in part[1:] and part != " " else None
                 for part in parts]
        new = self._encode_words({w for w in plain if w is not None and w not in self._known})
        rest = iter(self._encode([part for part, w in zip(parts, plain) if w is None]))
        return b"".join(next(rest) if w is None else new.get(w) or self._known[w] for w in plain)

    def __call__(self, texts: Iterable[str]) -> Iterator[bytes]:
        """Ids of each text, in order."""
        part, size = [], 0
        for text in texts:
            part.append(text)
            size += len(text)
            if size >= _TOGETHER:
                yield from self._encode_part(part)
                part, size = [], 0
        yield from self._encode_part(part)

    def _encode_part(self, texts: list[str]) -> Iterator[bytes]:
        split, known = [self._words(text) for text in texts], self._known
        new = self._encode_words(set().union(*(words for words in split if words)).difference(known))
        known.update(new)
        for text, words in zip(texts, split):
            if words is None:
                yield self._odd_text(text)
            else:
                yield b"".join(map(known.__getitem__, words))[len(self._line_feed):]
        # Frequent words come early; once the memory is full, later ones are only known to this part.
        if len(known) > _REMEMBERED:
            for word in new:
                del known[word]


def cut(ids: bytes, capacity: int) -> list[tuple[int, int, int, int]]:
    """(piece, start, length, CRC-32) of the pieces; only the first may be shorter than the capacity."""
    total = len(ids) // 4
    edges = [0, *range(total % capacity or capacity, total + 1, capacity)] if total > capacity else [0, total]
    return [(k, a, b - a, zlib.crc32(ids[4 * a:4 * b])) for k, (a, b) in enumerate(zip(edges, edges[1:]))]


def pieces_of(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY) -> DataFrame:
    """Pieces of all documents: ``doc_id, piece, start, length, ids_crc32``.

    Every document ends with ``END_OF_TEXT``, so an empty or NULL text is one
    piece of one token.
    """
    # A worker keeps a broadcast value from one task to the next, and with it the tokenizer and the words it knows.
    kept = docs.sparkSession.sparkContext.broadcast({})

    # Arrow hands over one text at a time; pandas would hold a second copy of a whole batch.
    @F.arrow_udf(_PIECES)
    def cut_texts(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        if not kept.value:
            kept.value["token_ids"] = TokenIds(tokenizer_file)
        token_ids, end = kept.value["token_ids"], np.array([END_OF_TEXT], dtype="<u4").tobytes()
        names = ("piece", "start", "length", "ids_crc32")
        for batch in texts:
            yield pa.array([[dict(zip(names, p)) for p in cut(ids + end, capacity)]
                            for ids in token_ids(t.as_py() or "" for t in batch)], _ARROW_PIECES)
    return docs.select("doc_id", F.explode(cut_texts("text")).alias("p")).select("doc_id", "p.*")


def plan(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, int, int, int, int]]:
    """Where pieces go: ``(length, first_rank, pieces, first_sequence, offset)``.

    ``counts`` has the number of pieces of each length.  The pieces of one
    length are ranked from 0; those of a line go to consecutive sequences.
    """
    left = {n: c for n, c in counts.items() if c}
    ranks: dict[int, int] = defaultdict(int)
    rooms: dict[int, list[tuple[int, int]]] = defaultdict(list)  # room left: ranges of sequences
    lines, sequences = [], 0

    def place(length: int, pieces: int, sequence: int, offset: int) -> None:
        lines.append((length, ranks[length], pieces, sequence, offset))
        ranks[length] += pieces
        left[length] -= pieces

    large = sorted((n for n in left if 3 * n > capacity), reverse=True)
    for length in large:
        while left[length]:
            partner = next((n for n in large if n <= min(length, capacity - length)
                            and left[n] > (n == length)), None)
            if partner is None:
                pieces, room = left[length], capacity - length
            else:
                pieces = left[length] // 2 if partner == length else min(left[length], left[partner])
                room = capacity - length - partner
            place(length, pieces, sequences, 0)
            if partner is not None:
                place(partner, pieces, sequences, length)
            rooms[room].append((sequences, pieces))
            sequences += pieces
    for length in sorted((n for n in left if 3 * n <= capacity), reverse=True):
        for room in range(length, capacity):
            each = room // length
            while left[length] and rooms[room]:
                first, width = rooms[room].pop()
                full = min(width, left[length] // each)
                if full:
                    for k in range(each):
                        place(length, full, first, capacity - room + k * length)
                    rooms[room - each * length].append((first, full))
                    first, width = first + full, width - full
                if width and (rest := min(left[length], each)):
                    for k in range(rest):
                        place(length, 1, first, capacity - room + k * length)
                    rooms[room - rest * length].append((first, 1))
                    first, width = first + 1, width - 1
                if width:
                    rooms[room].append((first, width))
            if not left[length]:
                break
        if left[length]:
            each = capacity // length
            new = -(-left[length] // each)
            full = left[length] // each
            if full:
                for k in range(each):
                    place(length, full, sequences, k * length)
                rooms[capacity - each * length].append((sequences, full))
            if rest := left[length]:
                for k in range(rest):
                    place(length, 1, sequences + full, k * length)
                rooms[capacity - rest * length].append((sequences + full, 1))
            sequences += new
    return lines


def pack(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY) -> DataFrame:
    """Every piece of every document with its ``sequence_id`` and ``offset`` there."""
    pieces = pinned(pieces_of(docs, tokenizer_file, capacity)).withColumn("part", F.spark_partition_id())
    parts = pinned(pieces.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n")))
    counts = {r["length"]: r["n"] for r in parts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    lines = docs.sparkSession.createDataFrame(
        plan(counts, capacity),
        "line_length bigint, first_rank bigint, pieces bigint, first_sequence bigint, offset bigint")
    before = parts.select("length", "part", (F.sum("n").over(
        Window.partitionBy("length").orderBy("part")) - F.col("n")).alias("before"))
    ranked = (pieces.withColumn("within", F.row_number().over(
                  Window.partitionBy("length", "part").orderBy("doc_id", "piece", "ids_crc32")) - 1)
              .join(before, ["length", "part"]).withColumn("rank", F.col("before") + F.col("within")))
    # The plan has a bounded number of lines: it depends on the capacity, not on the documents.
    return (ranked.join(F.broadcast(lines), (F.col("length") == F.col("line_length"))
                        & (F.col("rank") >= F.col("first_rank"))
                        & (F.col("rank") < F.col("first_rank") + F.col("pieces")))
            .select("doc_id", "piece", "start", "length", "ids_crc32",
                    (F.col("first_sequence") + F.col("rank") - F.col("first_rank")).alias("sequence_id"), "offset"))
