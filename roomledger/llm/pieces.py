"""SentencePiece encoding and decoding by a streaming Viterbi search.

For every position the search keeps the last piece of the best segmentation up
to there.  With a byte-pair vocabulary the best segmentation is the one that
merging by rank gives, and it has a local test: each piece may follow another
only if no merge across their border would have come first.  Only positions
within the longest piece's length can still matter, so whenever the paths back
from all of these meet at one border, everything before it is final and is
emitted.  Between words that happens at every space; long runs without one
need no more memory than a window.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

SPACE = "▁"
#: Characters that are encoded together, and words and borders remembered from one such part to the next.
_TOGETHER, _REMEMBERED, _BORDERS = 2_000_000, 800_000, 300_000
_NEVER = float("inf")
#: Lengths of the longest piece after which the search looks for pieces that are final.
_WINDOW = 8


class PieceModel:
    """Encoder and decoder for a SentencePiece byte-pair model with byte fallback.

    Models whose pieces have probabilities instead of ranks are refused.
    """

    def __init__(self, model_file: str):
        from sentencepiece import SentencePieceProcessor
        model = SentencePieceProcessor(model_file=model_file)
        size = model.get_piece_size()
        special = {i for i in range(size) if model.is_control(i) or model.is_unknown(i)}
        self._byte_ids = {int(model.id_to_piece(i)[3:5], 16): i for i in range(size) if model.is_byte(i)}
        special.update(self._byte_ids.values())
        self._ids = {model.id_to_piece(i): i for i in range(size) if i not in special}
        #: What each id stands for, as UTF-8.
        self._encoded = ({i: bytes([value]) for value, i in self._byte_ids.items()}
                         | {i: piece.encode() for piece, i in self._ids.items()})
        #: When merging makes a piece: better scores come first.
        self._time = {piece: -model.get_score(i) for piece, i in self._ids.items()}
        if any(time % 1 for time in self._time.values()):
            raise ValueError(f"{model_file} is not a byte-pair model: its scores are no ranks")
        self._longest = max(map(len, self._ids))
        #: Every string that some piece ends with, and whether it is a piece itself.
        self._ends = {piece[at:]: False for piece in self._ids for at in range(len(piece))} | dict.fromkeys(self._ids, True)
        self._line_feeds_alone = not any("\n" in piece for piece in self._ids)
        self._edges: dict[str, tuple | None] = {}
        self._follows: dict[tuple[str, str], bool] = {}
        self._known: dict[str, bytes] = {}
        #: Words that don't decode to themselves.
        self._altered: set[str] = set()

    def _words(self, text: str) -> list[str]:
        """``text`` cut at borders that no piece crosses, so that all paths meet there.

        No piece holds a space mark after another character, and few vocabularies hold line feeds.
        NUL marks the borders; a text that holds it stays whole, which is slower but equal.
        """
        if not text or "\0" in text:
            return [SPACE + text.replace(" ", SPACE)] if text else []
        if self._line_feeds_alone:
            text = text.replace("\n", "\n\0")
        text = text.replace(" ", "\0" + SPACE)
        while SPACE + "\0" + SPACE in text:
            text = text.replace(SPACE + "\0" + SPACE, SPACE + SPACE)
        first = SPACE + text if not text.startswith("\0") else SPACE + text[1:]
        return first.replace("\0\0", "\0").split("\0")

    def encode(self, texts: Iterable[str]) -> Iterator[bytes]:
        """Ids of each text as little-endian 32-bit numbers."""
        return (ids for ids, _ in self.encode_checked(texts))

    def encode_checked(self, texts: Iterable[str]) -> Iterator[tuple[bytes, bool]]:
        """Ids of each text, and whether they decode to it."""
        part, size = [], 0
        for text in texts:
            part.append(text)
            size += len(text)
            if size >= _TOGETHER:
                yield from self._encode_part(part)
                part, size = [], 0
        yield from self._encode_part(part)

    def _encode_part(self, texts: list[str]) -> Iterator[tuple[bytes, bool]]:
        """Ids of texts by their words; in sorted order, new words share the search over how they begin."""
        split, known, altered = [self._words(text) for text in texts], self._known, self._altered
        new = sorted(set().union(*split).difference(known))
        before, last = "", {0: ""}
        for word in new:
            same, most = 0, min(len(before), len(word), _WINDOW * self._longest)
            while same < most and before[same] == word[same]:
                same += 1
            ids = [i for piece in self.segment(word, last, same) for i in self._ids_of(piece)]
            known[word] = array("I", ids).tobytes()
            # Words decode each by itself, so a text does if all of its words do.
            if self._decoded(ids) != word:
                altered.add(word)
            before = word
        for text, words in zip(texts, split):
            # A space mark in the text itself becomes a space.
            yield b"".join(map(known.__getitem__, words)), SPACE not in text and altered.isdisjoint(words)
        # Frequent words come early; once the memory is full, later ones are only known to this part.
        if len(known) > _REMEMBERED:
            for word in new:
                del known[word]
            altered.difference_update(new)

    def _decoded(self, ids: Iterable[int]) -> str:
        return b"".join(map(self._encoded.__getitem__, ids)).decode("utf-8", "replace")

    def decode(self, ids: Iterable[int]) -> str:
        """The text that ``encode`` was given (space marks in it become spaces)."""
        return self._decoded(ids).replace(SPACE, " ")[1:]

    def segment(self, word: str, last: dict[int, str] | None = None, begun: int = 0) -> Iterator[str]:
        """Pieces of ``word`` in order, each as soon as it is final.

        ``last`` may hold the last pieces up to position ``begun`` from a word that begins alike.
        """
        longest, window = self._longest, _WINDOW * self._longest
        ends, follows = self._ends, self._follows
        last = {0: ""} if last is None else last
        done = 0
        for end in range(begun + 1, len(word) + 1):
            for start in range(end - 1, max(done, end - longest) - 1, -1):
                piece = word[start:end]
                whole = ends.get(piece)
                if whole or start == end - 1:
                    before = last[start]
                    holds = follows.get((before, piece))
                    if holds or holds is None and self._may_follow(before, piece):
                        last[end] = piece
                        break
                elif whole is None:
                    break
            if end - done >= window:
                meeting = self._meeting(last, range(end - longest + 1, end + 1), done)
                yield from self._path(last, done, meeting)
                last = {at: piece for at, piece in last.items() if at >= meeting}
                done = meeting
        yield from self._path(last, done, len(word))

    @staticmethod
    def _meeting(last: dict[int, str], live: range, done: int) -> int:
        """The last border that the paths back from all live positions share."""
        ends = {at for at in live if at in last}
        while len(ends) > 1:
            at = max(ends)
            ends.remove(at)
            ends.add(max(done, at - len(last[at])))
        return ends.pop()

    @staticmethod
    def _path(last: dict[int, str], start: int, end: int) -> list[str]:
        found = []
        while end > start:
            found.append(last[end])
            end -= len(last[end])
        return found[::-1]

    def _ids_of(self, piece: str) -> list[int]:
        found = self._ids.get(piece)
        return [found] if found is not None else [self._byte_ids[b] for b in piece.encode("utf-8", "replace")]

    def _may_follow(self, before: str, piece: str) -> bool:
        """Whether merging leaves the border between the two pieces alone."""
        if len(self._follows) >= _BORDERS:
            self._follows.clear()
        found = self._follows[before, piece] = self._border_holds(before, piece)
        return found

    def _border_holds(self, before: str, piece: str) -> bool:
        right = self._edges_of(piece)
        if right is None or not before:
            return right is not None
        left = self._edges_of(before)
        i = j = 0
        while True:
            (x, x_gone), (y, y_gone) = left[1][i], right[0][j]
            merged = self._time.get(x + y, _NEVER)
            if merged < x_gone and merged <= y_gone:
                return False
            if x_gone == y_gone == _NEVER:
                return True
            if x_gone <= y_gone:
                i += 1
            else:
                j += 1

    def _edges_of(self, piece: str) -> tuple | None:
        """What stands at the left and right edge of a piece while it is merged, and until when.

        ``None`` for a piece that merging its own characters doesn't give.
        """
        if piece in self._edges:
            return self._edges[piece]
        parts, left, right = list(piece), [], []
        while len(parts) > 1:
            time, at = min((self._time.get(a + b, _NEVER), k) for k, (a, b) in enumerate(zip(parts, parts[1:])))
            if time == _NEVER:
                break
            if at == 0:
                left.append((parts[0], time))
            if at == len(parts) - 2:
                right.append((parts[-1], time))
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        whole = (piece, _NEVER)
        found = ([*left, whole], [*right, whole]) if len(parts) == 1 else None
        self._edges[piece] = found
        return found


@lru_cache(maxsize=1)
def piece_model(model_file: str) -> PieceModel:
    """The model of a Python worker, which keeps the words it knows from one task to the next."""
    return PieceModel(model_file)


def encode_column(model_file: str):
    """Function from a text column to ``ids`` of its pieces and ``round_trip``: whether they decode to it.

    A NULL text counts as empty, and an empty text has no pieces.  Both come from one function, as
    Spark would run a second one in workers of its own, with the model in memory again.
    """
    @F.arrow_udf("struct<ids:array<int>,round_trip:boolean>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = piece_model(model_file)
        for texts in batches:
            encoded, same = [], []
            for ids, decodes in model.encode_checked(text.as_py() or "" for text in texts):
                encoded.append(ids)
                same.append(decodes)
            ids = pa.ListArray.from_arrays(np.cumsum([0, *(len(ids) // 4 for ids in encoded)], dtype=np.int32),
                                           np.frombuffer(b"".join(encoded), dtype="<i4"))
            yield pa.StructArray.from_arrays([ids, pa.array(same, type=pa.bool_())], ["ids", "round_trip"])
    return encode


def decode_column(model_file: str):
    """Function from a column of piece ids to their text; NULL and no ids give an empty text."""
    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = piece_model(model_file)
        for rows in batches:
            yield pa.array([model.decode(ids.values.drop_null().to_numpy().tolist() if ids.is_valid else ()) for ids in rows],
                           type=pa.string())
    return decode
