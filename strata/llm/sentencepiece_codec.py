"""SentencePiece encoding and decoding with a streaming Viterbi search.

A model of the BPE kind joins neighbouring symbols, the best ranked pair first, until no
pair is a piece. Two facts turn this into a search from left to right. Dropping the last
piece of an encoding leaves the encoding of the shorter text, so each position has one right
last piece: the backpointer. And a piece may follow another exactly if joining the symbols
of just these two would keep them apart. Only the positions within one maximal piece length
can still be extended; whenever the paths to all of them pass through one boundary,
everything before it is final and its ids are given out. Memory doesn't grow with the text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.kernels import blocks
from strata.llm.subwords import WordCache

SPACE = "▁"  # the sign that stands for a space in pieces
_ITSELF = "\udc00"  # stands for that sign where a text has it; no text can hold a lone surrogate
_SPACES_START = re.compile(r"(?<! )(?= )")


class Codec:
    """Pieces of a SentencePiece model of the BPE kind, numbered by rank.

    The ids are those of the SentencePiece library, with one exception: where a text has the
    space sign itself, it is spelled in bytes, like any character without a piece, so that
    decoding restores every text."""

    def __init__(self, path: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        count = model.get_piece_size()
        self.bytes_of = [b""] * count
        self.byte_ids = [model.unk_id()] * 256
        scores: dict[str, tuple[float, int]] = {}
        for i in range(count):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                value = int(piece[1:-1], 16)
                self.byte_ids[value], self.bytes_of[i] = i, bytes([value])
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                scores[piece] = (-model.get_score(i), i)
                self.bytes_of[i] = piece.replace(SPACE, " ").encode()
        if any(score != round(score) for score, _ in scores.values()):
            raise ValueError(f"{path} is not a model of the BPE kind: its scores are not ranks")

        self.longest = max(map(len, scores), default=1)
        ordered = sorted(scores, key=lambda p: (len(p) > 1, scores[p][0], len(p)))
        numbers = {p: n for n, p in enumerate(ordered)}
        self.ids = [scores[p][1] for p in ordered]
        self.widths = [*map(len, ordered), 1]
        self.bare = len(ordered)  # the number of any character without a piece
        self.beginnings: dict[str, tuple] = {}  # by next character: the piece that ends there, if any, and how it can go on
        known = {"": (None, self.beginnings)}
        for part in sorted({p[:k] for p in ordered for k in range(1, len(p) + 1)}, key=len):
            known[part] = known[part[:-1]][1][part[-1]] = (numbers.get(part), {})
        self._learn_joins(ordered, numbers, [scores[p][0] for p in ordered])
        self._follows: dict[int, bool] = {}  # by pair of pieces: whether the second may follow the first
        self.words = WordCache(self._encode_words)

    def _learn_joins(self, ordered: list[str], numbers: dict[str, int], scores: list[float]) -> None:
        """Which two pieces make up another one, and from which two each piece is really made."""
        self._ranks = [int(s) if len(p) > 1 else -1 for p, s in zip(ordered, scores, strict=True)] + [-1]
        self._never = max(self._ranks) + 2
        self._left, self._right = [self.bare] * len(ordered), [self.bare] * len(ordered)
        self._joined: dict[int, int] = {}
        halves = {
            n: [(numbers[p[:k]], numbers[p[k:]]) for k in range(1, len(p)) if p[:k] in numbers and p[k:] in numbers]
            for p, n in numbers.items()
        }
        for n, pairs in halves.items():
            self._joined.update((a * len(self.widths) + b, self._ranks[n]) for a, b in pairs)
        for n, pairs in halves.items():
            for a, b in pairs:
                if a < n and b < n and self._apart(a, b, self._ranks[n]):
                    self._left[n], self._right[n] = a, b

    def _apart(self, left: int, right: int, limit: int) -> bool:
        """Whether two neighbouring pieces come about without a join across their boundary that
        ranks before `limit`. Undoes their joins, the latest first; of equal ranks, the left
        one was joined first."""
        ranks, rank_of, never, count = self._ranks, self._joined.get, self._never, len(self.widths)
        lefts, rights = self._left, self._right
        a, b = ranks[left], ranks[right]
        while rank_of(left * count + right, never) >= limit:
            if a > b:
                limit, left = a, rights[left]
                a = ranks[left]
            elif b >= 0:
                limit, right = b + 1, lefts[right]
                b = ranks[right]
            else:
                return True
        return False

    def _may_follow(self, left: int, right: int) -> bool:
        """Find out about a new pair and remember it, with at most half a million others."""
        if len(self._follows) >= 1 << 19:
            self._follows.clear()
        apart = self._follows[left * len(self.widths) + right] = self._apart(left, right, self._never)
        return apart

    def stream(self, text: str) -> Iterator[int]:
        """Ids of a text with signs for spaces, given out as soon as they are final."""
        beginnings, longest, bare, count = self.beginnings, self.longest, self.bare, len(self.widths)
        follows, may_follow = self._follows.get, self._may_follow
        last: list[int | None] = [bare]  # the last piece up to each position, from `done` on
        done = first = 0
        while True:
            window = text[done : done + 5 * longest]
            last += [None] * (len(window) + 1 - len(last))
            stop = min(4 * longest, len(window))
            for at in range(first, stop):
                end, before, found = at, last[at], beginnings
                for character in window[at : at + longest]:
                    found = found.get(character)
                    if found is None:
                        break
                    piece, found = found
                    end += 1
                    if piece is not None and last[end] is None:
                        apart = follows(before * count + piece)
                        if apart or apart is None and may_follow(before, piece):
                            last[end] = piece
                if last[at + 1] is None:
                    last[at + 1] = bare
            if done + stop == len(text):
                yield from self._path(last, stop, text, done)
                return
            meet = self._meeting(last, stop)
            yield from self._path(last, meet, text, done)
            last, done, first = last[meet:], done + meet, stop - meet

    def _meeting(self, last: list[int | None], at: int) -> int:
        """The last boundary on the paths to all positions from `at` on."""
        ends = {k for k in range(at, len(last)) if last[k] is not None}
        while len(ends) > 1:
            end = max(ends)
            ends.remove(end)
            ends.add(end - self.widths[last[end]])
        return ends.pop()

    def _path(self, last: list[int | None], end: int, text: str, offset: int) -> list[int]:
        out: list[int] = []
        while end > 0:
            piece = last[end]
            if piece == self.bare:
                out += [self.byte_ids[b] for b in reversed(text[offset + end - 1].replace(_ITSELF, SPACE).encode())]
            else:
                out.append(self.ids[piece])
            end -= self.widths[piece]
        return out[::-1]

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of some words and the number of ids of each."""
        ids: list[int] = []
        ends = [0]
        for word in words:
            ids.extend(self.stream(_with_signs(word)))
            ends.append(len(ids))
        return np.array(ids, np.int64), np.diff(ends)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of some texts, and the number of ids of each. Like SentencePiece, a space
        is put before the first word. No piece has a letter before a space, so a text may be
        cut there and the parts be remembered."""
        return self.words.ids([_words(t) for t in texts])

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.bytes_of.__getitem__, ids.tolist())).decode("utf-8", "replace")[1:]


def _words(text: str) -> list[str]:
    """The parts of a text between the starts of its runs of spaces, each without the first
    space; the text counts as following one."""
    if "  " in text or text[:1] == " ":
        return [w[1:] for w in _SPACES_START.split(" " + text) if w]
    return text.split(" ") if text else []


def _with_signs(word: str) -> str:
    return SPACE + word.replace(SPACE, _ITSELF).replace(" ", SPACE)


@lru_cache(maxsize=2)
def codec(path: str) -> Codec:
    """The codec of a model file, one per worker process."""
    return Codec(path)


def encode_documents(docs: DataFrame, model: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of `docs`: its id, the `ids` of its pieces, `n_pieces`, and `restored`,
    whether decoding the ids gave the very text back.

    `model` is the path of a SentencePiece model that every executor can read. NULL and empty
    texts have no ids. Repeated rows are encoded alike; other columns are ignored."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = codec(model)
        for batch in blocks(batches):
            texts = [t or "" for t in batch.column(1).to_pylist()]
            ids, sizes = pieces.encode(texts)
            bounds = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
            restored = [pieces.decode(ids[a:b]) == t for a, b, t in zip(bounds[:-1], bounds[1:], texts, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.ListArray.from_arrays(bounds, pa.array(ids)), pa.array(sizes), pa.array(restored, pa.bool_())],
                names=["id", "ids", "n_pieces", "restored"],
            )

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(task, f"id {kind}, ids array<int>, n_pieces long, restored boolean").withColumnRenamed("id", id_col)
