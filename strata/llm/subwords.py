"""Fast encoding of many texts by remembering how their words are encoded.

Subword tokenizers cut texts at white space before they look for subwords, so equal words
get equal ids wherever they stand. Natural text repeats its words; each task encodes a word
once and then copies its ids.
"""

from __future__ import annotations

import codecs
import os
import re
from collections import defaultdict
from collections.abc import Callable
from functools import lru_cache
from itertools import chain, count, islice

import numpy as np

_SPACE_ALONE = re.compile(r" (?!\S)")
_WORD_START = re.compile(r"(?= \S)")
#: Latin and Cyrillic letters up to an ASCII character that is none, or the end of the word.
_LETTERS = re.compile(r" ?[A-Za-zÀ-ÖØ-öø-ʯЀ-ҁҊ-ԯ]+(?![^\x00-@\[-`{-\x7f])")
_VISIBLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
#: How byte-level vocabularies spell the 256 bytes: visible ones as themselves.
_SPELLING = "".join(chr(b) if b in _VISIBLE else chr(256 + b - sum(v < b for v in _VISIBLE)) for b in range(256))


def take_runs(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The runs `values[starts[i]:starts[i] + sizes[i]]`, one after the other."""
    return values[np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())]


class WordCache:
    """Ids of words, from `encode`, which takes a list of words and returns all their ids and
    the number of ids of each. The memory is bounded: after `limit` words it starts afresh."""

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], limit: int = 1_000_000):
        self._encode, self._limit = encode, limit
        self._clear()

    def _clear(self) -> None:
        self._slots: dict[str, int] = defaultdict(count().__next__)  # numbers new words as they are met
        self._ids, self._bounds = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def ids(self, texts: list[list[str]]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of some texts given as words, and the number of ids of each text."""
        words = list(chain.from_iterable(texts))
        if len(self._slots) > self._limit:
            self._clear()
        known = len(self._slots)
        slots = np.fromiter(map(self._slots.__getitem__, words), np.int64, len(words))
        new = list(islice(reversed(self._slots), len(self._slots) - known))[::-1]
        if new:
            found, counts = self._encode(new)
            self._ids = np.concatenate([self._ids, found.astype(np.int32)])
            self._bounds = np.concatenate([self._bounds, self._bounds[-1] + np.cumsum(counts)])
        starts, sizes = self._bounds[slots], self._bounds[slots + 1] - self._bounds[slots]
        ids = take_runs(self._ids, starts, sizes)
        ends = np.concatenate([[0], np.cumsum(sizes)])[np.cumsum([0] + [len(t) for t in texts])]
        return ids, np.diff(ends)


def byte_bpe_words(text: str) -> list[str]:
    """Cut a text before each space that a word follows. Byte-level BPE starts a token at
    exactly these places, so the ids of the parts are the ids of the text."""
    if "\0" in text or _SPACE_ALONE.search(text):
        return _WORD_START.split(text)
    return text.replace(" ", "\0 ").split("\0")


@lru_cache(maxsize=2)
def byte_bpe(path: str) -> WordCache:
    """The tokenizer of a `tokenizers` file with byte-level BPE, one per worker process.

    Such tokenizers never join letters with what follows them. The letters that a word begins
    with go straight to the tokenizer's model; only the rest needs its search for boundaries."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    model = tokenizer.model

    def encode(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        stops = [m.end() if (m := _LETTERS.match(w)) else 0 for w in words]
        heads, rests = defaultdict(count().__next__), defaultdict(count().__next__)
        head = np.fromiter((heads[w[:k]] for w, k in zip(words, stops, strict=True)), np.int64, len(words))
        rest = np.fromiter((rests[w[k:]] for w, k in zip(words, stops, strict=True)), np.int64, len(words))
        ids, sizes = [], []
        for w in codecs.charmap_decode("\n".join(heads).encode(), "strict", _SPELLING)[0].split(_SPELLING[10]):
            tokens = model.tokenize(w)
            ids += [t.id for t in tokens]
            sizes.append(len(tokens))
        for e in tokenizer.encode_batch_fast(list(rests), add_special_tokens=False):
            ids += e.ids
            sizes.append(len(e))
        each = np.array(sizes, np.int64)
        parts = np.stack([head, rest + len(heads)], 1)
        return take_runs(np.array(ids, np.int32), (np.cumsum(each) - each)[parts].ravel(), each[parts].ravel()), each[parts].sum(1)

    return WordCache(encode)
