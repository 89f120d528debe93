"""Array operations on the UTF-8 bytes of many texts at once, used inside tasks.

Arrow hands a task its texts as one byte buffer with offsets. The functions here
find words and hash any byte range of that buffer without a Python loop over
characters. Words are runs of bytes other than ASCII white space.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 2_000_000

#: Running sums modulo 2**64 can't tell some patterns of 1,024 letters apart. Words from this
#: length on are hashed one by one.
LONG_WORD = 512

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BASE = 0x9E3779B97F4A7C15 | 1
_BYTE_VALUES = np.random.Generator(np.random.PCG64(20240229)).integers(1, 2**64, 256, dtype=np.uint64)


def mix(x: np.ndarray, salt: int = 0) -> np.ndarray:
    """Scatter 64-bit values (the splitmix64 finaliser); one function per salt."""
    x = x + np.uint64((salt * 0x9E3779B97F4A7C15 + 0x632BE59BD9B4E019) % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, size: int) -> np.ndarray:
    """`size` powers of `base` modulo 2**64."""
    powers = np.full(size, base, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


#: Powers of the hash base and of its inverse up to this one are kept. Any other is a product of
#: one of them and a power of the last, so that tasks hold no tables as long as their texts.
_STEP = 1 << 12
_INVERSE = pow(_BASE, -1, 2**64)
_UP, _DOWN = _powers(_BASE, _STEP), _powers(_INVERSE, _STEP)


class RangeHashes:
    """64-bit hashes of any ranges of one buffer, of bytes or code points, from one running sum."""

    def __init__(self, data: np.ndarray):
        steps = len(data) // _STEP + 1
        self._far = _powers(pow(_INVERSE, _STEP, 2**64), steps)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        values = _BYTE_VALUES[data] if data.dtype == np.uint8 else mix(data.astype(np.uint64), 31)
        values *= np.multiply.outer(_powers(pow(_BASE, _STEP, 2**64), steps), _UP).ravel()[: len(data)]
        np.cumsum(values, out=self._sums[1:])

    def raw(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return (self._sums[end] - self._sums[start]) * (_DOWN[start % _STEP] * self._far[start // _STEP])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix(self.raw(start, end))


class Texts:
    """The bytes of some documents: `data`, and document i at `offsets[i]:offsets[i+1]`."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.data, self.offsets = data, offsets

    @classmethod
    def of(cls, column: pa.Array) -> Texts:
        """NULL counts as an empty text."""
        column = pc.fill_null(column.cast(pa.large_binary()), b"")
        _, offsets, data = column.buffers()
        ends = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
        if data is None or len(ends) == 0 or ends[-1] == ends[0]:
            return cls(np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64))
        return cls(np.frombuffer(data, np.uint8)[ends[0] : ends[-1]], ends - ends[0])

    def lower(self) -> Texts:
        """A-Z in lower case; other letters stay."""
        return Texts(_LOWER[self.data], self.offsets)

    def words(self) -> Words:
        return Words(self)


class Words:
    """Byte ranges `starts[i]:ends[i]` of the words; document d has the words
    `first[d]:first[d+1]`."""

    def __init__(self, texts: Texts):
        inside = ~_SPACE[texts.data]
        edges = texts.offsets
        before, after = np.zeros(len(inside) + 1, bool), np.zeros(len(inside) + 1, bool)
        before[1:], after[:-1] = inside, inside
        before[edges] = False  # a document's first byte follows nothing
        after[edges] = False  # and its last byte is followed by nothing
        starts = np.flatnonzero(inside & ~before[:-1])
        self.texts = texts
        self.starts = starts
        self.ends = np.flatnonzero(inside & ~after[1:]) + 1
        self.first = np.searchsorted(starts, edges)

    def __len__(self) -> int:
        return len(self.starts)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        if not len(self):
            return np.zeros(0, np.uint64)
        data = self.texts.data
        out = RangeHashes(data).of(self.starts, self.ends)
        for i in np.flatnonzero(self.ends - self.starts >= LONG_WORD):
            word = data[self.starts[i] : self.ends[i]].tobytes()
            out[i] = int.from_bytes(blake2b(word, digest_size=8).digest(), "little")
        return out

    def document(self) -> np.ndarray:
        """The document index of each word."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def blocks(batches: Iterable[pa.RecordBatch], text: int = 1, size: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches into runs of whole rows with about `size` bytes of text in
    column `text`, so that the arrays made from a run stay small. A longer text gets
    a run of its own."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        total = np.cumsum(lengths, dtype=np.int64)
        at = 0
        while at < batch.num_rows:
            used = total[at - 1] if at else 0
            end = max(at + 1, int(np.searchsorted(total, used + size, side="right")))
            yield batch.slice(at, end - at)
            at = end


def segment_sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums of `values[first[i]:first[i+1]]`, 0 for empty segments."""
    sums = np.concatenate([np.zeros(1, values.dtype), np.cumsum(values)])
    return sums[first[1:]] - sums[first[:-1]]
