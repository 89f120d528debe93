"""Suffix sorting in two stages, for strings that are compared to a fixed depth.

Only suffixes smaller than their successor (the one that starts a byte later) are sorted
directly. The others follow from one scan over the buckets of first bytes: whatever precedes
a suffix that is already in place takes the next free place in its own bucket.
"""

from __future__ import annotations

import numpy as np


def _words(text: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on, as one big-endian number, with zeros at the end."""
    padded = np.concatenate([text, np.zeros(8, np.uint8)])
    out = np.zeros(len(text), np.uint64)
    for k in range(8):
        out = (out << np.uint64(8)) | padded[k : k + len(text)]
    return out


def _ascending(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than its successor; the last one is not."""
    differs = np.append(text[1:] != text[:-1], True)
    smaller = np.append(text[:-1] < text[1:], False)
    index = np.where(differs, np.arange(len(text)), len(text) - 1)
    return smaller[np.minimum.accumulate(index[::-1])[::-1]]


def _sorted_directly(chosen: np.ndarray, words: np.ndarray, depth: int) -> np.ndarray:
    """Sort some suffixes by their first `depth` bytes, eight at a time, going on with ties only."""
    order = chosen[np.argsort(words[chosen], kind="stable")]
    tied_to = np.zeros(len(order), np.int64)
    first = words[order]
    tied_to[1:] = np.cumsum(first[1:] != first[:-1])
    for at in range(8, depth, 8):
        again = np.zeros(len(order), bool)
        again[1:] = tied_to[1:] == tied_to[:-1]
        again[:-1] |= again[1:]
        places = np.flatnonzero(again)
        if not len(places):
            break
        further = order[places] + at
        key = np.where(further < len(words), words[np.minimum(further, len(words) - 1)], 0)
        by = np.lexsort((key, tied_to[places]))
        order[places] = order[places][by]
        key, group = key[by], tied_to[places][by]
        # number the finer groups without disturbing those of the other places
        fresh = np.zeros(len(order), np.int64)
        fresh[places[1:]] = (group[1:] == group[:-1]) & (key[1:] != key[:-1])
        tied_to += np.cumsum(fresh)
    return order


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Start positions of all suffixes of `text` (bytes), sorted by their first `depth` bytes."""
    if not len(text):
        return np.zeros(0, np.int64)
    ascending = _ascending(text)
    direct = _sorted_directly(np.flatnonzero(ascending), _words(text), depth)
    direct_bounds = np.searchsorted(text[direct], np.arange(257))
    induced: list[list[np.ndarray]] = [[] for _ in range(256)]
    induced[text[-1]].append(np.array([len(text) - 1]))  # precedes the empty suffix, the smallest of all
    out = []

    def place_predecessors(suffixes: np.ndarray) -> None:
        before = suffixes[suffixes > 0] - 1
        before = before[~ascending[before]]
        if not len(before):
            return
        by = np.argsort(text[before], kind="stable")
        before = before[by]
        buckets = text[before]
        cuts = np.flatnonzero(buckets[1:] != buckets[:-1]) + 1
        for part in np.split(before, cuts):
            induced[text[part[0]]].append(part)

    for byte in range(256):
        at = 0
        while at < len(induced[byte]):  # grows while a byte repeats
            out.append(induced[byte][at])
            place_predecessors(induced[byte][at])
            at += 1
        out.append(direct[direct_bounds[byte] : direct_bounds[byte + 1]])
        place_predecessors(out[-1])
    return np.concatenate(out)


def common_prefixes(text: np.ndarray, suffixes: np.ndarray, depth: int) -> np.ndarray:
    """Length of the prefix that each suffix shares with the one before it in the array, up to
    `depth` bytes; 0 for the first."""
    shared = np.zeros(len(suffixes), np.int64)
    going = np.arange(1, len(suffixes))
    words, last = _words(text), len(text) - 1
    for at in range(0, depth, 8):
        a, b = suffixes[going] + at, suffixes[going - 1] + at
        differing = words[np.minimum(a, last)] ^ words[np.minimum(b, last)]
        # bytes before the first that differs, none of them beyond the end of the text
        same = 8 - np.searchsorted(_BYTE_STARTS, differing, side="right")
        same = np.minimum(same, len(text) - np.maximum(a, b))
        shared[going] += np.maximum(same, 0)
        going = going[same == 8]
        if not len(going):
            break
    return np.minimum(shared, depth)


#: The least number that has a bit in each of the eight bytes, from the lowest byte on.
_BYTE_STARTS = np.array([1 << 8 * k for k in range(8)], np.uint64)
