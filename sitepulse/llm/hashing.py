"""Vectorised word and shingle hashes over the bytes of many texts at once.

The functions run inside tasks on one Arrow batch at a time. Texts lie end to
end in one byte array; ``offsets`` (one more than there are texts) says where
each begins. Words are runs of bytes other than space and 0x09-0x0D, with A-Z
lower-cased.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Bytes hashed in one numpy pass; bounds the temporaries, not the text length.
BLOCK = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_GOLDEN = np.uint64(_BASE)
_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True
_LOWER = np.arange(1, 257, dtype=np.uint64)
_LOWER[65:91] += np.uint64(32)
_POWERS: dict[str, np.ndarray] = {}


def mix64(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base and of its inverse, modulo 2**64."""
    if "up" not in _POWERS or len(_POWERS["up"]) < n:
        size = max(n, BLOCK + 4096)
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            row = np.full(size, base, np.uint64)
            row[0] = 1
            _POWERS[name] = np.multiply.accumulate(row)
    return _POWERS["up"], _POWERS["down"]


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each range [start, end) of ``values``; equal content, equal hash."""
    up, down = _powers(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:len(values)], out=sums[1:])
    return mix64((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64) * _GOLDEN)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column end to end, and the texts' offsets. Null counts as empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def text_groups(column: pa.Array, most: int = BLOCK) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of texts of about ``most`` bytes: first and last row, bytes, offsets."""
    data, offsets = text_bytes(column)
    first, n = 0, len(column)
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most, "right")) - 1)
        last = min(last, n)
        yield first, last, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def word_ranges(data: np.ndarray, offsets: np.ndarray,
                between: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each word, and where each text's words begin in that list.

    ``between`` says of each byte value whether it separates words."""
    space = np.ones(len(data) + 2, bool)
    space[1:-1] = between[data]
    inside = ~space[1:-1]
    begins, ends = inside & space[:-2], inside & space[2:]
    cuts = offsets[(offsets > 0) & (offsets < len(data))]  # a word never spans two texts
    begins[cuts] = inside[cuts]
    ends[cuts - 1] = inside[cuts - 1]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash for each word, and where each text's words begin in that list."""
    starts, ends, first = word_ranges(data, offsets)
    return hashed_ranges(data, starts, ends), first


def hashed_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash for each of the ascending, separate ranges of ``data``, with A-Z lower-cased."""
    hashes, a = np.empty(len(starts), np.uint64), 0
    while a < len(starts):  # words in blocks, so that one huge text needs no huge temporaries
        b = max(a + 1, int(np.searchsorted(ends, starts[a] + BLOCK, "right")))
        hashes[a:b] = range_hashes(_LOWER[data[starts[a]:ends[b - 1]]], starts[a:b] - starts[a], ends[a:b] - starts[a])
        a = b
    return hashes


def shingle_sets(data: np.ndarray, offsets: np.ndarray, width: int) -> Iterator[np.ndarray]:
    """For each text the sorted hashes of its distinct ``width``-word shingles.

    A text with fewer words gives its whole word sequence as one shingle; a
    text without words gives none."""
    words, first = word_hashes(data, offsets)
    rolled = np.zeros(max(0, len(words) - width + 1), np.uint64)
    for k in range(width):
        rolled *= _GOLDEN
        rolled += words[k:k + len(rolled)]
    rolled = mix64(rolled)
    for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
        if b - a >= width:
            own = np.sort(rolled[a:b - width + 1])
            yield own[np.concatenate(([True], own[1:] != own[:-1]))]
        elif b > a:
            whole = np.uint64(b - a)
            for w in words[a:b].tolist():
                whole = np.uint64((int(whole) * _BASE + w) % (1 << 64))
            yield mix64(np.array([whole]))
        else:
            yield words[:0]


def min_hashes(sets: list[np.ndarray], seeds: np.ndarray) -> np.ndarray:
    """MinHash values, one row per non-empty set and one column per seed.

    ``seeds`` are odd 32-bit multipliers: each is one permutation of the hashes."""
    sizes = np.array([len(s) for s in sets])
    low = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    at = np.concatenate(([0], np.cumsum(sizes)[:-1]))
    out = np.empty((len(sets), len(seeds)), np.uint32)
    for k, seed in enumerate(seeds):
        out[:, k] = np.minimum.reduceat(low * seed, at)
    return out


def odd_seeds(n: int) -> np.ndarray:
    """``n`` fixed odd 32-bit multipliers, the same on every machine."""
    return (mix64(np.arange(1, n + 1, dtype=np.uint64) * _GOLDEN) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
