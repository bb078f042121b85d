"""Sorting all suffixes of many short byte strings by Lyndon grouping.

A suffix begins with its longest Lyndon word, which ends where the next smaller
suffix begins. Suffixes with the same first word form a group, and the order of
the words is the order of the groups. What follows the word is a smaller suffix,
so that one pass from the smallest suffix upwards puts each suffix into the next
free place of its group; nothing is renamed or sorted again. Following the
pointers to the previous smaller suffix finds the suffixes that a placed one
continues.
"""

from __future__ import annotations

from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from sitepulse.llm.hashing import range_hashes

# Zero bytes after each string; eight bytes are compared at a time.
GAP = 8


def joined(strings: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The strings end to end, each followed by a gap, with their begins and ends."""
    data = np.frombuffer(b"".join(part for s in strings for part in (s, bytes(GAP))), np.uint8)
    sizes = np.array([len(s) for s in strings], np.int64)
    begins = np.cumsum(sizes + GAP) - sizes - GAP
    return data, begins, begins + sizes


def _greater(words: np.ndarray, one: np.ndarray, two: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Whether suffix ``one`` is greater than suffix ``two``, which begins later in the same string."""
    a, b = words[one], words[two]
    result, tied, shift = a > b, np.flatnonzero(a == b), GAP
    while len(tied):
        over = two[tied] + shift > ends[tied]  # the shorter suffix begins the longer one
        result[tied[over]] = True
        tied = tied[~over]
        a, b = words[one[tied] + shift], words[two[tied] + shift]
        result[tied] = a > b
        tied, shift = tied[a == b], shift + GAP
    return result


def smaller_suffixes(data: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each position the previous and the next smaller suffix of its string.

    Without a previous one it is the position before the string; a string's end
    is its smallest suffix. All strings advance together, one byte a step."""
    words = np.zeros(len(data), np.uint64)
    for k in range(GAP):
        words[:len(data) - k] |= data[k:].astype(np.uint64) << np.uint64(8 * (GAP - 1 - k))
    before, after = np.full(len(data), -1), np.full(len(data), -1)
    before[begins] = begins - 1
    order = np.argsort(begins - ends, kind="stable")  # longest first
    begins, ends = begins[order], ends[order]
    sizes = ends - begins
    for step in range(1, int(sizes.max(initial=0)) + 1):
        n = int(np.searchsorted(-sizes, -step, "right"))
        first, end = begins[:n], ends[:n]
        two = first + step
        one = two - 1
        while len(two):
            greater = _greater(words, one, two, end)
            before[two[~greater]] = one[~greater]
            first, end, one, two = first[greater], end[greater], one[greater], two[greater]
            after[one] = two
            one = before[one]
            none = one < first
            before[two[none]] = one[none]
            first, end, one, two = first[~none], end[~none], one[~none], two[~none]
    return before, after


def suffix_order(data: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The positions of all non-empty suffixes in ascending order, from ``joined`` strings."""
    before, after = smaller_suffixes(data, begins, ends)
    at = np.flatnonzero(after >= 0)
    _, sample, word = np.unique(range_hashes(data.astype(np.uint64) + np.uint64(1), at, after[at]),
                                return_index=True, return_inverse=True)
    raw = data.tobytes()
    lyndon = pa.array([raw[a:b] for a, b in zip(at[sample].tolist(), after[at[sample]].tolist(), strict=True)], pa.binary())
    rank = np.empty(len(sample), np.int64)
    rank[pc.sort_indices(lyndon).to_numpy()] = np.arange(len(sample))
    sizes = np.bincount(rank[word], minlength=len(sample))
    groups = np.zeros(len(data), np.int64)
    groups[at] = rank[word]
    free, group, previous, following = (np.cumsum(sizes) - sizes).tolist(), groups.tolist(), before.tolist(), after.tolist()
    placed = [0] * len(at)
    for suffix in chain(ends.tolist(), placed):  # a suffix is placed before the pass reaches it
        one = suffix - 1
        while following[one] == suffix:
            place = free[group[one]]
            placed[place] = one
            free[group[one]] = place + 1
            one = previous[one]
    return np.array(placed, np.int64)
