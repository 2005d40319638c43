"""Suffix arrays by induced sorting, with permuted common prefixes, on whole numpy arrays."""

from __future__ import annotations

import numpy as np


def suffix_types(text: np.ndarray) -> np.ndarray:
    """True where a suffix is smaller than the next one (S-type); the last suffix counts as larger."""
    change = np.flatnonzero(text[1:] != text[:-1])
    smaller = np.zeros(len(text), bool)
    if len(change):
        smaller[:change[-1] + 1] = np.repeat(text[change] < text[change + 1], np.diff(change, prepend=-1))
    return smaller


def _induce(text: np.ndarray, smaller: np.ndarray, order: np.ndarray, starts: np.ndarray, ends: np.ndarray,
            seeds: np.ndarray) -> np.ndarray:
    """Sort all suffixes from the sorted ``seeds``, the leftmost smaller ones.

    Each bucket holds the suffixes of one first byte, larger ones before
    smaller ones.  Going up through the buckets places every larger suffix
    right after its successor was read; going down does the same for the
    smaller ones.  A bucket is read in waves, because a run of one byte feeds
    its own bucket.
    """
    n = len(text)
    by_byte = np.searchsorted(text[seeds], np.arange(257))  # the seeds are sorted, so their bytes are too

    def place(found: np.ndarray, free: np.ndarray, step: int) -> None:
        letters = text[found]
        sort = np.argsort(letters, kind="stable")
        found, letters = found[sort], letters[sort]
        counts = np.bincount(letters, minlength=256)
        nth = np.arange(len(found)) - np.repeat(np.cumsum(counts) - counts, counts)
        order[free[letters] + step * nth] = found
        free += step * counts

    free = starts.copy()
    place(np.array([n - 1]), free, 1)  # the last suffix follows the end of the text
    for byte in range(256):
        read = starts[byte]
        while read < free[byte]:
            wave = order[read:free[byte]]
            read = free[byte]
            before = wave[wave > 0] - 1
            place(before[~smaller[before]], free, 1)
        wave = seeds[by_byte[byte]:by_byte[byte + 1]]
        before = wave[wave > 0] - 1
        place(before[~smaller[before]], free, 1)
    larger_end = free
    free = ends - 1
    for byte in range(255, -1, -1):
        read = ends[byte] - 1
        while read > free[byte]:
            wave = order[free[byte] + 1:read + 1][::-1]
            read = free[byte]
            before = wave[wave > 0] - 1
            place(before[smaller[before]], free, -1)
        wave = order[starts[byte]:larger_end[byte]][::-1]
        before = wave[wave > 0] - 1
        place(before[smaller[before]], free, -1)
    return order


def _sorted_by_rank(names: np.ndarray) -> np.ndarray:
    """Suffix order of a text of integer names, by doubling the length that ranks cover."""
    rank, span, n = names.astype(np.int64), 1, len(names)
    while True:
        follow = np.zeros(n, np.int64)
        follow[:n - span] = rank[span:] + 1
        pair = rank * (n + 2) + follow
        order = np.argsort(pair, kind="stable")
        fresh = np.cumsum(np.diff(pair[order], prepend=pair[order[0]]) != 0)
        rank[order] = fresh
        span *= 2
        if fresh[-1] == n - 1 or span >= n:
            return order


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes of a byte array in sorted order; a prefix sorts before what extends it.

    The leftmost smaller suffixes are put in order first: inducing from them
    unsorted sorts the substrings between them, equal substrings share a name,
    and the text of names, at most half as long, is sorted in the same way by
    rank.  Inducing from the sorted ones then orders everything.
    """
    n = len(text)
    if n < 2:
        return np.arange(n, dtype=np.int32)
    counts = np.bincount(text, minlength=256)
    ends = np.cumsum(counts)
    starts = ends - counts
    smaller = suffix_types(text)
    marks = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    order = np.empty(n, np.int32)
    if len(marks) > 1:
        rough = _induce(text, smaller, order, starts, ends, marks[np.argsort(text[marks], kind="stable")])
        is_mark = np.zeros(n, bool)
        is_mark[marks] = True
        rough = rough[is_mark[rough]]
        # Neighbours in this order share a name if their substrings, up to the next mark, are equal.
        until = np.zeros(n, np.int64)
        until[marks] = np.diff(marks, append=n - 1) + 1
        a, b = rough[:-1].astype(np.int64), rough[1:].astype(np.int64)
        equal = (until[a] == until[b]) & (a != marks[-1]) & (b != marks[-1])
        at, step = np.flatnonzero(equal), 0
        while len(at):
            differs = text[a[at] + step] != text[b[at] + step]
            equal[at[differs]] = False
            step += 1
            at = at[~differs]
            at = at[until[a[at]] > step]
        names = np.zeros(n, np.int64)
        names[rough[0]] = 0
        names[rough[1:]] = np.cumsum(~equal)
        marks = marks[_sorted_by_rank(names[marks])]
    return _induce(text, smaller, order, starts, ends, marks)


def permuted_common_prefixes(text: np.ndarray, order: np.ndarray, cap: int) -> np.ndarray:
    """For each start in ``order``, the bytes (up to ``cap``) it shares with the start before it.

    Values are stored by position in the text, not by rank.  ``order`` may leave
    suffixes out.  Compares eight bytes at a time, and only pairs still equal.
    """
    padded = np.concatenate([text, np.zeros(cap + 8, np.uint8)])
    words = np.ndarray((len(text) + cap,), "<u8", padded, 0, (1,))
    shared = np.zeros(len(text), np.int32)
    a, b = order[:-1].astype(np.int64), order[1:].astype(np.int64)
    room = len(text) - np.maximum(a, b)
    at, length = np.arange(len(a)), np.zeros(len(a), np.int32)
    for step in range(0, cap, 8):
        apart = words[a[at] + step] ^ words[b[at] + step]
        low = apart & (~apart + np.uint64(1))
        bytes_equal = np.where(apart == 0, 8, np.log2(np.maximum(low, 1).astype(float)).astype(np.int32) // 8)
        length[at] += bytes_equal
        at = at[apart == 0]
    shared[b] = np.minimum(np.minimum(length, room), cap)
    return shared
