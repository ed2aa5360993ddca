"""Two-stage suffix sorting of a byte array."""

from __future__ import annotations

import numpy as np


def words(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each place on, as numbers that sort like the bytes; zeros behind the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, ">u8", padded, strides=(1,)).astype(np.uint64)


def suffix_order(data: np.ndarray, depth: int) -> np.ndarray:
    """Start positions of all suffixes, sorted by their first ``depth`` bytes at least.

    Only suffixes that are smaller than their successor (the suffix one byte on) are sorted directly.
    The others follow from a scan over the buckets of first bytes, in ascending order: a suffix that is
    larger than its successor takes its place in its own bucket when the scan meets the successor.
    """
    n = len(data)
    if not n:
        return np.zeros(0, np.int64)
    change = np.append(np.flatnonzero(data[1:] != data[:-1]), n - 1)
    turn = change[np.searchsorted(change, np.arange(n))]
    smaller = np.append(data, 0)[turn + 1] > data[turn]
    smaller[turn == n - 1] = False
    direct = np.flatnonzero(smaller)
    word = words(data)
    direct = direct[np.lexsort([word[np.minimum(direct + k, n)] for k in reversed(range(0, depth, 8))])]
    direct_ends = np.searchsorted(data[direct], np.arange(257))
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    waiting[data[-1]].append(np.array([n - 1]))
    order = []
    for byte in range(256):
        larger, last = waiting[byte], np.concatenate([*waiting[byte], np.zeros(0, np.int64)])
        while len(last):
            before = last[last > 0] - 1
            last = before[data[before] == byte]
            larger.append(last)
        bucket = np.concatenate([*larger, direct[direct_ends[byte] : direct_ends[byte + 1]]]).astype(np.int64)
        order.append(bucket)
        before = bucket[bucket > 0] - 1
        before = before[data[before] > byte]
        before = before[np.argsort(data[before], kind="stable")]
        for part in np.split(before, np.flatnonzero(np.diff(data[before])) + 1):
            if len(part):
                waiting[data[part[0]]].append(part)
    return np.concatenate(order)


def common_prefixes(data: np.ndarray, order: np.ndarray, most: int) -> np.ndarray:
    """How many bytes, up to ``most``, each suffix of ``order`` shares with the one before it (the first: none)."""
    shared, same = np.zeros(len(order), np.int64), np.arange(1, len(order))
    for k in range(most):
        a, b = order[same - 1] + k, order[same] + k
        inside = np.maximum(a, b) < len(data)
        same = same[inside][data[a[inside]] == data[b[inside]]]
        if not len(same):
            break
        shared[same] = k + 1
    return shared
