"""Sorting suffixes of a byte buffer by the deep-shallow method, in NumPy.

Shallow: a multikey sort on eight bytes at a time orders the suffixes by their first bytes.
Deep: suffixes that still agree share a long prefix, where byte-wise sorting would crawl.
They are put into a blind trie instead: each is compared once with a pivot of its group, and
hangs off the pivot's path at the depth and byte where it leaves it. Suffixes that leave at
the same place form a group of their own, which is treated in the same way.
"""

from __future__ import annotations

import numpy as np

SHALLOW_WORDS = 2


def _packed(data: np.ndarray, length: int) -> np.ndarray:
    """The eight bytes from every position on, as numbers that sort like the bytes."""
    padded = np.concatenate([data, np.zeros(length + 16, dtype=np.uint8)])
    words = np.zeros(len(padded) - 8, dtype=np.uint64)
    for k in range(8):
        words = (words << np.uint64(8)) | padded[k : k + len(words)]
    return words


def sort_suffixes(
    data: np.ndarray, starts: np.ndarray, groups: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Order the suffixes at ``starts`` by group, then by their first ``length`` bytes.

    Returns the order, and for each place in it whether that suffix equals the one before in
    both. ``length`` is a multiple of eight; bytes after the end of ``data`` count as zero.
    """
    words = _packed(data, length)
    order = np.argsort(groups, kind="stable")
    same = np.zeros(len(order), dtype=bool)
    same[1:] = groups[order][1:] == groups[order][:-1]
    for depth in range(0, min(8 * SHALLOW_WORDS, length), 8):
        places, tie = _ties(same)
        if not len(places):
            return order, same
        _arrange(order, same, places, tie, words[starts[order[places]] + depth])
    depth = np.full(len(order), min(8 * SHALLOW_WORDS, length), dtype=np.int64)
    equal = np.zeros(len(order), dtype=bool)
    while True:
        places, tie = _ties(same & ~equal)
        if not len(places):
            return order, same
        leaders = np.flatnonzero(np.diff(tie, prepend=-1))
        pivot = starts[order[places[leaders]]][tie]
        own = starts[order[places]]
        leaves = np.full(len(places), length, dtype=np.int64)
        going = np.arange(len(places))
        for at in range(int(depth[places].min()), length, 8):
            alike = words[own[going] + at] == words[pivot[going] + at]
            leaves[going[~alike]] = at
            going = going[alike]
            if len(going) == len(leaders):
                break
        leaves[leaders] = length
        apart = leaves < length
        ahead = np.minimum(leaves, length - 8)
        branch = words[own + ahead]
        below = apart & (branch < words[pivot + ahead])
        # In the trie's order: what leaves to a smaller byte, earlier exits first; the pivot and
        # its equals; then what leaves to a larger byte, later exits first.
        rank = np.where(apart, np.where(below, leaves, 3 * length - leaves), length).astype(np.uint64)
        branch[~apart] = 0
        step = np.lexsort((branch, rank, tie))
        order[places] = order[places][step]
        rank, branch, apart = rank[step], branch[step], apart[step]
        joined = np.zeros(len(places), dtype=bool)
        joined[1:] = (tie[1:] == tie[:-1]) & (rank[1:] == rank[:-1]) & (branch[1:] == branch[:-1])
        same[places] = joined
        depth[places] = np.where(apart, leaves[step] + 8, length)
        equal[places] = ~apart


def _ties(same: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places whose suffix is tied with a neighbour, and a number for each run of ties."""
    member = same.copy()
    member[:-1] |= same[1:]
    places = np.flatnonzero(member)
    return places, np.cumsum(~same[places]) - 1


def _arrange(
    order: np.ndarray, same: np.ndarray, places: np.ndarray, tie: np.ndarray, keys: np.ndarray
) -> None:
    step = np.lexsort((keys, tie))
    order[places] = order[places][step]
    keys = keys[step]
    joined = np.zeros(len(places), dtype=bool)
    joined[1:] = (tie[1:] == tie[:-1]) & (keys[1:] == keys[:-1])
    same[places] = joined
