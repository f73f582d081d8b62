"""Suffix arrays by induced sorting, with numpy.

A suffix is smaller or larger than the one after it. The leftmost smaller ones
are sorted first: as substrings, which induces names for them, and then as
suffixes of the shorter string of names. Their order induces the order of all
other suffixes in two linear passes over the buckets of first bytes. Whole
buckets are moved at a time, so the passes run at array speed.
"""

from __future__ import annotations

import numpy as np


def _smaller_than_next(text: np.ndarray) -> np.ndarray:
    """For each suffix, whether it is smaller than the next; the last is not."""
    n = len(text)
    rises = np.zeros(n, bool)
    rises[:-1] = text[:-1] < text[1:]
    decided = np.ones(n, bool)
    decided[:-1] = text[:-1] != text[1:]
    # equal bytes: as the next position where bytes differ
    at = np.where(decided, np.arange(n), n)
    return rises[np.minimum.accumulate(at[::-1])[::-1]]


class _Buckets:
    """Suffixes waiting in buckets by their first byte, in order of arrival."""

    def __init__(self, text: np.ndarray):
        self.text, self.waiting = text, [[] for _ in range(256)]

    def put(self, suffixes: np.ndarray) -> None:
        if len(suffixes):
            first = self.text[suffixes]
            order = np.argsort(first, kind="stable")
            first = first[order]
            edges = np.flatnonzero(first[1:] != first[:-1]) + 1
            for byte, part in zip(first[np.concatenate([[0], edges])], np.split(suffixes[order], edges)):
                self.waiting[byte].append(part)

    def take(self, byte: int) -> np.ndarray:
        parts, self.waiting[byte] = self.waiting[byte], []
        return np.concatenate(parts) if parts else np.zeros(0, np.int64)


def _induce(text: np.ndarray, smaller: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Order all suffixes, given leftmost smaller ones in order within each first byte."""
    larger, start = _Buckets(text), _Buckets(text)
    start.put(seeds)
    larger.put(np.array([len(text) - 1]))  # the last suffix comes first in its bucket
    falling: list[list[np.ndarray]] = [[] for _ in range(256)]
    for byte in range(256):
        while len(now := larger.take(byte)):
            falling[byte].append(now)
            before = now[now > 0] - 1
            larger.put(before[~smaller[before]])
        now = start.take(byte)
        larger.put(now[now > 0] - 1)
    rising, order = _Buckets(text), []
    for byte in range(255, -1, -1):
        while len(now := rising.take(byte)):
            order.append(now)
            before = now[now > 0] - 1
            rising.put(before[smaller[before]])
        if falling[byte]:
            now = np.concatenate(falling[byte])[::-1]
            order.append(now)
            before = now[now > 0] - 1
            rising.put(before[smaller[before]])
    return np.concatenate(order)[::-1]


def _names(text: np.ndarray, ordered: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Ranks of sorted substrings [ordered, ends], equal ones sharing a rank."""
    length = ends - ordered
    same = length[1:] == length[:-1]
    left = np.flatnonzero(same)
    step = 0
    while len(left):
        equal = text[ordered[left] + step] == text[ordered[left + 1] + step]
        same[left[~equal]] = False
        left = left[equal]
        step += 1
        left = left[length[left] >= step]
    return np.concatenate([[0], np.cumsum(~same)])


def _rank_suffixes(names: np.ndarray) -> np.ndarray:
    """Order of the suffixes of a string of names, by doubling the compared length."""
    rank, step = names + 1, 1
    while True:
        follow = np.zeros_like(rank)
        follow[:-step] = rank[step:]
        key = rank * (rank.max() + 1) + follow
        order = np.argsort(key, kind="stable")
        fresh = np.concatenate([[True], key[order][1:] != key[order][:-1]])
        rank = np.empty_like(rank)
        rank[order] = np.cumsum(fresh)
        step *= 2
        if fresh.all() or step >= len(names):
            return order


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Starts of all suffixes of a byte string in lexicographic order."""
    if len(text) < 2:
        return np.arange(len(text))
    smaller = _smaller_than_next(text)
    leftmost = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    if len(leftmost) > 1:
        by_substring = _induce(text, smaller, leftmost)
        is_leftmost = np.zeros(len(text), bool)
        is_leftmost[leftmost] = True
        ordered = by_substring[is_leftmost[by_substring]]
        following = np.empty(len(text), np.int64)
        following[leftmost] = np.append(leftmost[1:], len(text) - 1)
        names = np.empty(len(text), np.int64)
        # the substring that runs into the end of the text is like no other
        ranks = _names(text, ordered, following[ordered])
        last = np.flatnonzero(ordered == leftmost[-1])[0]
        ranks = 2 * ranks + 1
        ranks[last] -= _ends_first(text, ordered, last, ranks)
        names[ordered] = ranks
        leftmost = leftmost[_rank_suffixes(names[leftmost])]
    return _induce(text, smaller, leftmost)


def _ends_first(text: np.ndarray, ordered: np.ndarray, last: int, ranks: np.ndarray) -> int:
    """1 where the last substring shares its rank: the text ends there, so it is smaller."""
    shared = (last > 0 and ranks[last - 1] == ranks[last]) or (last + 1 < len(ranks) and ranks[last + 1] == ranks[last])
    return int(shared)


def common_prefixes(text: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """Whether each suffix of ``order`` shares ``length`` bytes with the one before.

    Suffixes must have that many bytes. Compares eight bytes at a time, and
    only where all before were equal.
    """
    padded = np.concatenate([text, np.zeros(8, np.uint8)])
    words = np.ndarray(len(text), "<u8", padded.data, strides=(1,))
    shared = np.zeros(len(order), bool)
    left = np.arange(1, len(order))
    for step in [*range(0, length - 7, 8), *([length - 8] if length % 8 else [])]:
        left = left[words[order[left] + step] == words[order[left - 1] + step]]
    shared[left] = True
    return shared
