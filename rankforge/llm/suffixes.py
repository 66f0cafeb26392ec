"""Sort suffixes by hashes: polynomial prefix hashes give common extensions by binary search."""

from __future__ import annotations

import random

import numpy as np

_U = np.uint64


class PrefixHashes:
    """Hashes of all substrings of ``data``, from one array of prefix sums (modulo 2**64)."""

    def __init__(self, data: np.ndarray, base: int = 0x9E3779B97F4A7C15):
        size = len(data)
        up, down = np.full(size + 1, base, _U), np.full(size + 1, pow(base, -1, 1 << 64), _U)
        up[0] = down[0] = 1
        self.down = np.multiply.accumulate(down)
        self.sums = np.zeros(size + 1, _U)
        np.cumsum((data.astype(_U) + _U(1)) * np.multiply.accumulate(up)[:size], out=self.sums[1:])

    def of(self, starts: np.ndarray, lengths) -> np.ndarray:
        """Hash of each substring [start, start + length)."""
        return (self.sums[starts + lengths] - self.sums[starts]) * self.down[starts]

    def rolling(self, length: int) -> np.ndarray:
        """Hash of the substring of ``length`` bytes at every place."""
        count = max(len(self.sums) - length, 0)
        return (self.sums[length:] - self.sums[:count]) * self.down[:count]


def mixed(values: np.ndarray) -> np.ndarray:
    """``values`` with all bits stirred, so that their order says nothing about the text."""
    values = (values ^ (values >> _U(32))) * _U(0xD6E8FEB86659FD93)
    return values ^ (values >> _U(32))


def common_extension(hashes: PrefixHashes, a: np.ndarray, b: np.ndarray, most: int) -> np.ndarray:
    """Bytes (up to ``most``) that the suffixes at ``a`` and ``b`` share, by binary search."""
    sums, down_a, down_b = hashes.sums, hashes.down[a], hashes.down[b]
    sum_a, sum_b = sums[a], sums[b]
    end_a, end_b, shared, step = a.copy(), b.copy(), np.zeros(len(a), np.int64), 1 << (most.bit_length() - 1)
    while step:
        more = np.where(shared + step <= most, step, 0)
        equal = (sums[end_a + more] - sum_a) * down_a == (sums[end_b + more] - sum_b) * down_b
        more *= equal
        end_a, end_b, shared, step = end_a + more, end_b + more, shared + more, step >> 1
    return shared


def _words(data: np.ndarray, length: int) -> np.ndarray:
    """The first eight bytes at every place where ``length`` bytes follow, as ordered numbers."""
    words = np.zeros(len(data) - length + 1 + length - 8, _U)
    for i in range(8):
        words = (words << _U(8)) | data[i : i + len(words)].astype(_U)
    return words


def _compared(words: np.ndarray, a: np.ndarray, b: np.ndarray, length: int) -> tuple[bool, np.ndarray]:
    """Whether no suffix at ``a`` is above its partner at ``b``, and which pairs are equal, by their bytes."""
    equal = np.ones(len(a), bool)
    for step in (*range(0, length - 8, 8), length - 8):
        left, right = words[a + step], words[b + step]
        if (equal & (left > right)).any():
            return False, equal
        equal &= left == right
    return True, equal


def equal_suffixes(data: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at ``starts`` by their first ``length`` bytes (at least 8).

    Returns their order and, for each sorted suffix, whether it differs from the one before. The
    first eight bytes are merge-sorted as numbers. For suffixes that tie, a binary search over prefix
    hashes finds how far they all agree, and the eight bytes behind that are merge-sorted next, so
    a comparison never walks through what is shared. All ties are worked on at once, and each time
    at least eight more bytes are settled. Last, neighbours are compared byte by byte; should a
    hash have erred, the sort starts again with another base.
    """
    if not len(starts):
        return np.empty(0, np.int64), np.empty(0, bool)
    words, base = _words(data, length), 0x9E3779B97F4A7C15
    while True:
        hashes = PrefixHashes(data, base)
        order = np.argsort(words[starts], kind="stable")
        keys = words[starts[order]]
        at, new = np.arange(len(order)), np.concatenate(([True], keys[1:] != keys[:-1]))
        for _ in range(length // 8 + 1):
            sizes = np.diff(np.concatenate((np.flatnonzero(new), [len(at)])))
            at, sizes = at[np.repeat(sizes > 1, sizes)], sizes[sizes > 1]
            if not len(at):
                break
            own, heads = starts[order[at]], np.cumsum(sizes) - sizes
            agreed = np.minimum.reduceat(common_extension(hashes, np.repeat(own[heads], sizes), own, length), heads)
            differ = agreed < length
            at, own, sizes, agreed = at[np.repeat(differ, sizes)], own[np.repeat(differ, sizes)], sizes[differ], agreed[differ]
            if not len(at):
                break
            keys, group = words[own + np.repeat(np.minimum(agreed, length - 8), sizes)], np.repeat(np.arange(len(sizes)), sizes)
            turn = np.lexsort((keys, group))
            order[at], keys = order[at[turn]], keys[turn]
            new = np.concatenate(([True], (keys[1:] != keys[:-1]) | (group[1:] != group[:-1])))
        right, same = _compared(words, starts[order[:-1]], starts[order[1:]], length)
        if right:
            return order, np.concatenate(([True], ~same))
        base = random.getrandbits(61) * 8 + 5
