"""Suffix arrays and an FM-index over sequences of small whole numbers."""

from __future__ import annotations

import numpy as np


def sort_suffixes(symbols: np.ndarray, depth: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes in ascending order, and each suffix's rank.

    Sorted by prefix doubling, up to at least ``depth`` symbols or until all ranks differ.
    Suffixes that agree in all compared symbols share a rank.
    """
    n = len(symbols)
    rank, compared = np.unique(symbols, return_inverse=True)[1].astype(np.int64), 1
    order = np.argsort(rank, kind="stable")
    while n > 1 and (depth is None or compared < depth) and rank[order[-1]] < n - 1:
        key = rank * (n + 1)
        key[:-compared] += rank[compared:] + 1
        order = np.argsort(key, kind="stable")
        steps = np.empty(n, np.int64)
        steps[0] = 0
        np.cumsum(np.diff(key[order]) != 0, out=steps[1:])
        rank[order] = steps
        compared *= 2
        if compared >= n:
            break
    return order, rank


def repeated_windows(symbols: np.ndarray, owners: np.ndarray, length: int) -> np.ndarray:
    """Which symbols lie in a string of ``length`` or more that several owners share.

    Windows that reach over the end of an owner's own symbols do not count.
    """
    n = len(symbols)
    covered = np.zeros(n + 1, np.int64)
    if n >= length:
        # Doubling may compare more than asked for; equal windows are then grouped by parts.
        half = 1 << (length.bit_length() - 1)
        rank = sort_suffixes(symbols, half)[1] if half > 1 else np.unique(symbols, return_inverse=True)[1]
        starts = np.arange(n - length + 1)
        starts = starts[owners[starts] == owners[starts + length - 1]]
        key = rank[starts] * (n + 1) + rank[starts + length - half]
        group = np.unique(key, return_inverse=True)[1]
        low = np.full(len(starts), np.iinfo(np.int64).max)
        high = np.full(len(starts), -1)
        np.minimum.at(low, group, owners[starts])
        np.maximum.at(high, group, owners[starts])
        shared = starts[(low != high)[group]]
        np.add.at(covered, shared, 1)
        np.add.at(covered, shared + length, -1)
    return np.cumsum(covered[:-1]) > 0


class WaveletMatrix:
    """Counts of any symbol before any place, by one bit of the symbols on each level."""

    def __init__(self, symbols: np.ndarray, bits: int):
        self.bits, self.zeros, self.before = bits, [], []
        for level in range(bits - 1, -1, -1):
            bit = (symbols >> level) & 1
            ones = np.zeros(len(symbols) + 1, np.int32)
            np.cumsum(bit, out=ones[1:])
            self.before.append(ones)
            self.zeros.append(len(symbols) - int(ones[-1]))
            symbols = np.concatenate([symbols[bit == 0], symbols[bit == 1]])

    def rank(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """How many of the first ``ends`` symbols equal ``symbols``."""
        first, last = np.zeros_like(ends), ends
        for level, (ones, zeros) in enumerate(zip(self.before, self.zeros, strict=True)):
            bit = (symbols >> (self.bits - 1 - level)) & 1 == 1
            first = np.where(bit, zeros + ones[first], first - ones[first])
            last = np.where(bit, zeros + ones[last], last - ones[last])
        return last - first


class FMIndex:
    """Finds phrases in a sequence by searching backwards from their last symbol.

    Symbols are whole numbers from 1; the index ends the sequence with a 0 of its own.
    """

    def __init__(self, symbols: np.ndarray, sample: int = 8):
        symbols = np.append(symbols, 0).astype(np.int64)
        order, _ = sort_suffixes(symbols)
        self.last = symbols[order - 1]
        bits = max(1, int(symbols.max()).bit_length())
        self.counts = WaveletMatrix(self.last, bits)
        self.smaller = np.concatenate([[0], np.cumsum(np.bincount(symbols, minlength=1 << bits))])
        self.sampled = order % sample == 0
        self.sample_rank = np.concatenate([[0], np.cumsum(self.sampled)])
        self.samples = order[self.sampled]

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The range of suffixes that begin with each phrase; rows of ``phrases`` end-aligned."""
        n = len(phrases)
        low, high = np.zeros(n, np.int64), np.full(n, len(self.last), np.int64)
        for step in range(1, phrases.shape[1] + 1):
            on = np.flatnonzero((lengths >= step) & (low < high))
            symbol = phrases[on, -step]
            known = symbol < len(self.smaller) - 1
            high[on[~known]] = low[on[~known]]
            on, symbol = on[known], symbol[known]
            low[on] = self.smaller[symbol] + self.counts.rank(symbol, low[on])
            high[on] = self.smaller[symbol] + self.counts.rank(symbol, high[on])
        return low, np.maximum(low, high)

    def locate(self, suffixes: np.ndarray) -> np.ndarray:
        """Where suffixes start: walk back to a sampled one and count the steps."""
        places, steps = suffixes.copy(), np.zeros(len(suffixes), np.int64)
        walking = np.flatnonzero(~self.sampled[places])
        while len(walking):
            at = places[walking]
            symbol = self.last[at]
            places[walking] = self.smaller[symbol] + self.counts.rank(symbol, at)
            steps[walking] += 1
            walking = walking[~self.sampled[places[walking]]]
        return self.samples[self.sample_rank[places]] + steps
