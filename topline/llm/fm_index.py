"""An FM-index over sequences of word numbers, searched for many phrases at once."""

from __future__ import annotations

import numpy as np

#: Every so many positions of a run have their place stored.
SAMPLE = 8


def suffix_order(ranks: np.ndarray, step: int = 1, depth: int | None = None) -> np.ndarray:
    """The suffix array of a sequence of numbers, by prefix doubling.

    ``ranks`` may stand for the first ``step`` symbols of each suffix. Symbols beyond ``depth`` are ignored.
    """
    n = len(ranks)
    ranks = np.unique(ranks, return_inverse=True)[1].astype(np.int64)
    while True:
        second = np.zeros(n, np.int64)
        second[:max(n - step, 0)] = ranks[step:] + 1
        key = ranks * (n + 1) + second
        order = np.argsort(key, kind="stable")
        fresh = np.concatenate(([0], np.cumsum(key[order][1:] != key[order][:-1])))
        ranks = np.empty(n, np.int64)
        ranks[order] = fresh
        step *= 2
        if not n or fresh[-1] == n - 1 or (depth and step >= depth):
            return order


class FMIndex:
    """Index of runs of symbols 1, 2, ...; a 0 ends each run, so that no match reaches over it.

    The Burrows-Wheeler transform is kept in a wavelet matrix: one rank table for each bit of a symbol.
    """

    def __init__(self, text: np.ndarray):
        ends = text == 0
        self.text_size = len(text)
        order = suffix_order(np.where(ends, np.arange(len(text)), text.astype(np.int64) + len(text)))
        self.bwt = text[order - 1]
        self.below = np.concatenate(([0], np.cumsum(np.bincount(text, minlength=2))))
        starts = np.concatenate(([True], ends[:-1])) if len(text) else ends
        self.place = np.where((starts | (np.arange(len(text)) % SAMPLE == 0))[order], order, -1)
        self.levels, values = [], self.bwt
        for bit in range(max(int(text.max(initial=0)).bit_length(), 1) - 1, -1, -1):
            one = (values >> bit & 1).astype(bool)
            self.levels.append((bit, np.concatenate(([0], np.cumsum(~one))).astype(np.int32)))
            values = np.concatenate((values[~one], values[one]))

    def rank(self, symbol: np.ndarray, end: np.ndarray) -> np.ndarray:
        """How often each symbol occurs in the transform before each end."""
        begin = np.zeros_like(end)
        for bit, zeros in self.levels:
            one = (symbol >> bit & 1).astype(bool)
            begin, end = (np.where(one, zeros[-1] + at - zeros[at], zeros[at]) for at in (begin, end))
        return end - begin

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(phrase, position) of every occurrence. ``phrases`` has a row each, filled up at its end."""
        alive = np.flatnonzero(phrases.max(axis=1, initial=0) < len(self.below) - 1)
        low, high = np.zeros(len(alive), np.int64), np.full(len(alive), self.text_size)
        for step in range(int(lengths.max(initial=0))):
            at = lengths[alive] - 1 - step
            going = at >= 0
            symbol = phrases[alive, np.maximum(at, 0)]
            low = np.where(going, self.below[symbol] + self.rank(symbol, low), low)
            high = np.where(going, self.below[symbol] + self.rank(symbol, high), high)
            found = low < high
            alive, low, high = alive[found], low[found], high[found]
        count = high - low
        rows = np.arange(int(count.sum())) + np.repeat(low - np.cumsum(count) + count, count)
        return np.repeat(alive, count), self.locate(rows)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of suffixes: step back in the text until a stored place is met."""
        rows, steps = rows.copy(), np.zeros(len(rows), np.int64)
        left = np.flatnonzero(self.place[rows] < 0)
        while len(left):
            symbol = self.bwt[rows[left]]
            rows[left] = self.below[symbol] + self.rank(symbol, rows[left])
            steps[left] += 1
            left = left[self.place[rows[left]] < 0]
        return self.place[rows] + steps
