"""An FM-index over a text of symbols, searched for many phrases at once.

The text consists of segments of positive symbols with a 0 between them. The
index keeps the Burrows-Wheeler transform as a wavelet matrix, which answers how
often a symbol occurs before a place, and the text position of a sample of its
rows. All phrases are searched backwards, one symbol of each at a time.
"""

from __future__ import annotations

import numpy as np


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in sorted order, each read up to its segment's end.

    Every 0 counts as a symbol of its own, so ordering takes as many doublings
    as the longest segment has.
    """
    n = len(text)
    ends = text == 0
    rank = np.where(ends, np.cumsum(ends) - 1, text.astype(np.int64) + n)
    rank = np.unique(rank, return_inverse=True)[1].astype(np.int64)
    width = 1
    while True:
        following = np.zeros(n, dtype=np.int64)
        following[: max(0, n - width)] = rank[width:] + 1
        key = rank * (n + 1) + following
        order = np.argsort(key, kind="stable")
        sorted_key = key[order]
        new = np.empty(n, dtype=np.int64)
        new[order] = np.concatenate([[0], np.cumsum(sorted_key[1:] != sorted_key[:-1])])
        if new.max() == n - 1:
            return order
        rank, width = new, width * 2


class WaveletMatrix:
    """Counts of a symbol before any place of a sequence."""

    def __init__(self, values: np.ndarray, largest: int):
        self.levels = []
        for shift in range(max(1, int(largest).bit_length()) - 1, -1, -1):
            bits = (values >> shift) & 1
            ones = np.concatenate([[0], np.cumsum(bits, dtype=np.int32)]).astype(np.int32)
            zeros = len(bits) - int(ones[-1])
            self.levels.append((shift, ones, zeros))
            values = np.concatenate([values[bits == 0], values[bits == 1]])

    def rank(self, symbols: np.ndarray, before: np.ndarray) -> np.ndarray:
        """How often ``symbols[i]`` occurs ahead of place ``before[i]``."""
        low = np.zeros_like(before)
        for shift, ones, zeros in self.levels:
            one = ((symbols >> shift) & 1).astype(bool)
            low = np.where(one, zeros + ones[low], low - ones[low])
            before = np.where(one, zeros + ones[before], before - ones[before])
        return before - low


class PhraseIndex:
    """Finds every occurrence of phrases in segments of symbols."""

    def __init__(self, text: np.ndarray, largest: int, every: int = 16):
        text = np.concatenate([[0], text, [0]]).astype(np.int64)
        order = suffix_order(text)
        self.last = text[order - 1]
        self.wavelet = WaveletMatrix(self.last, largest)
        self.first = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=largest + 1))])
        # A segment's first position is always sampled, so no walk leaves its segment.
        self.sampled = (order % every == 0) | (self.last == 0)
        self.sample_no = np.cumsum(self.sampled) - 1
        self.samples = order[self.sampled] - 1

    def locate(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Phrase number and text position of all occurrences.

        ``phrases`` has one phrase per row, all of the same length.
        """
        low = np.zeros(len(phrases), dtype=np.int64)
        high = np.full(len(phrases), len(self.last), dtype=np.int64)
        which = np.arange(len(phrases))
        for column in phrases.T[::-1].astype(np.int64):
            symbols = column[which]
            low = self.first[symbols] + self.wavelet.rank(symbols, low)
            high = self.first[symbols] + self.wavelet.rank(symbols, high)
            found = high > low
            low, high, which = low[found], high[found], which[found]
        counts = high - low
        owner = np.repeat(which, counts)
        row = np.repeat(low - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        steps = np.zeros(len(row), dtype=np.int64)
        walking = np.flatnonzero(~self.sampled[row])
        while len(walking):
            at = row[walking]
            symbols = self.last[at]
            row[walking] = self.first[symbols] + self.wavelet.rank(symbols, at)
            steps[walking] += 1
            walking = walking[~self.sampled[row[walking]]]
        return owner, self.samples[self.sample_no[row]] + steps
