"""A compressed full-text index over word numbers: backward search in a wavelet tree, many patterns at once."""

from __future__ import annotations

import numpy as np


class WaveletTree:
    """Counts how often a symbol stands before a position; one packed bit per symbol and level."""

    def __init__(self, symbols: np.ndarray, levels: int):
        self.levels = []
        for level in range(levels - 1, -1, -1):
            ones = (symbols >> level & 1).astype(bool)
            packed = np.packbits(np.append(ones, np.zeros(-len(ones) % 64 + 64, bool)), bitorder="little").view(np.uint64)
            before = np.append(0, np.cumsum(np.bitwise_count(packed), dtype=np.int32))
            self.levels.append((level, packed, before, int(len(ones) - ones.sum())))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def rank(self, symbol: np.ndarray, position: np.ndarray) -> np.ndarray:
        """Occurrences of each symbol before each position."""
        start = np.zeros_like(position)
        for level, packed, before, zeros in self.levels:
            one = (symbol >> level & 1).astype(bool)
            ends = []
            for at in (start, position):
                block = at >> 6
                low = packed[block] & ((np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1))
                count = before[block] + np.bitwise_count(low)
                ends.append(np.where(one, zeros + count, at - count))
            start, position = ends
        return position - start


class FMIndex:
    """Index of a text of numbers from 1 on, in which 0 ends each part; finds patterns of up to ``longest`` symbols."""

    def __init__(self, text: np.ndarray, longest: int):
        self.text, n, done = text, len(text), 1
        rank = text.astype(np.int64)
        while done < longest:  # order suffixes by twice as many symbols each time
            rank = np.unique(rank * (n + int(text.max()) + 2) + np.append(rank[done:], np.zeros(min(done, n), np.int64))[:n], return_inverse=True)[1]
            done *= 2
        order = np.argsort(rank, kind="stable")
        self.tree = WaveletTree(text[order - 1], max(1, int(text.max()).bit_length()))
        self.first = np.append(0, np.cumsum(np.bincount(text)))

    def repeats(self, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Which of the stretches of the text (by number) occur elsewhere too, and the same label for equal ones.

        Each stretch is matched backwards; it is given up as soon as it matches only itself, when its
        longest match elsewhere is known to be below ``length``.
        """
        alive = np.arange(len(starts))
        low, high = np.zeros(len(starts), np.int64), np.full(len(starts), len(self.text), np.int64)
        for j in range(length - 1, -1, -1):
            symbol = self.text[starts[alive] + j]
            low, high = (self.first[symbol] + self.tree.rank(symbol, x) for x in (low, high))
            again = high - low > 1
            alive, low, high = alive[again], low[again], high[again]
        return alive, low
