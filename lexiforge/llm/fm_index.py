"""A compressed full-text index over word numbers, searched for many texts at once."""

from __future__ import annotations

import numpy as np


class BitRank:
    """Bits in 64-bit blocks that tell how many ones come before a place."""

    def __init__(self, bits: np.ndarray):
        padded = np.zeros((len(bits) // 64 + 1) * 64, bool)
        padded[:len(bits)] = bits
        self.blocks = np.packbits(padded, bitorder="little").view(np.uint64)
        counts = np.bitwise_count(self.blocks)
        self.before = np.cumsum(counts, dtype=np.int64) - counts

    def __call__(self, place: np.ndarray) -> np.ndarray:
        block = place >> 6
        mask = (np.uint64(1) << (place & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[block] + np.bitwise_count(self.blocks[block] & mask)


class WaveletTree:
    """Symbols split bit by bit; ``follow`` leads a place down to where a symbol's occurrences end up."""

    def __init__(self, symbols: np.ndarray):
        self.levels = []
        for bit in reversed(range(max(1, int(symbols.max(initial=0)).bit_length()))):
            ones = (symbols >> bit & 1).astype(bool)
            self.levels.append((bit, BitRank(ones), len(symbols) - int(ones.sum())))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def follow(self, symbol: np.ndarray, place: np.ndarray) -> np.ndarray:
        for bit, ones, zeros in self.levels:
            up = ones(place)
            place = np.where(symbol >> bit & 1, zeros + up, place - up)
        return place


class FmIndex:
    """Finds where up to ``depth`` successive symbols of a text occur in an indexed text.

    Suffixes are sorted by their first ``depth`` symbols, which is all that a match of that length needs.
    Only the wavelet tree of the symbols before each suffix and the borders between unlike suffixes are kept.
    """

    def __init__(self, text: np.ndarray, depth: int):
        self.depth, self.size = depth, len(text)
        rank, width = text.astype(np.int64), 1
        while width < depth:
            rank = np.unique(rank * (int(rank.max(initial=0)) + 1) + np.roll(rank, -width), return_inverse=True)[1]
            width *= 2
        #: The place of each suffix in the text, in sorted order.
        self.places = np.argsort(rank, kind="stable")
        counts = np.bincount(text, minlength=1)
        self.n_symbols = len(counts)
        self.tree = WaveletTree(text[self.places - 1])
        symbols = np.arange(self.n_symbols)
        self.shift = np.cumsum(counts) - counts - self.tree.follow(symbols, np.zeros_like(symbols))
        #: Per length, where a new group of suffixes with equal beginnings starts.
        self.groups, new = [np.array([0, self.size])], np.zeros(self.size, bool)
        new[:1] = True
        for i in range(depth):
            symbol = text[(self.places + i) % max(self.size, 1)]
            new[1:] |= symbol[1:] != symbol[:-1]
            self.groups.append(np.append(np.flatnonzero(new), self.size))

    def _shorten(self, length, start, end, rows) -> None:
        """Drop the last symbol of the matches of ``rows``."""
        length[rows] -= 1
        for n in np.unique(length[rows]):
            some, borders = rows[length[rows] == n], self.groups[n]
            at = np.searchsorted(borders, start[some], side="right") - 1
            start[some], end[some] = borders[at], borders[at + 1]

    def matches(self, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Matching statistics of ``texts``, one per row, filled up with -1 on the left.

        For every place, the length of the longest match that starts there, ``depth`` at most, and the first
        sorted suffix that begins with it. Texts are read backwards: a match grows by the symbol
        before it, and loses symbols at its end until the index has it."""
        lengths, firsts = np.zeros(texts.shape, np.int64), np.zeros(texts.shape, np.int64)
        length, start = np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64)
        end = np.full(len(texts), self.size)
        for column in reversed(range(texts.shape[1])):
            symbol = texts[:, column]
            known = (symbol >= 0) & (symbol < self.n_symbols)
            length[~known], start[~known], end[~known] = 0, 0, self.size
            rows = np.flatnonzero(known)
            self._shorten(length, start, end, rows[length[rows] == self.depth])
            while len(rows):
                s = symbol[rows]
                low, high = (self.shift[s] + self.tree.follow(s, x[rows]) for x in (start, end))
                grown = low < high
                hit = rows[grown]
                start[hit], end[hit] = low[grown], high[grown]
                length[hit] += 1
                rows = rows[~grown]
                rows = rows[length[rows] > 0]
                self._shorten(length, start, end, rows)
            lengths[:, column], firsts[:, column] = length, start
        return lengths, firsts
