"""An FM-index over the words of a shard of texts: finds and locates phrases by their last word first.

The index holds the Burrows-Wheeler transform of the shard in a wavelet tree, whose levels count
how often a word occurs before any row of the sorted suffixes. Each word of a phrase, read from the
end, narrows the range of suffixes that start with what was read so far. Positions are kept for
some suffixes only; from the others, the index walks back through the text to the next kept one.
"""

from __future__ import annotations

import numpy as np


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its size, one range after the other."""
    before = np.cumsum(sizes) - sizes
    return np.arange(sizes.sum()) + np.repeat(starts - before, sizes)


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """The starts of all suffixes in sorted order. The last symbol must occur nowhere else.

    Suffixes are sorted by their first symbol, then by twice as many in each round; only those
    still tied are looked at again."""
    n = len(symbols)
    order = np.argsort(symbols, kind="stable")
    first = np.diff(symbols[order], prepend=-1) != 0
    rank = np.empty(n, np.int64)
    rank[order] = np.maximum.accumulate(np.where(first, np.arange(n), 0))
    tied = np.flatnonzero(~(first & np.append(first[1:], True)))
    sorted_by = 1
    while len(tied):
        suffixes = order[tied]
        keys = rank[suffixes] * n + rank[suffixes + sorted_by]
        again = np.argsort(keys, kind="stable")
        order[tied] = suffixes = suffixes[again]
        first = np.diff(keys[again], prepend=-1) != 0
        rank[suffixes] = tied[np.maximum.accumulate(np.where(first, np.arange(len(tied)), 0))]
        tied = tied[~(first & np.append(first[1:], True))]
        sorted_by *= 2
    return order


class Bits:
    """A row of bits that tells how many are set before any place."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self.words = np.frombuffer(packed.tobytes() + bytes(16 - len(packed) % 8), "<u8")
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)])

    def at(self, places: np.ndarray) -> np.ndarray:
        return (self.words[places >> 6] >> (places & 63).astype(np.uint64)).astype(np.int64) & 1

    def count(self, places: np.ndarray) -> np.ndarray:
        """The number of set bits before each place."""
        below = (np.uint64(1) << (places & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[places >> 6] + np.bitwise_count(self.words[places >> 6] & below)


class WaveletTree:
    """Symbols from 0 to ``largest``, one level for each of their bits, the highest first. A level
    moves symbols with a zero bit ahead of those with a one, and keeps their order otherwise."""

    def __init__(self, symbols: np.ndarray, largest: int):
        self.levels: list[tuple[int, Bits, int]] = []
        for shift in reversed(range(max(1, largest.bit_length()))):
            ones = (symbols >> shift & 1).astype(bool)
            self.levels.append((shift, Bits(ones), len(ones) - int(ones.sum())))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def descend(self, symbols: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Where an occurrence of each symbol at its place would stand below the last level."""
        for shift, bits, zeros in self.levels:
            ones = bits.count(places)
            places = np.where(symbols >> shift & 1, zeros + ones, places - ones)
        return places

    def read(self, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The symbols at the places, and where they stand below the last level."""
        symbols = np.zeros_like(places)
        for _, bits, zeros in self.levels:
            own, ones = bits.at(places), bits.count(places)
            symbols = symbols << 1 | own
            places = np.where(own, zeros + ones, places - ones)
        return symbols, places


class PhraseIndex:
    """Finds phrases in ``words``: numbers from 1 to ``largest``, and 0 for a break that no phrase
    reaches across. The last word must be a break. Every ``step``-th position is kept."""

    def __init__(self, words: np.ndarray, largest: int, step: int = 8):
        breaks = words == 0
        # Breaks differ from each other, so that no comparison goes on behind one.
        order = suffix_order(np.where(breaks, np.cumsum(breaks) - 1, words + breaks.sum()))
        # The word before each suffix. Before the first stands the last word, a break.
        previous = words[order - 1]
        self.tree = WaveletTree(previous, largest)
        self.first = np.concatenate([[0], np.cumsum(np.bincount(words, minlength=largest + 1))])
        every = np.arange(largest + 1)
        self.shift = self.first[:-1] - self.tree.descend(every, np.zeros_like(every))
        # The walk back must not cross a break, so positions behind breaks are kept as well.
        kept = (order % step == 0) | (previous == 0)
        self.kept, self.positions = Bits(kept), order[kept]

    def find(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The first row and the number of rows of the sorted suffixes that start with each
        phrase. ``phrases`` has one phrase a row."""
        low, high = self.first[phrases[:, -1]], self.first[phrases[:, -1] + 1]
        for column in range(phrases.shape[1] - 2, -1, -1):
            open_ = np.flatnonzero(low < high)
            word = phrases[open_, column]
            low[open_] = self.shift[word] + self.tree.descend(word, low[open_])
            high[open_] = self.shift[word] + self.tree.descend(word, high[open_])
        return low, high - low

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """The positions in the text of rows of the sorted suffixes."""
        found = np.empty(len(rows), np.int64)
        walking = np.arange(len(rows))
        steps = 0
        while len(walking):
            kept = self.kept.at(rows).astype(bool)
            found[walking[kept]] = self.positions[self.kept.count(rows[kept])] + steps
            walking, rows = walking[~kept], rows[~kept]
            word, below = self.tree.read(rows)
            rows = self.shift[word] + below
            steps += 1
        return found
