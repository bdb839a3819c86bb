"""A compact trie of word numbers, each level two monotone sequences in Elias-Fano form."""

from __future__ import annotations

from functools import cached_property

import numpy as np


class EliasFano:
    """A non-descending sequence of whole numbers in about 2 bits each, plus the low bits that tell them apart.

    The low bits of all numbers lie one after the other.  The high parts are a row of bits: for each
    value in turn, a 1 for every number that has it and then a 0.
    """

    def __init__(self, values: np.ndarray):
        values = values.astype(np.uint64)
        self.n, last = len(values), int(values[-1]) if len(values) else 0
        self.width = max(0, (last // max(1, self.n)).bit_length() - 1)
        high = (values >> np.uint64(self.width)).astype(np.int64)
        bits = np.zeros(self.n + (last >> self.width) + 1, bool)
        bits[high + np.arange(self.n)] = True
        self.high = np.packbits(bits)
        self.high_bits = len(bits)
        self.low = self._packed(values & np.uint64((1 << self.width) - 1))

    def _packed(self, low: np.ndarray) -> np.ndarray:
        words = np.zeros(self.n * self.width // 64 + 2, np.uint64)
        if self.n and self.width:
            at = np.arange(self.n) * self.width
            word, shift = at // 64, (at % 64).astype(np.uint64)
            first = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            words[word[first]] = np.bitwise_or.reduceat(low << shift, first)
            over = shift + np.uint64(self.width) > 64
            words[word[over] + 1] |= low[over] >> (np.uint64(64) - shift[over])
        return words

    def low_parts(self, at: np.ndarray) -> np.ndarray:
        bit = at * self.width
        word, shift = bit // 64, (bit % 64).astype(np.uint64)
        # Shifting twice keeps each shift below 64.
        both = self.low[word] >> shift | self.low[word + 1] << np.uint64(1) << (np.uint64(63) - shift)
        return (both & np.uint64((1 << self.width) - 1)).astype(np.int64)

    def values_at(self, at: np.ndarray) -> np.ndarray:
        ones = np.flatnonzero(np.unpackbits(self.high, count=self.high_bits))
        return (ones[at] - at) << self.width | self.low_parts(at)

    def values(self) -> np.ndarray:
        return self.values_at(np.arange(self.n))

    @cached_property
    def _ends(self) -> np.ndarray:
        """For each high part, how many numbers have it or a smaller one."""
        zeros = np.flatnonzero(np.unpackbits(self.high, count=self.high_bits) == 0)
        return np.r_[0, zeros - np.arange(len(zeros))]

    def find(self, values: np.ndarray) -> np.ndarray:
        """The place of each of ``values``; -1 if it is not there."""
        high = values >> self.width
        inside = high < len(self._ends) - 1
        high = np.where(inside, high, 0)
        low, at, end = values & ((1 << self.width) - 1), self._ends[high], self._ends[high + 1]
        stop = np.where(inside, end, at)
        end = stop.copy()
        left = np.flatnonzero(at < end)
        while len(left):
            middle = (at[left] + end[left]) >> 1
            less = self.low_parts(middle) < low[left]
            at[left[less]], end[left[~less]] = middle[less] + 1, middle[~less]
            left = left[at[left] < end[left]]
        some = np.flatnonzero(at < stop)
        found = np.full(len(at), -1)
        found[some] = np.where(self.low_parts(at[some]) == low[some], at[some], -1)
        return found


class NgramTrie:
    """Sequences of word numbers, stored level by level.

    The words that follow one node are ascending; each is stored on top of the last number of the node before,
    so a whole level ascends, and a word is looked for relative to its node.  ``starts`` says where each node's words begin.
    """

    def __init__(self, grams: list[np.ndarray]):
        """``grams`` holds the first, second, ... word of sorted, distinct sequences."""
        self.words, self.starts, self._open = [], [], {}
        n = len(grams[0])
        new, parent = np.zeros(n, bool), np.zeros(n, np.int64)
        for column in grams:
            # A node starts where its word or any before it changes.
            new = new | np.r_[True, column[1:] != column[:-1]][:n]
            nodes, owner = column[new], parent[new]
            starts = np.r_[np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]][: len(owner)]), len(owner)]
            base = np.r_[0, np.cumsum(nodes[starts[1:] - 1] + 1)] if len(nodes) else np.zeros(1, np.int64)
            self.words.append(EliasFano(nodes + 1 + base[owner]))
            self.starts.append(EliasFano(starts))
            parent = np.cumsum(new) - 1

    def _ranges(self, level: int) -> tuple[np.ndarray, np.ndarray]:
        """Where the words after each parent begin, and the number they are stored on top of."""
        if level not in self._open:
            starts = self.starts[level].values()
            self._open[level] = starts, np.where(starts > 0, self.words[level].values_at(np.maximum(starts, 1) - 1), 0)
        return self._open[level]

    def find(self, level: int, parents: np.ndarray, words: np.ndarray) -> np.ndarray:
        """The node of each word among those that follow its parent, a node of the level before; -1 if there is none."""
        out = np.full(len(words), -1)
        asked = np.flatnonzero(parents >= 0)
        if self.words[level].n and len(asked):
            starts, base = self._ranges(level)
            parents = parents[asked]
            at = self.words[level].find(base[parents] + words[asked] + 1)
            out[asked] = np.where((at >= starts[parents]) & (at < starts[parents + 1]), at, -1)
        return out
