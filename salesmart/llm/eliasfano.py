"""Elias-Fano coding of ascending integers, and an n-gram trie built from it.

An ascending sequence keeps the low bits of its values packed and the high
parts as a unary bit vector, about two bits a value more than the least
possible. The trie has a level of words and a level of the contexts that each
word was seen in; a word's pointer gives its range of contexts, whose hashes
are stored relative to the word so that the whole level ascends.
"""

from __future__ import annotations

import tempfile

import numpy as np

#: Quantised logarithms: steps per factor of ten.
STEPS = 4096


class EliasFano:
    """An ascending sequence of unsigned integers below 2**62, kept as a few arrays."""

    def __init__(self, values: np.ndarray, store):
        n = len(values)
        top = int(values[-1]) + 1 if n else 1
        self.n = n
        self.low_bits = max(0, (top // max(n, 1)).bit_length() - 1)
        values = values.astype(np.uint64)
        ones = (values >> np.uint64(self.low_bits)).astype(np.int64) + np.arange(n)
        unary = np.zeros(int(ones[-1]) + 1 if n else 0, np.uint8)
        unary[ones] = 1
        self.high = store(np.packbits(unary))
        low = (values & np.uint64((1 << self.low_bits) - 1)).astype("<u8").view(np.uint8).reshape(n, 8)
        self.low = store(np.ascontiguousarray(low[:, : (self.low_bits + 7) // 8]))

    def values(self) -> np.ndarray:
        ones = np.flatnonzero(np.unpackbits(self.high))[: self.n]
        low = np.zeros((self.n, 8), np.uint8)
        low[:, : self.low.shape[1]] = self.low
        return (ones - np.arange(self.n)).astype(np.uint64) << np.uint64(self.low_bits) | low.view("<u8").ravel()


class Trie:
    """Words, the contexts each was seen in, and a quantised logarithm for every pair.

    ``words`` ascend; ``contexts`` are 32-bit hashes that ascend within each
    word, ``counts`` of them per word. The levels lie in one unnamed temporary
    file that is mapped into memory and gone with this object.
    """

    def __init__(self, words: np.ndarray, counts: np.ndarray, contexts: np.ndarray, logs: np.ndarray):
        self._file = tempfile.TemporaryFile()
        self.words = EliasFano(words >> np.uint64(2), self._store)
        self.pointers = EliasFano(np.concatenate(([0], np.cumsum(counts))), self._store)
        owner = np.repeat(np.arange(len(words), dtype=np.uint64), counts)
        self.contexts = EliasFano(owner << np.uint64(32) | contexts, self._store)
        self.logs = self._store(np.round(logs * STEPS).astype(np.int32))

    def _store(self, array: np.ndarray) -> np.ndarray:
        if not array.size:
            return array
        at = self._file.seek(0, 2)
        self._file.write(np.ascontiguousarray(array).data)
        self._file.flush()
        return np.memmap(self._file, array.dtype, "r", at, array.shape)

    def find(self, words: np.ndarray, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Position of each pair's logarithm, by successor search among its word's contexts, and whether it is there."""
        level = self.words.values()
        word = np.minimum(np.searchsorted(level, words >> np.uint64(2)), max(len(level) - 1, 0))
        if not len(level) or not self.contexts.n:
            return word * 0, np.zeros(len(words), bool)
        known = level[word] == words >> np.uint64(2)
        wanted = word.astype(np.uint64) << np.uint64(32) | contexts
        children = self.contexts.values()
        at = np.searchsorted(children, wanted)
        ends = self.pointers.values()[word + 1].astype(np.int64)
        inside = known & (at < ends)
        at = np.minimum(at, len(children) - 1)
        return at, inside & (children[at] == wanted)

    def pair_logs(self, at: np.ndarray) -> np.ndarray:
        return self.logs[at] / STEPS
