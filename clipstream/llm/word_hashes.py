"""Hashes of words and of runs of words, for the operators that work on whole texts in Python."""

from __future__ import annotations

import numpy as np
import xxhash

SEED = 42
#: An odd factor, so that no product modulo 2**64 loses a word.
BASE = 0x9E3779B97F4A7C15


class WordHashes(dict):
    """Hashes of the words seen lately."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 500_000:
            self.clear()
        self[word] = value = xxhash.xxh64_intdigest(word, SEED)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def rolled(hashes: np.ndarray, size: int) -> np.ndarray:
    """The polynomial hash of every ``size`` consecutive word hashes, modulo 2**64."""
    n = max(0, len(hashes) - size + 1)
    out = np.zeros(n, np.uint64)
    for i in range(size):
        out *= np.uint64(BASE)
        out += hashes[i : i + n]
    return out
